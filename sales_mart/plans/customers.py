"""Person-level analytics: repeat buyers, RFM scores, cohorts, order sequences and addresses.

A person is a ``customer_unique_id``; their orders are orders with a purchase time whose
customer id has a customer row with that id (repeated customer rows count once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.functions import dates
from sales_mart.operators import common, incremental, ranking, slicing
from sales_mart.session import checkpointed
from sales_mart.sources.tables import read_sources

PERSON_ORDERS_CTE = """
po AS (SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_purchase_timestamp AS ts
       FROM shop_orders o
       JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c
         ON o.customer_id = c.customer_id
       WHERE o.order_purchase_timestamp IS NOT NULL)"""

REPEAT_CUSTOMERS_SQL = f"""
WITH {PERSON_ORDERS_CTE},
per AS (SELECT customer_unique_id, count(*) AS orders, min(ts) AS first_purchase, max(ts) AS last_purchase
        FROM po GROUP BY 1 HAVING count(*) >= 2),
spent AS (SELECT po.customer_unique_id, sum(CAST(i.price AS DECIMAL(12,2))) AS spent
          FROM po JOIN order_items i ON po.order_id = i.order_id GROUP BY 1),
zips AS (SELECT customer_unique_id, count(DISTINCT customer_zip_code_prefix) AS distinct_zips
         FROM shop_customers GROUP BY 1)
SELECT p.customer_unique_id, p.orders, p.first_purchase, p.last_purchase,
       CAST(date_diff('day', CAST(p.first_purchase AS DATE), CAST(p.last_purchase AS DATE)) AS INT) AS days_between,
       COALESCE(s.spent, 0) AS spent, COALESCE(z.distinct_zips, 0) AS distinct_zips
FROM per p LEFT JOIN spent s USING (customer_unique_id) LEFT JOIN zips z USING (customer_unique_id)
"""

CUSTOMER_RFM_SQL = f"""
WITH {PERSON_ORDERS_CTE},
pb AS (SELECT * FROM po WHERE ts < TIMESTAMP '2018-10-01 00:00:00'),
m AS (SELECT customer_unique_id, max(ts) AS last_ts, count(*) AS frequency FROM pb GROUP BY 1),
pay AS (SELECT pb.customer_unique_id, sum(CAST(p.payment_value AS DECIMAL(12,2))) AS monetary
        FROM pb JOIN order_payments p ON pb.order_id = p.order_id GROUP BY 1),
base AS (SELECT m.customer_unique_id,
                CAST(date_diff('day', CAST(last_ts AS DATE), DATE '2018-10-01') AS INT) AS recency_days,
                frequency, COALESCE(pay.monetary, 0) AS monetary
         FROM m LEFT JOIN pay USING (customer_unique_id)),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_unique_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) / n) AS INT) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) / n) AS INT) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1) / n) AS INT) AS m_score
FROM base, n
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {PERSON_ORDERS_CTE},
first AS (SELECT customer_unique_id, min(ts) AS f FROM po GROUP BY 1),
act AS (SELECT DISTINCT po.customer_unique_id, strftime(f.f, '%Y-%m') AS cohort,
               CAST((year(po.ts) - year(f.f)) * 12 + month(po.ts) - month(f.f) AS INT) AS months_since
        FROM po JOIN first f USING (customer_unique_id)),
size AS (SELECT cohort, count(*) AS cohort_size FROM act WHERE months_since = 0 GROUP BY 1)
SELECT a.cohort, a.months_since, count(*) AS active, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act a JOIN size s USING (cohort) GROUP BY a.cohort, a.months_since, s.cohort_size
"""

CUSTOMER_ORDER_SEQUENCE_SQL = f"""
WITH {PERSON_ORDERS_CTE}
SELECT customer_unique_id, order_id, ts AS order_purchase_timestamp,
       CAST(row_number() OVER w AS INT) AS order_number,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 86400000000.0 AS days_since_previous
FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)
"""

FIRST_VS_REPEAT_ORDERS_MONTHLY_SQL = f"""
WITH {PERSON_ORDERS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS rn FROM po),
cnt AS (SELECT strftime(ts, '%Y-%m') AS month, count(*) FILTER (WHERE rn = 1) AS first_orders,
               count(*) FILTER (WHERE rn > 1) AS repeat_orders FROM ranked GROUP BY 1),
rev AS (SELECT strftime(r.ts, '%Y-%m') AS month,
               sum(CAST(i.price AS DECIMAL(12,2))) FILTER (WHERE rn = 1) AS first_revenue,
               sum(CAST(i.price AS DECIMAL(12,2))) FILTER (WHERE rn > 1) AS repeat_revenue
        FROM ranked r JOIN order_items i ON r.order_id = i.order_id GROUP BY 1)
SELECT month, first_orders, repeat_orders, COALESCE(first_revenue, 0) AS first_revenue,
       COALESCE(repeat_revenue, 0) AS repeat_revenue
FROM cnt LEFT JOIN rev USING (month)
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH pc AS (SELECT DISTINCT * FROM shop_customers),
po AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id,
              c.customer_zip_code_prefix AS z, c.customer_city AS ci, c.customer_state AS st
       FROM shop_orders o JOIN pc c ON o.customer_id = c.customer_id
       WHERE o.order_purchase_timestamp IS NOT NULL),
flag AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                        WHEN (lag(z) OVER w IS NOT DISTINCT FROM z) AND (lag(ci) OVER w IS NOT DISTINCT FROM ci)
                             AND (lag(st) OVER w IS NOT DISTINCT FROM st) THEN 0 ELSE 1 END AS chg
         FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)),
ver AS (SELECT *, sum(chg) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id
                                 ROWS UNBOUNDED PRECEDING) AS version FROM flag),
v AS (SELECT customer_unique_id, CAST(version AS INT) AS version, min(z) AS customer_zip_code_prefix,
             min(ci) AS customer_city, min(st) AS customer_state, min(ts) AS valid_from
      FROM ver GROUP BY 1, 2)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY customer_unique_id) AS is_current
FROM v
"""

RFM_AS_OF = dt.date(2018, 10, 1)


def _person_orders(spark: SparkSession, source_dir: str):
    s = read_sources(spark, source_dir)
    return s, common.person_orders(s.orders, s.customers)


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with at least two orders: order count, first and last purchase, calendar days
    between them, spending on items and distinct zip prefixes over their customer rows."""
    s, po = _person_orders(spark, source_dir)
    per = (po.groupBy("customer_unique_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.min(common.PURCHASE).alias("first_purchase"),
                F.max(common.PURCHASE).alias("last_purchase"))
           .where(F.col("orders") >= 2))
    spent = (po.select("order_id", "customer_unique_id").join(s.items.select("order_id", "price"), "order_id")
             .groupBy("customer_unique_id").agg(F.sum("price").alias("spent")))
    zips = s.customers.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_zip_code_prefix").alias("distinct_zips"))
    return (per.join(spent, "customer_unique_id", "left").join(zips, "customer_unique_id", "left")
            .select("customer_unique_id", "orders", "first_purchase", "last_purchase",
                    F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase")).alias("days_between"),
                    F.coalesce("spent", F.lit(0).cast("decimal(22,2)")).alias("spent"),
                    F.coalesce("distinct_zips", F.lit(0).cast("long")).alias("distinct_zips")))


def customer_rfm(spark: SparkSession, source_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person as of a date, with 1-5 scores by
    position in each measure's order (5 = most recent, most frequent, highest spending)."""
    s, po = _person_orders(spark, source_dir)
    po = po.where(slicing.dates.before_day_predicate(F.col(common.PURCHASE), as_of))
    m = po.groupBy("customer_unique_id").agg(F.max(common.PURCHASE).alias("last_ts"),
                                             F.count(F.lit(1)).alias("frequency"))
    pay = (po.select("order_id", "customer_unique_id")
           .join(s.payments.select("order_id", "payment_value"), "order_id")
           .groupBy("customer_unique_id").agg(F.sum("payment_value").alias("monetary")))
    base = (m.join(pay, "customer_unique_id", "left")
            .select("customer_unique_id",
                    F.datediff(F.lit(as_of), F.to_date("last_ts")).alias("recency_days"),
                    "frequency",
                    F.coalesce("monetary", F.lit(0).cast("decimal(22,2)")).alias("monetary")))
    n = base.count()
    if n == 0:
        return base.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    pid = F.col("customer_unique_id")
    scored = ranking.quantile_score(base, [F.col("recency_days").desc(), pid], n, "r_score")
    scored = ranking.quantile_score(scored, [F.col("frequency"), pid], n, "f_score")
    scored = ranking.quantile_score(scored, [F.col("monetary"), pid], n, "m_score")
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-purchase month cohorts and the share of each cohort ordering in later months."""
    _, po = _person_orders(spark, source_dir)
    first = po.groupBy("customer_unique_id").agg(F.min(common.PURCHASE).alias("first_ts"))
    ts, f = F.col(common.PURCHASE), F.col("first_ts")
    act = (po.join(first, "customer_unique_id")
           .select("customer_unique_id", dates.month_key(f).alias("cohort"),
                   ((F.year(ts) - F.year(f)) * 12 + F.month(ts) - F.month(f)).cast("int").alias("months_since"))
           .distinct())
    counts = act.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    size = (act.where(F.col("months_since") == 0).groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (counts.join(size, "cohort")
            .select("cohort", "months_since", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's orders numbered by purchase time (ties by order id) with the fractional
    days since their previous order.

    Rows are placed in one global order (person, time, order id) by a range-partitioned
    sort, so a person with very many orders spans several tasks; the number is the distance
    from the person's first position and the previous order is the row one position earlier.
    """
    _, po = _person_orders(spark, source_dir)
    ts = F.col(common.PURCHASE)
    positioned = ranking.with_global_position(
        po.select("customer_unique_id", "order_id", common.PURCHASE),
        [F.col("customer_unique_id"), ts, F.col("order_id")])
    rows = ranking.previous_row(ranking.group_start(positioned, ["customer_unique_id"]),
                                ["customer_unique_id", common.PURCHASE])
    same = F.col("customer_unique_id_prev") == F.col("customer_unique_id")
    return rows.select("customer_unique_id", "order_id", common.PURCHASE,
                       (F.col("position") - F.col("group_start") + 1).cast("int").alias("order_number"),
                       F.when(same, dates.days_between_ts(ts, F.col(common.PURCHASE + "_prev")))
                       .alias("days_since_previous"))


def _first_order_flags(po: DataFrame) -> DataFrame:
    """Mark each person's first order (earliest purchase, ties to the smallest order id).

    The first order is found with a grouped min over (timestamp, order id), which aggregates
    partially before the shuffle, so a person with very many orders is not one task's work.
    """
    first = po.groupBy("customer_unique_id").agg(
        F.min(F.struct(common.PURCHASE, "order_id")).alias("first"))
    return (po.join(first, "customer_unique_id")
            .withColumn("is_first", F.col("order_id") == F.col("first.order_id"))
            .drop("first"))


def first_vs_repeat_orders_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and item revenue split between persons' first and repeat orders."""
    s, po = _person_orders(spark, source_dir)
    flagged = _first_order_flags(po).select("order_id", common.month_of().alias("month"), "is_first")
    counts = flagged.groupBy("month").agg(
        F.count(F.when(F.col("is_first"), 1)).alias("first_orders"),
        F.count(F.when(~F.col("is_first"), 1)).alias("repeat_orders"))
    revenue = (flagged.join(s.items.select("order_id", "price"), "order_id").groupBy("month").agg(
        F.sum(F.when(F.col("is_first"), F.col("price"))).alias("first_revenue"),
        F.sum(F.when(~F.col("is_first"), F.col("price"))).alias("repeat_revenue")))
    zero = F.lit(0).cast("decimal(22,2)")
    return (counts.join(revenue, "month", "left")
            .select("month", "first_orders", "repeat_orders",
                    F.coalesce("first_revenue", zero).alias("first_revenue"),
                    F.coalesce("repeat_revenue", zero).alias("repeat_revenue")))


def approx_monthly_buyers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximately distinct buying persons per purchase month
    (HyperLogLog++ sketch, relative standard deviation ``rsd``)."""
    _, po = _person_orders(spark, source_dir)
    return po.groupBy(common.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned person dimension: a new version whenever the zip prefix, city or state of
    a person's order differs from their previous order's (exact text, NULL equals NULL).

    Orders are placed in one global order (person, time, order id); a row starts a version
    when the row one position earlier belongs to another person or has other attributes, and
    the version number is a global running count of starts minus the count before the
    person's first row. No window holds a whole person.
    """
    s = read_sources(spark, source_dir)
    attrs = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    rows = (s.orders.where(F.col(common.PURCHASE).isNotNull())
            .select("order_id", "customer_id", common.PURCHASE)
            .join(s.customers.distinct(), "customer_id")
            .select("customer_unique_id", "order_id", common.PURCHASE, *attrs))
    order = [F.col("customer_unique_id"), F.col(common.PURCHASE), F.col("order_id")]
    flagged = ranking.previous_row(ranking.with_global_position(rows, order), ["customer_unique_id", *attrs])
    same = F.col("customer_unique_id_prev").eqNullSafe(F.col("customer_unique_id"))
    for a in attrs:
        same = same & F.col(f"{a}_prev").eqNullSafe(F.col(a))
    flagged = flagged.select("customer_unique_id", common.PURCHASE, "order_id", *attrs,
                             F.when(F.col("customer_unique_id_prev").isNotNull() & same, 0).otherwise(1)
                             .alias("__start"))
    counted = ranking.with_global_prefix_sum(flagged, order, "__start")
    before = counted.groupBy("customer_unique_id").agg(
        (F.min(F.struct("position", "prefix"))["prefix"] - 1).alias("__before"))
    versioned = counted.join(before, "customer_unique_id").withColumn(
        "version", (F.col("prefix") - F.col("__before")).cast("int"))
    v = versioned.groupBy("customer_unique_id", "version").agg(
        *[F.min(a).alias(a) for a in attrs], F.min(common.PURCHASE).alias("valid_from"))
    following = v.select("customer_unique_id", (F.col("version") - 1).alias("version"),
                         F.col("valid_from").alias("valid_to"))
    last = v.groupBy("customer_unique_id").agg(F.max("version").alias("__last"))
    return (v.join(following, ["customer_unique_id", "version"], "left").join(last, "customer_unique_id")
            .select("customer_unique_id", "version", *attrs, "valid_from", "valid_to",
                    (F.col("version") == F.col("__last")).alias("is_current")))


LATEST_COLUMNS = ["customer_unique_id", "customer_id", "last_purchase", "customer_zip_code_prefix",
                  "customer_city", "customer_state"]


def latest_customer_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person with the customer row of their latest order (by purchase time,
    ties to the larger order id); a grouped max, so it aggregates before shuffling."""
    rows = (orders.where(F.col(common.PURCHASE).isNotNull())
            .select("order_id", "customer_id", common.PURCHASE)
            .join(customers.distinct(), "customer_id"))
    latest = rows.groupBy("customer_unique_id").agg(F.max(F.struct(
        F.col(common.PURCHASE).alias("last_purchase"), "order_id", "customer_id",
        "customer_zip_code_prefix", "customer_city", "customer_state")).alias("r"))
    return latest.select("customer_unique_id", "r.customer_id", "r.last_purchase",
                         "r.customer_zip_code_prefix", "r.customer_city", "r.customer_state")


def merge_day_into_latest(spark: SparkSession, source_dir: str, database: str, run_date,
                          table: str = "customer_latest") -> DataFrame:
    """Merge one purchase day's persons into the latest-address person table: changed
    persons are replaced, new persons inserted, others kept. Repeating a day changes nothing,
    nor does an older day undo a newer one."""
    s = read_sources(spark, source_dir)
    day = slicing.day_orders(s.orders, slicing.date_literal(run_date))
    batch = latest_customer_rows(day, s.customers)
    incremental.merge_by_key(spark, batch, database, table, "customer_unique_id", newest="last_purchase")
    return spark.table(f"`{database}`.`{table}`")


CUSTOMER_REPEAT_INTERVAL_BY_STATE_SQL = f"""
WITH {PERSON_ORDERS_CTE},
st AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers),
seq AS (SELECT po.*, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 86400000000.0 AS gap
        FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id))
SELECT st.customer_state, count(*) AS repeat_orders, median(gap) AS median_interval_days,
       avg(gap) AS avg_interval_days
FROM seq JOIN st ON seq.customer_id = st.customer_id
WHERE gap IS NOT NULL GROUP BY 1
"""


def customer_repeat_interval_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state of the repeat order: repeat orders, and the exact median and mean
    of the days since the same person's previous order."""
    s, po = _person_orders(spark, source_dir)
    ts = F.col(common.PURCHASE)
    positioned = ranking.with_global_position(
        po.select("customer_unique_id", "customer_id", "order_id", common.PURCHASE),
        [F.col("customer_unique_id"), ts, F.col("order_id")])
    rows = ranking.previous_row(positioned, ["customer_unique_id", common.PURCHASE])
    # materialised once: both the counts and the medians below read it
    gaps = checkpointed(rows.where(F.col("customer_unique_id_prev") == F.col("customer_unique_id"))
                        .select("customer_id", dates.days_between_ts(ts, F.col(common.PURCHASE + "_prev"))
                                .alias("gap"))
                        .join(s.customers.select("customer_id", "customer_state").distinct(), "customer_id"))
    stats = gaps.groupBy("customer_state").agg(F.count(F.lit(1)).alias("repeat_orders"),
                                               F.avg("gap").alias("avg_interval_days"))
    medians = ranking.exact_median(gaps, ["customer_state"], "gap", "median_interval_days")
    return stats.join(medians, "customer_state", "left").select(
        "customer_state", "repeat_orders", "median_interval_days", "avg_interval_days")


FIRST_DELIVERY_REPURCHASE_SQL = f"""
WITH {PERSON_ORDERS_CTE},
f AS (SELECT * FROM (SELECT po.*, o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e,
                            row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS nth
                     FROM po JOIN shop_orders o USING (order_id)) t
      WHERE nth = 1 AND COALESCE(d, e) + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM shop_orders)),
r AS (SELECT f.customer_unique_id, d, e, (SELECT min(review_score) FROM order_reviews v WHERE v.order_id = f.order_id) AS score,
             EXISTS (SELECT 1 FROM po WHERE po.customer_unique_id = f.customer_unique_id AND po.order_id <> f.order_id
                     AND po.ts > COALESCE(d, e) AND po.ts <= COALESCE(d, e) + INTERVAL 180 DAY) AS back
      FROM f)
SELECT CASE WHEN d IS NULL THEN 'not_delivered' WHEN date_diff('day', CAST(e AS DATE), CAST(d AS DATE)) <= 0 THEN 'on_time'
            WHEN date_diff('day', CAST(e AS DATE), CAST(d AS DATE)) <= 3 THEN 'late_1_3'
            WHEN date_diff('day', CAST(e AS DATE), CAST(d AS DATE)) <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS delivery,
       score, count(*) AS persons, count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS return_share
FROM r GROUP BY 1, 2
"""


def first_delivery_repurchase(spark: SparkSession, source_dir: str, days: int = 180) -> DataFrame:
    """Persons by how late their first order came and its lowest review score, and how many of them
    bought again within ``days`` after it came.

    An order without a delivery time ends at its estimated delivery. Persons count once their
    ``days`` have passed by the last purchase in the data.
    """
    s, po = _person_orders(spark, source_dir)
    ts, delivered, estimated = common.PURCHASE, "order_delivered_customer_date", "order_estimated_delivery_date"
    dated = po.join(s.orders.select("order_id", delivered, estimated), "order_id")
    first = (dated.groupBy("customer_unique_id").agg(F.min(F.struct(ts, "order_id", delivered, estimated)).alias("f"))
             .select("customer_unique_id", F.col("f.order_id").alias("first_id"), f"f.{delivered}", f"f.{estimated}",
                     F.coalesce(f"f.{delivered}", f"f.{estimated}").alias("end")))
    last = s.orders.agg(F.max(ts).alias("last"))
    until = F.col("end") + F.make_dt_interval(F.lit(days))
    judged = first.join(F.broadcast(last), until <= F.col("last")).drop("last")  # one row, no key
    later = (po.select("customer_unique_id", "order_id", ts).join(judged.select("customer_unique_id", "first_id", "end"), "customer_unique_id")
             .where((F.col("order_id") != F.col("first_id")) & (F.col(ts) > F.col("end")) & (F.col(ts) <= until))
             .select("customer_unique_id").distinct().withColumn("back", F.lit(1)))
    scores = s.reviews.groupBy("order_id").agg(F.min("review_score").alias("score"))
    late = F.datediff(F.to_date(delivered), F.to_date(estimated))
    delivery = (F.when(F.col(delivered).isNull(), "not_delivered").when(late <= 0, "on_time").when(late <= 3, "late_1_3")
                .when(late <= 7, "late_4_7").otherwise("late_8_plus"))
    return (judged.join(scores, judged["first_id"] == scores["order_id"], "left").join(later, "customer_unique_id", "left")
            .groupBy(delivery.alias("delivery"), "score").agg(F.count(F.lit(1)).alias("persons"), F.count("back").alias("returned"))
            .withColumn("return_share", F.col("returned") / F.col("persons")))
