"""Seller analytics: cumulative revenue, state ranks, monthly activity, handover punctuality,
the scorecard and the top sellers.

One seller holds a large share of all item rows; every per-seller measure is a grouped
aggregate, which Spark computes partially on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.functions import dates
from sales_mart.operators import common, ranking
from sales_mart.session import checkpointed
from sales_mart.sources.tables import read_sources

P = common.PURCHASE

SELLER_CUMULATIVE_REVENUE_SQL = """
WITH d AS (SELECT i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
                  sum(CAST(i.price AS DECIMAL(12,2))) AS revenue, count(*) AS item_rows
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, purchase_date, revenue, item_rows,
       sum(revenue) OVER (PARTITION BY seller_id ORDER BY purchase_date ROWS UNBOUNDED PRECEDING) AS cumulative_revenue,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY purchase_date) AS INT) AS day_number
FROM d
"""

SELLER_RANK_IN_STATE_SQL = """
WITH s AS (SELECT DISTINCT seller_id, seller_state FROM shop_sellers),
rev AS (SELECT i.seller_id, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
        FROM order_items i WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) GROUP BY 1),
r AS (SELECT s.seller_id, s.seller_state, COALESCE(rev.revenue, 0) AS revenue FROM s LEFT JOIN rev USING (seller_id))
SELECT seller_id, seller_state, revenue,
       CAST(rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS INT) AS state_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY seller_state) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY seller_state) AS DOUBLE) END AS state_share
FROM r
"""

SELLER_ACTIVITY_MONTHLY_SQL = """
WITH sm AS (SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
                   sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
            FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
            WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
f AS (SELECT seller_id, min(month) AS first_month FROM sm GROUP BY 1)
SELECT month, count(*) AS active_sellers, count(*) FILTER (WHERE month = first_month) AS new_sellers,
       sum(revenue) AS revenue,
       CASE WHEN sum(revenue) = 0 THEN NULL ELSE CAST(max(revenue) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END
         AS hot_seller_share
FROM sm JOIN f USING (seller_id) GROUP BY month
"""

SELLER_HANDOVER_LATENESS_SQL = """
WITH r AS (SELECT i.seller_id, i.shipping_limit_date AS lim, o.order_delivered_carrier_date AS car
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL
             AND o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS handed_items, count(*) FILTER (WHERE car > lim) AS late_items,
       count(*) FILTER (WHERE car > lim) / count(*) AS late_share,
       max((epoch_us(car) - epoch_us(lim)) / 3600000000.0) FILTER (WHERE car > lim) AS max_late_hours
FROM r GROUP BY seller_id
"""

SELLER_SCORECARD_SQL = """
WITH s AS (SELECT DISTINCT seller_id FROM shop_sellers),
it AS (SELECT i.* FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id),
rev AS (SELECT seller_id, sum(CAST(price AS DECIMAL(12,2))) AS revenue, count(DISTINCT order_id) AS orders FROM it GROUP BY 1),
so AS (SELECT DISTINCT seller_id, order_id FROM it),
st AS (SELECT so.seller_id, count(DISTINCT c.customer_state) AS customer_states
       FROM so JOIN shop_orders o ON so.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1),
rv AS (SELECT so.seller_id, avg(r.review_score) AS avg_review_score
       FROM so JOIN (SELECT DISTINCT * FROM order_reviews) r ON so.order_id = r.order_id GROUP BY 1),
lt AS (SELECT it.seller_id, count(*) FILTER (WHERE o.order_delivered_carrier_date > it.shipping_limit_date) / count(*) AS late_handover_share
       FROM it JOIN shop_orders o ON it.order_id = o.order_id
       WHERE it.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1)
SELECT s.seller_id, COALESCE(rev.revenue, 0) AS revenue, COALESCE(rev.orders, 0) AS orders,
       COALESCE(st.customer_states, 0) AS customer_states, rv.avg_review_score, lt.late_handover_share
FROM s LEFT JOIN rev USING (seller_id) LEFT JOIN st USING (seller_id) LEFT JOIN rv USING (seller_id)
LEFT JOIN lt USING (seller_id)
"""

TOP_SELLERS_BY_REVENUE_SQL = """
WITH a AS (SELECT i.seller_id, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue, count(*) AS item_rows,
                  count(DISTINCT i.order_id) AS orders
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE i.seller_id IS NOT NULL GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INT) AS rank FROM a)
SELECT t.rank, t.seller_id, s.seller_state, t.revenue, t.item_rows, t.orders
FROM t LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s USING (seller_id)
WHERE t.rank <= 10
"""


def _sales(spark: SparkSession, source_dir: str, *order_columns: str):
    s = read_sources(spark, source_dir)
    return s, common.sale_rows(s.orders, s.items, order_columns or (P,))


def seller_cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's daily revenue and item rows with the running revenue total and the
    ordinal of the sales day. The window runs over one row per seller and day."""
    _, sales = _sales(spark, source_dir)
    daily = (sales.where(F.col("seller_id").isNotNull() & F.col(P).isNotNull())
             .groupBy("seller_id", F.to_date(P).alias("purchase_date"))
             .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_rows")))
    w = Window.partitionBy("seller_id").orderBy("purchase_date")
    return daily.select("seller_id", "purchase_date", "revenue", "item_rows",
                        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("decimal(22,2)").alias("cumulative_revenue"),
                        F.row_number().over(w).alias("day_number"))


def seller_rank_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by revenue within their state (ties share a rank) with their share of
    the state's revenue."""
    s, _ = _sales(spark, source_dir)
    sellers = s.sellers.select("seller_id", "seller_state").distinct()
    revenue = (s.items.join(s.orders.select("order_id"), "order_id", "left_semi")
               .groupBy("seller_id").agg(F.sum("price").alias("revenue")))
    r = sellers.join(revenue, "seller_id", "left").withColumn("revenue", F.coalesce("revenue", common.zero_money()))
    totals = (r.groupBy("seller_state").agg(F.sum("revenue").alias("__total"))
              .withColumnRenamed("seller_state", "__state"))
    # rank = first position of the seller's (state, revenue) in the order (state, revenue
    # desc) minus the state's first position, plus one: ties share a rank, and a state with
    # very many sellers spans several tasks of the range-partitioned sort.
    positioned = ranking.with_global_position(
        r, [F.col("seller_state"), F.col("revenue").desc(), F.col("seller_id")])
    tie_start = (positioned.groupBy("seller_state", "revenue").agg(F.min("position").alias("__tie"))
                 .select(F.col("seller_state").alias("__ts"), F.col("revenue").alias("__tr"), "__tie"))
    state_start = (positioned.groupBy("seller_state").agg(F.min("position").alias("__first"))
                   .select(F.col("seller_state").alias("__ss"), "__first"))
    ranked = (positioned
              .join(tie_start, F.col("seller_state").eqNullSafe(F.col("__ts")) & (F.col("revenue") == F.col("__tr")))
              .join(state_start, F.col("seller_state").eqNullSafe(F.col("__ss")))
              .join(totals, F.col("seller_state").eqNullSafe(F.col("__state"))))
    return ranked.select(
        "seller_id", "seller_state", "revenue", (F.col("__tie") - F.col("__first") + 1).cast("int").alias("state_rank"),
        F.when(F.col("__total") == 0, F.lit(None))
        .otherwise(F.col("revenue").cast("double") / F.col("__total").cast("double")).alias("state_share"))


def seller_activity_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and new sellers, revenue and the largest seller's share per purchase month."""
    _, sales = _sales(spark, source_dir)
    sm = (sales.where(F.col("seller_id").isNotNull() & F.col(P).isNotNull())
          .groupBy("seller_id", common.month_of().alias("month"))
          .agg(F.sum("price").alias("revenue")))
    first = sm.groupBy("seller_id").agg(F.min("month").alias("first_month"))
    return (sm.join(first, "seller_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_sellers"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.max("revenue").alias("__max"))
        .select("month", "active_sellers", "new_sellers", "revenue",
                F.when(F.col("revenue") == 0, F.lit(None))
                .otherwise(F.col("__max").cast("double") / F.col("revenue").cast("double"))
                .alias("hot_seller_share")))


def _late_handover(car, lim):
    return car > lim


def seller_handover_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: items handed to the carrier, those handed after the shipping limit, their
    share and the largest lateness in hours."""
    _, sales = _sales(spark, source_dir, "order_delivered_carrier_date")
    car, lim = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    rows = sales.where(F.col("seller_id").isNotNull() & lim.isNotNull() & car.isNotNull())
    late = _late_handover(car, lim)
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_items"),
        F.count(F.when(late, 1)).alias("late_items"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.when(late, dates.hours_between(car, lim))).alias("max_late_hours"))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per seller: revenue, orders, customer states reached, mean review score over
    its orders' distinct reviews and the share of late carrier handovers."""
    s = read_sources(spark, source_dir)
    orders = s.orders.select("order_id", "customer_id", "order_delivered_carrier_date")
    it = s.items.select("order_id", "seller_id", "price", "shipping_limit_date").join(orders, "order_id")
    car, lim = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    handed = car.isNotNull() & lim.isNotNull()
    # Items meet their orders once; everything else starts from a row per seller and order.
    so = checkpointed(it.groupBy("seller_id", "order_id", "customer_id").agg(
        F.sum("price").alias("revenue"), F.count(F.when(handed, 1)).alias("handed"), F.count(F.when(handed & (car > lim), 1)).alias("late")))
    rev = so.groupBy("seller_id").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.countDistinct("order_id").alias("orders"),
        F.try_divide(F.sum("late"), F.sum("handed")).alias("late_handover_share"))
    states = (so.join(s.customers.select("customer_id", "customer_state"), "customer_id")
              .groupBy("seller_id").agg(F.countDistinct("customer_state").alias("customer_states")))
    reviews = s.reviews.distinct().select("order_id", "review_score")
    scores = (so.join(reviews, "order_id").groupBy("seller_id")
              .agg(F.avg("review_score").alias("avg_review_score")))
    sellers = s.sellers.select("seller_id").distinct()
    return (sellers.join(rev, "seller_id", "left").join(states, "seller_id", "left")
            .join(scores, "seller_id", "left")
            .select("seller_id", F.coalesce("revenue", common.zero_money()).alias("revenue"),
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                    F.coalesce("customer_states", F.lit(0).cast("long")).alias("customer_states"),
                    "avg_review_score", "late_handover_share"))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue (ties by seller id) with their state.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its k best rows.
    """
    s, sales = _sales(spark, source_dir)
    per = (sales.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
           .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_rows"),
                F.countDistinct("order_id").alias("orders")))
    top = per.orderBy(F.col("revenue").desc(), F.col("seller_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("seller_id"))))
    states = s.sellers.select("seller_id", "seller_state").distinct()
    return ranked.join(states, "seller_id", "left").select(
        "rank", "seller_id", "seller_state", "revenue", "item_rows", "orders")


SELLER_REVIEW_TREND_MONTHLY_SQL = """
WITH so AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM order_reviews),
m AS (SELECT so.seller_id, strftime(r.review_creation_date, '%Y-%m') AS month, count(*) AS reviews,
             avg(r.review_score) AS avg_score
      FROM so JOIN r ON so.order_id = r.order_id GROUP BY 1, 2)
SELECT m.seller_id, m.month, m.reviews, m.avg_score, p.avg_score AS prev_avg_score,
       m.avg_score - p.avg_score AS score_change
FROM m LEFT JOIN m p ON p.seller_id = m.seller_id
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

DELIVERY_ESTIMATE_ACCURACY_BY_SELLER_SQL = """
WITH so AS (SELECT DISTINCT i.seller_id, o.order_id, o.order_delivered_customer_date AS d,
                            o.order_estimated_delivery_date AS e
            FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
            WHERE i.seller_id IS NOT NULL AND o.order_status = 'delivered'
              AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders,
       count(*) FILTER (WHERE d <= e) / count(*) AS on_time_share,
       avg((epoch_us(e) - epoch_us(d)) / 86400000000.0) AS avg_slack_days,
       min((epoch_us(e) - epoch_us(d)) / 86400000000.0) AS worst_slack_days
FROM so GROUP BY 1
"""


def seller_review_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and review-creation month: distinct reviews of the seller's orders, their
    mean score, the previous calendar month's mean and the change (NULL without one)."""
    s = read_sources(spark, source_dir)
    so = s.items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    r = s.reviews.distinct().select("order_id", "review_score", "review_creation_date")
    m = (so.join(r, "order_id")
         .groupBy("seller_id", dates.month_key(F.col("review_creation_date")).alias("month"))
         .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))
    prev = m.select("seller_id",
                    dates.month_key(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1))
                    .alias("month"), F.col("avg_score").alias("prev_avg_score"))
    return (m.join(prev, ["seller_id", "month"], "left")
            .select("seller_id", "month", "reviews", "avg_score", "prev_avg_score",
                    (F.col("avg_score") - F.col("prev_avg_score")).alias("score_change")))


def delivery_estimate_accuracy_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller over its delivered orders: the share delivered by the estimated date, and
    the mean and worst slack (estimate minus delivery) in days."""
    s = read_sources(spark, source_dir)
    delivered = s.orders.where((F.col("order_status") == "delivered")
                               & F.col("order_delivered_customer_date").isNotNull()
                               & F.col("order_estimated_delivery_date").isNotNull())
    so = (s.items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
          .join(delivered.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date"),
                "order_id"))
    slack = dates.days_between_ts(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    on_time = F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    return so.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (F.count(F.when(on_time, 1)) / F.count(F.lit(1))).alias("on_time_share"),
        F.avg(slack).alias("avg_slack_days"), F.min(slack).alias("worst_slack_days"))


SELLER_RESPONSE_TO_LOW_REVIEWS_SQL = """
WITH so AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
h AS (SELECT seller_id, CAST(order_approved_at AS DATE) AS day,
             (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600000000.0 AS hours
      FROM so JOIN shop_orders USING (order_id) WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL),
low AS (SELECT DISTINCT seller_id, CAST(review_creation_date AS DATE) AS day FROM so JOIN order_reviews USING (order_id) WHERE review_score <= 2),
c AS (SELECT low.seller_id, low.day, avg(hours) FILTER (h.day < low.day) AS before, avg(hours) FILTER (h.day > low.day) AS after
      FROM low LEFT JOIN h ON h.seller_id = low.seller_id AND h.day BETWEEN low.day - 28 AND low.day + 28 GROUP BY 1, 2)
SELECT seller_id, count(*) AS low_review_days, count(after - before) AS compared_days, avg(after - before) AS avg_change_hours,
       avg(after - before) < 0 AS faster
FROM c GROUP BY 1
"""


def seller_response_to_low_reviews(spark: SparkSession, source_dir: str, low: int = 2, days: int = 28) -> DataFrame:
    """Per seller with low reviews: how much faster or slower orders reach the carrier in the
    ``days`` after a day with one than in the ``days`` before it, on average over such days.

    Orders are first added up per seller and day, so the windows hold days and not orders, even for
    a seller with a large share of all sales.
    """
    s = read_sources(spark, source_dir)
    sold = s.items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    hours = dates.hours_between(F.col("order_delivered_carrier_date"), F.col("order_approved_at"))
    handed = (sold.join(s.orders.select("order_id", F.to_date("order_approved_at").alias("day"), hours.alias("hours")), "order_id")
              .where(F.col("hours").isNotNull())
              .select("seller_id", "day", "hours", F.lit(1).alias("orders"), F.lit(0).alias("low")))
    reviewed = (sold.join(s.reviews.where(F.col("review_score") <= low).select("order_id", F.to_date("review_creation_date").alias("day")), "order_id")
                .select("seller_id", "day", F.lit(0.0).alias("hours"), F.lit(0).alias("orders"), F.lit(1).alias("low")))
    daily = (handed.unionByName(reviewed).groupBy("seller_id", "day")
             .agg(F.sum("hours").alias("hours"), F.sum("orders").alias("orders"), F.max("low").alias("low")))
    near = Window.partitionBy("seller_id").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))

    def mean(first: int, last: int):
        n = F.sum("orders").over(near.rangeBetween(first, last))
        return F.when(n > 0, F.sum("hours").over(near.rangeBetween(first, last)) / n)

    change = F.avg(F.col("after") - F.col("before"))
    return (daily.select("seller_id", "low", mean(-days, -1).alias("before"), mean(1, days).alias("after")).where("low = 1")
            .groupBy("seller_id").agg(F.count(F.lit(1)).alias("low_review_days"), F.count(F.col("after") - F.col("before")).alias("compared_days"),
                                      change.alias("avg_change_hours"), (change < 0).alias("faster")))
