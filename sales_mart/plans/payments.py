"""Payment analytics: reconciliation against items, monthly type mix and installments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.operators import common
from sales_mart.sources.tables import read_sources

P = common.PURCHASE

PAYMENT_RECONCILIATION_SQL = """
WITH it AS (SELECT order_id, count(*) AS item_rows,
                   sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS item_total
            FROM order_items GROUP BY 1),
pa AS (SELECT order_id, count(*) AS payment_rows, sum(CAST(payment_value AS DECIMAL(12,2))) AS paid_total
       FROM order_payments GROUP BY 1),
r AS (SELECT o.order_id, COALESCE(it.item_rows, 0) AS item_rows, COALESCE(it.item_total, 0) AS item_total,
             COALESCE(pa.payment_rows, 0) AS payment_rows, COALESCE(pa.paid_total, 0) AS paid_total
      FROM shop_orders o LEFT JOIN it USING (order_id) LEFT JOIN pa USING (order_id))
SELECT order_id, item_rows, item_total, payment_rows, paid_total, paid_total - item_total AS difference,
       CASE WHEN item_rows = 0 THEN 'no_items' WHEN payment_rows = 0 THEN 'unpaid'
            WHEN abs(paid_total - item_total) <= 0.01 THEN 'match'
            WHEN paid_total - item_total > 0 THEN 'over' ELSE 'under' END AS status
FROM r
"""

PAYMENT_TYPE_MIX_MONTHLY_SQL = """
WITH p AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type, p.order_id,
                  CAST(p.payment_value AS DECIMAL(12,2)) AS v
           FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
           WHERE o.order_purchase_timestamp IS NOT NULL),
g AS (SELECT month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(v) AS value
      FROM p GROUP BY 1, 2)
SELECT month, payment_type, payments, orders, value,
       CASE WHEN sum(value) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share
FROM g
"""

INSTALLMENT_PROFILE_SQL = """
SELECT payment_type, payment_installments, count(*) AS payments,
       sum(CAST(payment_value AS DECIMAL(12,2))) AS total_value,
       CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DOUBLE) / count(*) AS avg_value,
       max(CAST(payment_value AS DECIMAL(12,2))) AS max_value
FROM order_payments GROUP BY 1, 2
"""


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: item rows and price + freight total against payment rows and amount paid,
    with a status of no_items, unpaid, match (within a cent), over or under."""
    s = read_sources(spark, source_dir)
    items = s.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(F.col("price") + F.col("freight_value")).alias("item_total"))
    pays = s.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"),
                                             F.sum("payment_value").alias("paid_total"))
    r = (s.orders.select("order_id").join(items, "order_id", "left").join(pays, "order_id", "left")
         .select("order_id",
                 F.coalesce("item_rows", F.lit(0).cast("long")).alias("item_rows"),
                 F.coalesce("item_total", F.lit(0).cast("decimal(23,2)")).cast("decimal(22,2)").alias("item_total"),
                 F.coalesce("payment_rows", F.lit(0).cast("long")).alias("payment_rows"),
                 F.coalesce("paid_total", common.zero_money()).alias("paid_total")))
    diff = F.col("paid_total") - F.col("item_total")
    status = (F.when(F.col("item_rows") == 0, "no_items").when(F.col("payment_rows") == 0, "unpaid")
              .when(F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)"), "match")
              .when(diff > 0, "over").otherwise("under"))
    return r.select("*", diff.alias("difference"), status.alias("status"))


def payment_type_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month and payment type: payments, orders, value and share of the month."""
    s = read_sources(spark, source_dir)
    rows = (s.payments.join(s.orders.where(F.col(P).isNotNull()).select("order_id", P), "order_id")
            .withColumn("month", common.month_of()))
    g = rows.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"))
    totals = g.groupBy("month").agg(F.sum("value").alias("__total"))
    return g.join(totals, "month").select(
        "month", "payment_type", "payments", "orders", "value",
        F.when(F.col("__total") == 0, F.lit(None))
        .otherwise(F.col("value").cast("double") / F.col("__total").cast("double")).alias("value_share"))


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment counts and values per payment type and number of installments."""
    p = read_sources(spark, source_dir).payments
    return (p.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value"),
                 F.max("payment_value").alias("max_value"))
            .select("payment_type", "payment_installments", "payments", "total_value",
                    (F.col("total_value").cast("double") / F.col("payments")).alias("avg_value"),
                    "max_value"))


INSTALLMENT_CASH_SCHEDULE_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, CAST(round(payment_value * 100) AS BIGINT) AS cents, greatest(payment_installments, 1) AS n,
                  year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
           FROM (SELECT DISTINCT * FROM order_payments) d JOIN shop_orders o USING (order_id)
           WHERE order_purchase_timestamp IS NOT NULL),
parts AS (SELECT m, m + k AS due, CASE WHEN k = 0 THEN cents - (n - 1) * (cents // n) ELSE cents // n END AS cents
          FROM (SELECT *, unnest(range(0, n)) AS k FROM p) t),
months AS (SELECT unnest(range((SELECT min(due) FROM parts), (SELECT max(due) + 1 FROM parts))) AS month)
SELECT format('{:04d}-{:02d}', month // 12, month % 12 + 1) AS month, count(*) FILTER (due = month) AS due_parts,
       COALESCE(sum(cents) FILTER (due = month), 0) / 100 AS due_amount, COALESCE(sum(cents) FILTER (due > month), 0) / 100 AS outstanding
FROM months LEFT JOIN parts ON parts.m <= month AND due >= month GROUP BY months.month
"""


def installment_cash_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money due in every calendar month when payments are spread over their installments, and what
    is still outstanding then from purchases so far.

    Parts are equal whole cents and the first one takes the remainder. Exactly repeated payment rows
    count once. A payment enters the sums where its parts begin and leaves them where they end, so
    it takes the same work whatever its number of installments.
    """
    s = read_sources(spark, source_dir)
    bought = s.orders.where(F.col(P).isNotNull()).select("order_id", (F.year(P) * 12 + F.month(P) - 1).alias("month"))
    n, cents = F.greatest("payment_installments", F.lit(1)), (F.col("payment_value") * 100).cast("long")
    paid = (s.payments.distinct().join(bought, "order_id")
            .select("month", n.alias("n"), cents.alias("cents"), F.call_function("div", cents, n.cast("long")).alias("part")))
    begin = F.struct(F.col("month"), F.lit(1).alias("parts"), F.col("part"), (F.col("cents") - F.col("part") * F.col("n")).alias("extra"), "cents")
    end = F.struct((F.col("month") + F.col("n")).alias("month"), F.lit(-1).alias("parts"), (-F.col("part")).alias("part"),
                   F.lit(0).cast("long").alias("extra"), F.lit(0).cast("long").alias("cents"))
    changes = (paid.select(F.explode(F.array(begin, end)).alias("c")).groupBy("c.month")
               .agg(*[F.sum(f"c.{c}").alias(c) for c in ("parts", "part", "extra", "cents")]))
    span = changes.agg(F.min("month").alias("first"), (F.max("month") - 1).alias("last")).where(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last")).alias("month")).join(changes, "month", "left").na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per calendar month
    due = months.select("month", F.sum("parts").over(so_far).alias("due_parts"), (F.sum("part").over(so_far) + F.col("extra")).alias("due"),
                        F.sum("cents").over(so_far).alias("bought"))

    def money(c) -> F.Column:
        return (c.cast("decimal(24,0)") / 100).cast("decimal(22,2)")

    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return due.select(label.alias("month"), "due_parts", money(F.col("due")).alias("due_amount"),
                      money(F.col("bought") - F.sum("due").over(so_far)).alias("outstanding"))
