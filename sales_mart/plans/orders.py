"""Order lifecycle analytics: timeline anomalies, status mix, overdue orders, stage durations
and delivery delays."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.functions import dates
from sales_mart.operators import common, ranking
from sales_mart.sources.tables import read_sources

P = common.PURCHASE
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
OVERDUE_AS_OF = dt.datetime(2018, 10, 1)

ORDER_TIMELINE_ANOMALIES_SQL = """
SELECT order_id, anomaly, order_status, order_purchase_timestamp FROM (
  SELECT *, 'approved_before_purchase' AS anomaly FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT *, 'carrier_before_purchase' FROM shop_orders WHERE order_delivered_carrier_date < order_purchase_timestamp
  UNION ALL SELECT *, 'delivered_before_carrier' FROM shop_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
  UNION ALL SELECT *, 'delivered_without_date' FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
  UNION ALL SELECT *, 'date_without_delivery' FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'
) t
"""

ORDER_STATUS_MONTHLY_SQL = """
WITH m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, count(*) AS orders
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT month, order_status, orders, orders / sum(orders) OVER (PARTITION BY month) AS share FROM m
"""

OVERDUE_OPEN_ORDERS_SQL = """
SELECT order_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), DATE '2018-10-01') AS INT) AS days_overdue
FROM shop_orders
WHERE order_purchase_timestamp <= TIMESTAMP '2018-10-01 00:00:00' AND order_delivered_customer_date IS NULL
  AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
  AND order_estimated_delivery_date < TIMESTAMP '2018-10-01 00:00:00'
"""

FULFILLMENT_STAGE_DURATIONS_SQL = """
WITH d AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
                  (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0 AS a,
                  (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400000000.0 AS h,
                  (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400000000.0 AS dd
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT month, count(*) AS orders, median(a) AS median_approval_hours, median(h) AS median_handover_days,
       median(dd) AS median_delivery_days
FROM d GROUP BY 1
"""

DELIVERY_DELAY_BY_STATE_SQL = """
WITH o AS (SELECT o.*, c.customer_state FROM shop_orders o
           JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c ON o.customer_id = c.customer_id
           WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
             AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, count(*) AS delivered_orders,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS avg_delay_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS avg_transit_days
FROM o GROUP BY 1
"""


def order_timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order and broken lifecycle rule. Comparisons are strict and never fire on
    a NULL timestamp; a NULL status fires neither status rule."""
    o = read_sources(spark, source_dir).orders
    c, status = F.col, F.col("order_status")
    rules = {
        "approved_before_purchase": c(APPROVED) < c(P),
        "carrier_before_purchase": c(CARRIER) < c(P),
        "delivered_before_carrier": c(DELIVERED) < c(CARRIER),
        "delivered_without_date": (status == "delivered") & c(DELIVERED).isNull(),
        "date_without_delivery": c(DELIVERED).isNotNull() & (status != "delivered"),
    }
    # One pass over the orders: each row carries the names of the rules it breaks.
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                      lambda x: x.isNotNull())
    return (o.select("order_id", "order_status", P, F.explode(broken).alias("anomaly"))
            .select("order_id", "anomaly", "order_status", P))


def order_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts per purchase month and status with the status's share of the month."""
    o = read_sources(spark, source_dir).orders.where(F.col(P).isNotNull())
    m = o.groupBy(common.month_of().alias("month"), "order_status").agg(F.count(F.lit(1)).alias("orders"))
    totals = m.groupBy("month").agg(F.sum("orders").alias("__total"))
    return m.join(totals, "month").select("month", "order_status", "orders",
                                          (F.col("orders") / F.col("__total")).alias("share"))


def overdue_open_orders(spark: SparkSession, source_dir: str, as_of: dt.datetime = OVERDUE_AS_OF) -> DataFrame:
    """Orders purchased by ``as_of`` that are neither delivered, canceled nor unavailable and
    whose estimated delivery lies before ``as_of``, with the days they are overdue."""
    o = read_sources(spark, source_dir).orders
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")  # zone-free, whatever the session zone
    status = F.col("order_status")
    open_ = status.isNull() | ~status.isin("canceled", "unavailable")
    return (o.where((F.col(P) <= t) & F.col(DELIVERED).isNull() & open_ & (F.col(ESTIMATED) < t))
            .select("order_id", "order_status", P, ESTIMATED,
                    F.datediff(F.to_date(t), F.to_date(ESTIMATED)).alias("days_overdue")))


def fulfillment_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly exact medians of approval hours, carrier-handover days and delivery days."""
    o = read_sources(spark, source_dir).orders.where(F.col(P).isNotNull())
    d = o.select(common.month_of().alias("month"),
                 dates.hours_between(F.col(APPROVED), F.col(P)).alias("approval_hours"),
                 dates.days_between_ts(F.col(CARRIER), F.col(APPROVED)).alias("handover_days"),
                 dates.days_between_ts(F.col(DELIVERED), F.col(CARRIER)).alias("delivery_days"))
    out = d.groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    medians = [ranking.exact_median(d, ["month"], c, f"median_{c}")
               for c in ("approval_hours", "handover_days", "delivery_days")]
    out = reduce(lambda acc, m: acc.join(m, "month", "left"), medians, out)
    return out.select("month", "orders", "median_approval_hours", "median_handover_days",
                      "median_delivery_days")


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per customer state: mean delay against the estimate, late share and
    mean transit days."""
    s = read_sources(spark, source_dir)
    delivered = s.orders.where((F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull()
                               & F.col(ESTIMATED).isNotNull())
    rows = delivered.join(s.customers.select("customer_id", "customer_state").distinct(), "customer_id")
    late = F.col(DELIVERED) > F.col(ESTIMATED)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(dates.days_between_ts(F.col(DELIVERED), F.col(ESTIMATED))).alias("avg_delay_days"),
        F.count(F.when(late, 1)).alias("late_orders"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.avg(dates.days_between_ts(F.col(DELIVERED), F.col(P))).alias("avg_transit_days"))


ORDER_BACKLOG_DAILY_SQL = """
WITH o AS (SELECT order_purchase_timestamp AS p, order_approved_at AS a, order_delivered_carrier_date AS c,
                  order_delivered_customer_date AS d, order_estimated_delivery_date AS e
           FROM shop_orders
           WHERE order_purchase_timestamp IS NOT NULL
             AND (order_status IS NULL OR (order_status NOT IN ('canceled', 'unavailable')
                  AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)))),
days AS (SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS night
         FROM (SELECT unnest(generate_series((SELECT date_trunc('day', min(p)) FROM o), (SELECT max(p) FROM o), INTERVAL 1 DAY)) AS d) t),
open AS (SELECT day, CASE WHEN c < night THEN 3 WHEN a < night THEN 2 WHEN p IS NOT NULL THEN 1 END AS stage, e < night AS overdue
         FROM days LEFT JOIN o ON p < night AND (d IS NULL OR d >= night))
SELECT day, count(*) FILTER (stage = 1) AS awaiting_approval, count(*) FILTER (stage = 2) AS awaiting_handover,
       count(*) FILTER (stage = 3) AS in_transit, count(stage) AS open_orders, count(*) FILTER (overdue) AS overdue_orders
FROM open GROUP BY day
"""


def order_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at the end of every calendar day by the stage they wait in, and how many of them
    are past their estimated delivery.

    Orders whose end is unknown stay out: canceled or unavailable ones, and those marked delivered
    without a delivery time. Each order counts once where a stage begins and once where it ends, and
    running sums over the days give the stock; so no order is repeated for each day it is open.
    """
    status = F.coalesce("order_status", F.lit(""))
    o = read_sources(spark, source_dir).orders.where(
        F.col(P).isNotNull() & ~status.isin("canceled", "unavailable") & ((status != "delivered") | F.col(DELIVERED).isNotNull()))
    never = F.lit(dt.date(9999, 12, 31))
    bought, approved, shipped, done, due = (F.coalesce(F.to_date(c), never) for c in (P, APPROVED, CARRIER, DELIVERED, ESTIMATED))
    spans = {  # first day in the stage, first day after it
        "awaiting_approval": (bought, F.least(approved, shipped, done)),
        "awaiting_handover": (F.greatest(bought, approved), F.least(shipped, done)),
        "in_transit": (F.greatest(bought, shipped), done),
        "overdue_orders": (F.greatest(bought, due), done),
    }
    steps = [F.struct(F.when(first < after, day).alias("day"), F.lit(name).alias("stage"), F.lit(n).alias("n"))
             for name, (first, after) in spans.items() for day, n in ((first, 1), (after, -1))]
    changes = (o.select(F.explode(F.array(*steps)).alias("s")).where(F.col("s.day").isNotNull()).groupBy("s.day")
               .agg(*[F.sum(F.when(F.col("s.stage") == name, F.col("s.n")).otherwise(0)).alias(name) for name in spans]))
    bounds = o.agg(F.min(F.to_date(P)).alias("first"), F.max(F.to_date(P)).alias("last")).where(F.col("first").isNotNull())
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per calendar day
    stock = days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans])
    waiting = ["awaiting_approval", "awaiting_handover", "in_transit"]
    return stock.select("day", *waiting, reduce(lambda a, b: a + b, map(F.col, waiting)).alias("open_orders"), "overdue_orders")
