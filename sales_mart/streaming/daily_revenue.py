"""Running per-day revenue from a stream of sold items.

Items are joined to their order (read whole) and grouped by the order's purchase day, so a
late item is counted in the day it belongs to. Sums and the distinct-order count are kept by
two stateful queries (a streaming aggregation cannot count distinct values directly; the
second query de-duplicates (day, order) pairs first). Both save state in their checkpoints
and append their complete, day-sized result as a snapshot per batch (the newest is read), so a
restart never double counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.streaming.sources import append_snapshot, latest_snapshot, read_arrivals, run_to_end

P = "order_purchase_timestamp"


def _order_days(orders: DataFrame) -> DataFrame:
    """Purchase day per order, the static side of the join, cached for the run."""
    return (orders.where(F.col(P).isNotNull()).select("order_id", F.to_date(P).alias("purchase_date"))
            .persist(StorageLevel.MEMORY_AND_DISK))


def _snapshot(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        append_snapshot(df, path, batch_id)
    return write


def run_daily_revenue(spark: SparkSession, incoming_items_dir: str, orders: DataFrame, out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    order_days = _order_days(orders)
    rows = read_arrivals(spark, model.ITEMS, incoming_items_dir, max_files_per_trigger).join(order_days, "order_id")
    sums = rows.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("item_rows"),
                                             F.sum("price").alias("revenue"),
                                             F.sum("freight_value").alias("freight"))
    orders_per_day = (rows.select("purchase_date", "order_id").dropDuplicates(["purchase_date", "order_id"])
                      .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders")))
    try:
        for name, agg in (("sums", sums), ("orders", orders_per_day)):
            q = (agg.writeStream.outputMode("complete").foreachBatch(_snapshot(f"{out_dir}/{name}"))
                 .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                 .trigger(availableNow=True).start())
            run_to_end(q)
    finally:
        order_days.unpersist()


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = latest_snapshot(spark, f"{out_dir}/sums", "purchase_date date, item_rows long, revenue decimal(22,2), freight decimal(22,2)")
    orders = latest_snapshot(spark, f"{out_dir}/orders", "purchase_date date, orders long")
    return sums.join(orders, "purchase_date").select("purchase_date", "item_rows", "revenue", "freight", "orders")
