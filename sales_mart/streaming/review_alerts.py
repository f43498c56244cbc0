"""Alerts on sellers that collect several low review scores on one day, from a review stream.

Exactly repeated review rows count once (streaming de-duplication). A low review counts
against each distinct seller of its order's items (read whole). One stateful query counts
low reviews per seller and day and appends an alert the first time a seller-day reaches the
threshold; a second counts the distinct orders behind them. A micro-batch writes only the
seller-days that it changed. Counts, alerts and progress all survive restarts through the
checkpoints; an alert already written is never written again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.operators import incremental
from sales_mart.sources.lake import has_data_files
from sales_mart.streaming.sources import read_arrivals, run_to_end

KEY = ["seller_id", "review_date"]


def _low_review_sellers(spark: SparkSession, incoming_reviews_dir: str, sellers: DataFrame,
                        max_files: int) -> DataFrame:
    reviews = read_arrivals(spark, model.REVIEWS, incoming_reviews_dir, max_files)
    # De-duplicate on a SHA-256 digest of the whole row rather than on the row itself, so the
    # state keeps 32 bytes per review instead of its text (messages run to many kilobytes).
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in model.SCHEMAS[model.REVIEWS].fieldNames()])), 256)
    reviews = reviews.withColumn("__row", digest).dropDuplicates(["__row"])
    low = reviews.where(F.col("review_score") <= 2).select(
        "review_id", "order_id", F.to_date("review_creation_date").alias("review_date"))
    return low.join(sellers, "order_id")


def run_low_review_alerts(spark: SparkSession, incoming_reviews_dir: str, items: DataFrame, out_dir: str,
                          checkpoint_dir: str, threshold: int = 3, max_files_per_trigger: int = 1) -> None:
    """Run the alert queries over the reviews that have arrived; ``items`` is read whole."""
    # the static side: distinct (order, seller) pairs, cached for the run
    sellers = (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _run_alert_queries(spark, _low_review_sellers(spark, incoming_reviews_dir, sellers, max_files_per_trigger),
                           out_dir, checkpoint_dir, threshold)
    finally:
        sellers.unpersist()


def _run_alert_queries(spark: SparkSession, rows: DataFrame, out_dir: str, checkpoint_dir: str,
                       threshold: int) -> None:
    alerts_dir = f"{out_dir}/alerts"

    def on_counts(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.write.mode("append").parquet(f"{out_dir}/counts")
        reached = df.where(F.col("low_reviews") >= threshold).select(*KEY, F.lit(batch_id).alias("alert_batch"))
        if has_data_files(spark, alerts_dir):
            seen = spark.read.parquet(alerts_dir)
            key = F.concat_ws("|", "seller_id", F.col("review_date").cast("string"))
            reached = (reached.withColumn("__k", key)
                       .transform(lambda r: incremental.rows_with_new_keys(
                           r, seen.withColumn("__k", key), "__k", null_safe=False))
                       .drop("__k"))
        reached.write.mode("append").parquet(alerts_dir)
        df.unpersist()

    counts = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("low_reviews"))
    q = (counts.writeStream.outputMode("update").foreachBatch(on_counts)
         .option("checkpointLocation", f"{checkpoint_dir}/counts").trigger(availableNow=True).start())
    run_to_end(q)
    orders = (rows.select(*KEY, "order_id").dropDuplicates([*KEY, "order_id"])
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("orders")))
    q = (orders.writeStream.outputMode("update")
         .foreachBatch(lambda df, _: df.write.mode("append").parquet(f"{out_dir}/orders"))
         .option("checkpointLocation", f"{checkpoint_dir}/orders").trigger(availableNow=True).start())
    run_to_end(q)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerted seller-days with their final low-review and order counts."""
    alerts = spark.read.schema("seller_id string, review_date date").parquet(f"{out_dir}/alerts").distinct()

    def final(name: str, column: str) -> DataFrame:
        rows = spark.read.schema(f"seller_id string, review_date date, {column} long").parquet(f"{out_dir}/{name}")
        return rows.groupBy(*KEY).agg(F.max(column).alias(column))  # counts only grow

    counts, orders = final("counts", "low_reviews"), final("orders", "orders")
    return alerts.join(counts, KEY).join(orders, KEY).select(*KEY, "low_reviews", "orders")
