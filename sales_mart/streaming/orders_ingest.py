"""Continuous ingest of arriving orders into the lake, dropping re-sent orders.

Every micro-batch keeps the first arriving row of each order id and appends only ids the lake
orders table does not hold yet. Progress is saved in the checkpoint folder; a batch that is
replayed after a stop finds its rows already in the lake and adds nothing, so the lake holds
each order id exactly once whatever the stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.operators import incremental
from sales_mart.sources.lake import append_to_lake, lake_table_started, read_lake_table
from sales_mart.streaming.sources import read_arrivals, run_to_end

COLUMNS = list(model.SCHEMAS[model.ORDERS].fieldNames())


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The first arriving row per non-NULL order id of a batch (a grouped min, so a re-sent
    id with many copies is combined before the shuffle)."""
    first = (batch.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.min(F.struct("__arrival", *[c for c in COLUMNS if c != "order_id"])).alias("r")))
    return first.select("order_id", *[F.col(f"r.{c}").alias(c) for c in COLUMNS if c != "order_id"])


def append_new_orders(spark: SparkSession, batch: DataFrame, lake_dir: str) -> None:
    rows = first_arrivals(batch)
    if lake_table_started(spark, lake_dir, model.ORDERS):
        rows = incremental.rows_with_new_keys(rows, read_lake_table(spark, lake_dir, model.ORDERS),
                                              "order_id", null_safe=False)
    # each order goes into the partition of its purchase day (see the lake's ingest dates)
    append_to_lake(rows.select(*COLUMNS), lake_dir, model.ORDERS, F.to_date("order_purchase_timestamp"))


def ingest_order_stream(spark: SparkSession, incoming_dir: str, lake_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 1, trigger: dict | None = None) -> None:
    """Run the ingest over the files that have arrived (or continuously with a processing-
    time ``trigger``, e.g. ``{"processingTime": "1 minute"}``)."""
    stream = read_arrivals(spark, model.ORDERS, incoming_dir, max_files_per_trigger, with_arrival=True)
    query = (stream.writeStream.foreachBatch(lambda df, _: append_new_orders(spark, df, lake_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        run_to_end(query)
