"""The sales fact built incrementally as item rows arrive.

Each micro-batch first reduces the static order, customer, seller, product, payment and review
tables to what its items refer to, so the tables themselves are never shuffled. Then it joins
them exactly as the batch fact does. Every batch writes a folder of its own and records it when it
is complete. A batch that is replayed after a stop finds its record and writes nothing, and a folder
without a record is not read, so each item row lands exactly once.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sales_mart import model
from sales_mart.operators import slicing, star
from sales_mart.sources.lake import record_version, recorded_versions
from sales_mart.streaming.sources import read_arrivals, run_to_end


def build_fact_stream(spark: SparkSession, incoming_items_dir: str, tables: dict[str, DataFrame],
                      fact_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                      trigger: dict | None = None) -> None:
    items = read_arrivals(spark, model.ITEMS, incoming_items_dir, max_files_per_trigger)
    static = _static_side(tables)
    query = (items.writeStream.foreachBatch(lambda batch, number: append_facts(batch, number, static, fact_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        try:
            run_to_end(query)
        finally:
            for df in static.values():
                df.unpersist()


def append_facts(items: DataFrame, number: int, static: dict[str, DataFrame], fact_dir: str) -> None:
    """Write the fact rows of the items of batch ``number``, unless that is done already."""
    spark, root = items.sparkSession, fact_dir.rstrip("/")
    if number in recorded_versions(spark, root, model.FACT_SALES):
        return
    items = items.persist(StorageLevel.MEMORY_AND_DISK)
    items.count()  # with a known size its keys can be broadcast instead of shuffling the static tables
    orders = slicing.with_keys(static[model.ORDERS], "order_id", slicing.keys_in(items, "order_id"))
    t = slicing.linked_rows({**static, model.ITEMS: items}, orders)
    fact = star.fact_sales(t[model.ORDERS], t[model.ITEMS], t[model.PAYMENTS], t[model.REVIEWS],
                           t[model.CUSTOMERS], t[model.SELLERS], t[model.PRODUCTS])
    folder = f"batch-{number}-{uuid.uuid4().hex[:12]}"
    fact.write.parquet(f"{root}/{folder}")
    record_version(spark, root, model.FACT_SALES, folder, number)
    items.unpersist()


def _static_side(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The static tables narrowed to the columns the fact needs and kept for the whole run,
    so micro-batches do not re-read them from their files; a lost cached block is recomputed
    from the files."""
    t = tables
    narrow = {
        model.ORDERS: t[model.ORDERS].select("order_id", "customer_id", "order_purchase_timestamp"),
        model.PAYMENTS: t[model.PAYMENTS].select("order_id", "payment_value"),
        model.REVIEWS: t[model.REVIEWS].select("order_id"),
        model.CUSTOMERS: t[model.CUSTOMERS].select("customer_id"),
        model.SELLERS: t[model.SELLERS].select("seller_id"),
        model.PRODUCTS: star.clean_products(t[model.PRODUCTS]),
    }
    return {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in narrow.items()}


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The fact rows of all finished batches."""
    root = fact_dir.rstrip("/")
    return spark.read.parquet(*[f"{root}/{folder}" for folder in recorded_versions(spark, root, model.FACT_SALES).values()])
