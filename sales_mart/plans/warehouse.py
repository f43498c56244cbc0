"""Warehouse jobs: the full star-schema build and the repeat-safe daily load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.functions import dates
from sales_mart.operators import incremental, slicing, star
from sales_mart.session import fresh_database
from sales_mart.sources import catalog
from sales_mart.sources.lake import lake_table_exists, read_lake_table
from sales_mart.sources.tables import Sources


def open_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] = model.LAKE_TABLES,
                since: dt.date | None = None) -> dict[str, DataFrame]:
    """The tables of a lake (``<folder>/<table>/``) or of a source folder
    (``<folder>/<table>.parquet``), whichever layout the folder has. For a lake, ``since``
    limits the order-level tables to partitions ingested on or after that day."""
    if all(lake_table_exists(spark, folder, t) for t in tables):
        return {t: read_lake_table(spark, folder, t, since) for t in tables}
    return Sources(spark, folder).bundle(tables)


def warehouse_counts(spark: SparkSession, database: str | None) -> DataFrame:
    """Row count of each warehouse table, read back from the catalog."""
    return slicing.row_counts(
        {t: catalog.read_table(spark, database, t) for t in model.WAREHOUSE_TABLES},
        "table_name", "row_count")


def build_full(spark: SparkSession, tables: dict[str, DataFrame], database: str | None) -> None:
    """Write the four dimensions, then the fact, replacing earlier versions."""
    schema = star.star_schema(tables, items_first=True)
    for name in model.DIMENSIONS:
        catalog.overwrite_table(schema[name], database, name)
    catalog.overwrite_table(clustered_fact(schema[model.FACT_SALES]), database, model.FACT_SALES)


def clustered_fact(facts: DataFrame) -> DataFrame:
    """Fact rows with each order in one file, so that a stopped write leaves whole orders, and
    sorted by purchase time inside it, so Parquet row-group statistics on ``date_id`` let
    date-bounded reads (and the daily load's check) skip most of the table."""
    return facts.repartition("order_id").sortWithinPartitions("date_id")


def load_day(spark: SparkSession, tables: dict[str, DataFrame], database: str | None,
             run_date: dt.date) -> None:
    """Add one purchase day to an existing star schema.

    Each dimension receives the day's rows whose key it lacks; the fact receives the day's
    fact rows of orders it does not hold yet. Dimensions go first and the fact last, so a run
    stopped midway is completed by running it again. A day without orders changes nothing.
    """
    day = slicing.day_slice(tables, run_date, materialize=True)
    if day[model.ORDERS].isEmpty():
        return
    day_schema = star.star_schema(day)
    on_day = {model.DIM_DATE: dates.day_range_predicate(F.col("full_date"), run_date)}
    for name in model.DIMENSIONS:
        incremental.insert_missing(spark, day_schema[name], database, name, model.DIM_KEYS[name],
                                   target_filter=on_day.get(name))
    if catalog.table_exists(spark, database, model.FACT_SALES):
        table = catalog.read_table(spark, database, model.FACT_SALES)
        catalog.append_table(missing_facts(day, table, run_date).select(*table.columns), database, model.FACT_SALES)
    else:
        catalog.overwrite_table(clustered_fact(day_schema[model.FACT_SALES]), database, model.FACT_SALES)


def missing_facts(day: dict[str, DataFrame], table: DataFrame, run_date: dt.date) -> DataFrame:
    """The fact rows of the day's orders that ``table`` lacks.

    An order's fact rows all carry its purchase time, so orders of this day can only be present
    among the fact rows dated on this day. Orders that are loaded leave before the fact is built.
    """
    present = table.where(dates.day_range_predicate(F.col("date_id"), run_date))
    orders = incremental.rows_with_new_keys(day[model.ORDERS], present, "order_id", null_safe=False)
    return clustered_fact(star.star_schema({**day, model.ORDERS: orders})[model.FACT_SALES])


def warehouse_full_build(spark: SparkSession, lake_dir: str, database: str | None = None) -> DataFrame:
    """Build the five warehouse tables from the whole lake into ``database`` (a new database
    under the shared root when not given) and return their row counts."""
    database = database or fresh_database(spark)
    build_full(spark, open_tables(spark, lake_dir), database)
    return warehouse_counts(spark, database)


def warehouse_daily_load(spark: SparkSession, lake_dir: str, database: str,
                         run_date: dt.date | str) -> DataFrame:
    """Load one purchase day from the lake into an existing warehouse; return row counts."""
    day = slicing.date_literal(run_date)
    load_day(spark, open_tables(spark, lake_dir, since=day), database, day)
    return warehouse_counts(spark, database)


def bucket_orders(spark: SparkSession, tables: dict[str, DataFrame], database: str | None, buckets: int = 200) -> None:
    """Keep the orders, items, payments and reviews in tables bucketed by ``order_id``.

    Where full builds are frequent, this saves each one the shuffle of these four tables. Orders
    that the tables hold already are skipped, so a slice can be added day by day and a repeat adds
    nothing. Take at least as many buckets as the session has shuffle partitions, or Spark shuffles
    again.
    """
    for name in (model.ITEMS, model.PAYMENTS, model.REVIEWS, model.ORDERS):
        rows = tables[name]
        if catalog.table_exists(spark, database, name):
            rows = incremental.rows_with_new_keys(rows, catalog.read_table(spark, database, name), "order_id", null_safe=False)
        catalog.append_bucketed(rows, database, name, "order_id", buckets)


def with_bucketed_orders(spark: SparkSession, tables: dict[str, DataFrame], database: str | None) -> dict[str, DataFrame]:
    """``tables`` with the four that ``bucket_orders`` keeps read from there."""
    return {**tables, **{name: catalog.read_table(spark, database, name) for name in (model.ORDERS, model.ITEMS, model.PAYMENTS, model.REVIEWS)}}


def fact_sales_bucketed(spark: SparkSession, source_dir: str, database: str | None = None, buckets: int | None = None) -> DataFrame:
    """The sales fact built from bucketed order tables (in a new database when none is given)."""
    database, tables = database or fresh_database(spark, "buckets"), open_tables(spark, source_dir)
    bucket_orders(spark, tables, database, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return star.star_schema(with_bucketed_orders(spark, tables, database))[model.FACT_SALES]


def removable_versions(spark: SparkSession, database: str | None, keep_days: int = 7, as_of: dt.datetime | None = None) -> DataFrame:
    """The folders that full builds left behind and nobody has needed for ``keep_days``: replaced
    versions and those of stopped builds, with their size.

    The current version and a build that still writes are never listed. Nothing is removed here:
    hand the list to whoever manages the storage.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    unused = F.col("unused_since") < F.lit(as_of - dt.timedelta(days=keep_days))
    return catalog.table_versions(spark, database).where((F.col("state") != "current") & unused)
