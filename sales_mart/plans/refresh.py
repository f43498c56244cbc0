"""Jobs that put right what is already in the lake and the warehouse.

Daily runs add the rows of new orders and never look back. ``refresh`` brings in what changes after
an order's purchase day: its status and delivery, later payments and reviews, corrected customers
and products. ``take_over_lake`` cleans a lake that was filled by jobs that appended the same rows
again and again and kept money in floating point.

Both compare before they write. A table without a difference is left alone, so a repeated run changes
nothing and a stopped one is completed by starting it again. Tables that differ are rewritten whole,
which suits a weekly or monthly job rather than an hourly one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sales_mart import model
from sales_mart.operators import slicing, star
from sales_mart.operators.comparison import row_changes, row_digest
from sales_mart.plans import warehouse
from sales_mart.plans.lake import source_bundle
from sales_mart.session import checkpointed
from sales_mart.sources import catalog
from sales_mart.sources.lake import lake_path, lake_table_exists, lake_table_started, read_lake_table, replace_lake_table
from sales_mart.sources.tables import conform

Changes = dict[str, tuple[int, int, int]]  # per table: its rows now, rows removed, rows added


def _ingest_date(orders: DataFrame) -> dt.date:
    """No order of the table is dated later, as daily runs expect of lake partitions."""
    return slicing.latest_purchase_day(orders) or dt.date(1970, 1, 1)


def refresh_lake(spark: SparkSession, source, lake_dir: str) -> Changes:
    """Make every lake table equal its source table. A missing table counts as an empty one."""
    bundle, changes = source_bundle(spark, source), {}
    day = _ingest_date(bundle[model.ORDERS])
    for table in model.LAKE_TABLES:
        rows = bundle[table]
        held = read_lake_table(spark, lake_dir, table) if lake_table_started(spark, lake_dir, table) else rows.limit(0)
        changes[table] = row_changes(held, rows)
        if any(changes[table][1:]) or not lake_table_exists(spark, lake_dir, table):
            replace_lake_table(rows, lake_dir, table, day)
    return changes


def refresh_warehouse(spark: SparkSession, lake_dir: str, database: str | None) -> Changes:
    """Make the star schema equal a full build over the lake, dimensions first and the fact last."""
    schema, changes = star.star_schema({t: read_lake_table(spark, lake_dir, t) for t in model.LAKE_TABLES}, items_first=True), {}
    for table in model.WAREHOUSE_TABLES:
        rows, stored = schema[table], warehouse.clustered_fact if table == model.FACT_SALES else lambda df: df
        if not catalog.table_exists(spark, database, table):  # nothing to compare with
            catalog.overwrite_table(stored(rows), database, table)
            count = catalog.read_table(spark, database, table).count()
            changes[table] = (count, 0, count)
            continue
        rows = checkpointed(rows)  # compared and written, but built once
        changes[table] = row_changes(catalog.read_table(spark, database, table), rows)
        if any(changes[table][1:]):
            catalog.overwrite_table(stored(rows), database, table)
    return changes


def refresh(spark: SparkSession, source, lake_dir: str, database: str | None) -> DataFrame:
    """Bring lake and warehouse up to date with the source.

    Returns one row per table: ``layer``, ``table_name``, ``row_count``, ``rows_removed`` and
    ``rows_added``. A changed row counts as removed and as added.
    """
    layers = {"lake": refresh_lake(spark, source, lake_dir), "warehouse": refresh_warehouse(spark, lake_dir, database)}
    return spark.createDataFrame([(layer, table, *counts) for layer, tables in layers.items() for table, counts in tables.items()],
                                 "layer string, table_name string, row_count long, rows_removed long, rows_added long")


def each_row_once(rows: DataFrame, key: str) -> DataFrame:
    """The different rows, partitioned by ``key``. Equal rows share their key, so one shuffle finds them
    and also deals them as the lake stores them."""
    return rows.repartition(key).distinct()


def take_over_lake(spark: SparkSession, lake_dir: str, database: str | None) -> DataFrame:
    """Keep every different row of a lake once, in the exact types of the source model, and build the
    star schema from it.

    Money in floating point is rounded to cents first, half up. Rows are the same if all columns are;
    NULL equals NULL. Returns one row per table: ``layer``, ``table_name``, ``legacy_rows`` (before
    the run; NULL for the warehouse) and ``row_count``.
    """
    def stored_rows(table: str) -> DataFrame:  # in the types of the files
        if not lake_table_started(spark, lake_dir, table):
            return spark.createDataFrame([], model.SCHEMAS[table])
        return spark.read.parquet(lake_path(spark, lake_dir, table))

    found, day = [], _ingest_date(stored_rows(model.ORDERS))
    for table in model.LAKE_TABLES:
        stored = stored_rows(table)
        rows = conform(stored, table)
        before = after = stored.count()
        exact = stored.select(*rows.columns).dtypes == rows.dtypes
        if not exact or before != rows.select(row_digest(rows.columns)).distinct().count():
            replace_lake_table(each_row_once(rows, model.LAKE_APPEND_KEYS[table]), lake_dir, table, day)
            after = read_lake_table(spark, lake_dir, table).count()
        found.append(("lake", table, before, after))
    found += [("warehouse", table, None, counts[0]) for table, counts in refresh_warehouse(spark, lake_dir, database).items()]
    return spark.createDataFrame(found, "layer string, table_name string, legacy_rows long, row_count long")
