"""Lake ingest jobs: the first-run full copy, the one-day slice and the mode-choosing entry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sales_mart import model
from sales_mart.operators import incremental, slicing
from sales_mart.session import checkpointed_slice, fresh_location
from sales_mart.sources.lake import append_to_lake, lake_table_exists, lake_table_started, read_lake_table
from sales_mart.sources.tables import Sources


def source_bundle(spark: SparkSession, source) -> dict[str, DataFrame]:
    """Seven tables from a source folder, a bundle of DataFrames or a database source."""
    if isinstance(source, dict):
        return source
    if isinstance(source, str):
        return Sources(spark, source).bundle()
    return source.bundle()


def _day_slice(spark: SparkSession, source, run_date: dt.date) -> dict[str, DataFrame]:
    if not isinstance(source, (str, dict)) and hasattr(source, "day_slice"):
        return source.day_slice(run_date)
    return slicing.day_slice(source_bundle(spark, source), run_date, materialize=True)


def lake_counts(spark: SparkSession, lake_dir: str, count_col: str = "lake_rows") -> DataFrame:
    return slicing.row_counts({t: read_lake_table(spark, lake_dir, t) for t in model.LAKE_TABLES},
                              "table_name", count_col)


def copy_all(spark: SparkSession, source, lake_dir: str, run_date: dt.date | None = None,
             num_files: int | None = None, skip_present: bool = False) -> None:
    """Append every source table whole to its lake directory; nothing is filtered or changed.

    With ``skip_present`` rows whose key a lake table already holds are left out, which completes
    a copy that was stopped.

    The copy is dated at the later of ``run_date`` and its last purchase day, so no order in
    it is dated after its ingest partition.
    """
    bundle = source_bundle(spark, source)
    latest = slicing.latest_purchase_day(bundle[model.ORDERS])
    days = [d for d in (run_date, latest) if d is not None]
    ingest_date = max(days) if days else dt.date(1970, 1, 1)
    for table, df in bundle.items():
        if skip_present and lake_table_started(spark, lake_dir, table):
            df = incremental.rows_with_new_keys(df, read_lake_table(spark, lake_dir, table), model.LAKE_APPEND_KEYS[table])
        append_to_lake(df, lake_dir, table, ingest_date, num_files)


def append_day(spark: SparkSession, source, lake_dir: str, run_date: dt.date,
               skip_present: bool = True, num_files: int | None = None) -> dict[str, DataFrame]:
    """Append the day slice to the lake; return the slices.

    With ``skip_present`` a slice row is appended only if its key (order id for order-level
    tables, own id for customers, products and sellers) is not yet in that lake table, so a
    repeated day adds nothing. A day without orders writes nothing.
    """
    day = _day_slice(spark, source, run_date)
    if day[model.ORDERS].isEmpty():
        return day
    for table in model.LAKE_TABLES:
        rows = day[table]
        if skip_present and lake_table_started(spark, lake_dir, table):
            present = read_lake_table(spark, lake_dir, table, since=run_date)
            rows = incremental.rows_with_new_keys(checkpointed_slice(rows), present, model.LAKE_APPEND_KEYS[table], null_safe=False)
        append_to_lake(rows, lake_dir, table, run_date, num_files)
    return day


def lake_is_complete(spark: SparkSession, lake_dir: str) -> bool:
    return all(lake_table_exists(spark, lake_dir, t) for t in model.LAKE_TABLES)


def ingest(spark: SparkSession, source, lake_dir: str, run_date: dt.date) -> str:
    """Copy everything when any lake table is missing, else append the day slice (new keys
    only). Returns the mode taken."""
    if not lake_is_complete(spark, lake_dir):
        copy_all(spark, source, lake_dir, run_date, skip_present=True)
        return "full"
    append_day(spark, source, lake_dir, run_date, skip_present=True)
    return "daily"


def run_date_or_latest(spark: SparkSession, source_dir: str, run_date) -> dt.date:
    """The given run date (a date or ISO text), or else the last purchase day of the source."""
    if run_date is not None:
        return slicing.date_literal(run_date)
    return slicing.latest_purchase_day(Sources(spark, source_dir).orders)


def lake_full_extract(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Copy the seven source tables into a lake (a new one under the shared root when not
    given) and return each lake table's row count."""
    lake_dir = lake_dir or fresh_location(spark, "lake")
    copy_all(spark, source_dir, lake_dir)
    return lake_counts(spark, lake_dir)


def lake_day_extract(spark: SparkSession, source_dir: str, run_date=None,
                     lake_dir: str | None = None) -> DataFrame:
    """Append one day's slice to a lake and return the slice's row count per table.

    ``run_date`` defaults to the last purchase day of the source.
    """
    lake_dir = lake_dir or fresh_location(spark, "lake")
    day = append_day(spark, source_dir, lake_dir, run_date_or_latest(spark, source_dir, run_date), skip_present=False)
    return slicing.row_counts(day, "table_name", "slice_rows")


def lake_ingest(spark: SparkSession, source_dir: str, lake_dir: str, run_date=None) -> DataFrame:
    """The ingest entry for one run date; returns the lake's row counts afterwards."""
    ingest(spark, source_dir, lake_dir, run_date_or_latest(spark, source_dir, run_date))
    return lake_counts(spark, lake_dir)
