"""The daily ETL entry point and the backfill of a range of days.

A run date is always a parameter, never the clock. Every step is repeat-safe: lake appends
and dimension inserts skip keys already present and the fact is written last, so a run
stopped midway is completed by starting it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_mart import model
from sales_mart.operators import slicing
from sales_mart.plans import lake as lake_jobs
from sales_mart.plans import warehouse
from sales_mart.session import fresh_database, fresh_location
from sales_mart.sources import catalog

PROGRESS_TABLE = "etl_finished_days"


def run_day(spark: SparkSession, source, lake_dir: str, database: str, run_date: dt.date) -> tuple[str, str]:
    """Lake ingest for ``run_date``, then a daily load if the fact table exists, else a full
    build over the whole lake. The two mode choices are independent. Returns both modes."""
    lake_mode = lake_jobs.ingest(spark, source, lake_dir, run_date)
    if catalog.table_exists(spark, database, model.FACT_SALES):
        tables = warehouse.open_tables(spark, lake_dir, since=run_date)
        warehouse.load_day(spark, tables, database, run_date)
        return lake_mode, "daily"
    warehouse.build_full(spark, warehouse.open_tables(spark, lake_dir), database)
    return lake_mode, "full"


def layer_counts(spark: SparkSession, lake_dir: str, database: str) -> DataFrame:
    lake = lake_jobs.lake_counts(spark, lake_dir, "row_count").select(
        F.lit("lake").alias("layer"), "table_name", "row_count")
    wh = warehouse.warehouse_counts(spark, database).select(
        F.lit("warehouse").alias("layer"), "table_name", "row_count")
    return lake.unionByName(wh)


def etl_daily_run(spark: SparkSession, source_dir: str, run_date=None, lake_dir: str | None = None,
                  database: str | None = None) -> DataFrame:
    """One daily run; returns the row count of every lake and warehouse table afterwards.

    ``run_date`` defaults to the last purchase day of the source; the lake and database
    default to new ones under the shared root.
    """
    lake_dir = lake_dir or fresh_location(spark, "lake")
    database = database or fresh_database(spark)
    day = lake_jobs.run_date_or_latest(spark, source_dir, run_date)
    run_day(spark, source_dir, lake_dir, database, day)
    return layer_counts(spark, lake_dir, database)


_PROGRESS_SCHEMA = T.StructType([T.StructField("run_date", T.DateType(), False),
                                 T.StructField("lake_mode", T.StringType(), False),
                                 T.StructField("warehouse_mode", T.StringType(), False)])


def finished_days(spark: SparkSession, database: str) -> DataFrame:
    if not catalog.table_exists(spark, database, PROGRESS_TABLE):
        return spark.createDataFrame([], _PROGRESS_SCHEMA)
    return catalog.read_table(spark, database, PROGRESS_TABLE)


def backfill(spark: SparkSession, source, lake_dir: str, database: str, first_day: dt.date,
             last_day: dt.date, on_day_finished: Callable[[dt.date], None] | None = None) -> None:
    """Run each day from ``first_day`` through ``last_day`` in order.

    A finished day is recorded in a progress table of the warehouse database after its run;
    a restarted backfill skips recorded days and repeats the first unfinished one, which is
    safe because every daily run is repeat-safe.
    """
    done = {r["run_date"] for r in finished_days(spark, database)
            .where(F.col("run_date").between(first_day, last_day)).collect()}
    day = first_day
    while day <= last_day:
        if day not in done:
            lake_mode, wh_mode = run_day(spark, source, lake_dir, database, day)
            record = spark.createDataFrame([(day, lake_mode, wh_mode)], _PROGRESS_SCHEMA)
            catalog.append_table(record, database, PROGRESS_TABLE)
            if on_day_finished:
                on_day_finished(day)
        day += dt.timedelta(days=1)


def etl_backfill(spark: SparkSession, source_dir: str, first_day, last_day, lake_dir: str,
                 database: str) -> DataFrame:
    """Catch up the days ``first_day`` .. ``last_day`` and return the warehouse row counts."""
    backfill(spark, source_dir, lake_dir, database, slicing.date_literal(first_day),
             slicing.date_literal(last_day))
    return warehouse.warehouse_counts(spark, database)

