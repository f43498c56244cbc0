"""The Parquet lake: one append-only directory per table.

Every append is written into an ``ingest_date`` partition. The date is never earlier than the
purchase day of any order the appended rows belong to: a day slice goes into its run date, a
full copy into the later of its run date and its last purchase day. So the orders, items,
payments and reviews of the orders of day D all lie in partitions dated D or later, and a
daily job reads those tables with ``since=D``, which partition pruning turns into a read of
the recent partitions only. Readers drop the partition column: a lake table reads back as its
source table.

Rows that are in the lake never change in place. A job that must change some writes a new version
of the table beside the old one and records it; readers and later appends then take that one.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_mart import model
from sales_mart.sources.tables import conform

INGEST_DATE = "ingest_date"
# Tables whose rows belong to one order: their rows of day-D orders are ingested on D or later.
ORDER_LEVEL_TABLES = (model.ORDERS, model.ITEMS, model.PAYMENTS, model.REVIEWS)


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, on any Hadoop-compatible file system."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a path is a file or a directory that holds at least one visible data file."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.isFile(p):
        return True
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


VERSION_RECORD = "_versions"


def record_version(spark: SparkSession, root: str, table: str, version: str, number: int | None = None) -> None:
    """Record the folder ``version`` under ``root`` as finished. The highest number, by default the
    time, comes last."""
    number = time.time_ns() if number is None else number
    fs, record = fs_path(spark, f"{root}/{VERSION_RECORD}/{table}/{number:020d}.{version}")
    fs.create(record, False).close()


def recorded_versions(spark: SparkSession, root: str, table: str) -> dict[int, str]:
    """The recorded folders of a table by number, in ascending order."""
    fs, record = fs_path(spark, f"{root}/{VERSION_RECORD}/{table}")
    names = sorted(f.getPath().getName() for f in fs.listStatus(record)) if fs.exists(record) else []
    return {int(number): version for number, version in (name.split(".", 1) for name in names)}


def lake_path(spark: SparkSession, lake_dir: str, table: str) -> str:
    """The folder of the table's current version, or the one that its first append creates."""
    root = lake_dir.rstrip("/")
    return f"{root}/{[table, *recorded_versions(spark, root, table).values()][-1]}"


def lake_table_exists(spark: SparkSession, lake_dir: str, table: str) -> bool:
    """Whether an append to the table has finished, be it one without rows."""
    return path_exists(spark, f"{lake_path(spark, lake_dir, table)}/_SUCCESS")


def lake_table_started(spark: SparkSession, lake_dir: str, table: str) -> bool:
    """Whether the table holds rows, be they from an append that was stopped."""
    return has_data_files(spark, lake_path(spark, lake_dir, table))


def read_lake_table(spark: SparkSession, lake_dir: str, table: str, since: dt.date | None = None) -> DataFrame:
    """A lake table in the source model's columns. With ``since``, order-level tables are
    restricted to partitions ingested on or after that day (enough for any day slice of
    ``since`` or later); customers, products and sellers are always read whole."""
    schema = T.StructType([*model.SCHEMAS[table].fields, T.StructField(INGEST_DATE, T.DateType())])
    raw = spark.read.schema(schema).parquet(lake_path(spark, lake_dir, table))
    if since is not None and table in ORDER_LEVEL_TABLES:
        raw = raw.where(F.col(INGEST_DATE) >= F.lit(since))
    return conform(raw, table)


def append_to_lake(df: DataFrame, lake_dir: str, table: str, ingest_date: dt.date | Column,
                   num_files: int | None = None) -> None:
    """Append rows to a lake table in their ``ingest_date`` partition (a date, or a column
    computing one per row).

    All rows of one append key go into the same file. So whatever files a stopped write leaves
    hold whole keys, and a repeated append that skips the keys present completes it. Without
    ``num_files`` adaptive execution sets the number of files.
    """
    _write(df, lake_path(df.sparkSession, lake_dir, table), table, ingest_date, num_files)


def replace_lake_table(df: DataFrame, lake_dir: str, table: str, ingest_date: dt.date | Column) -> None:
    """Replace all rows of a lake table. Readers see the old or the new version; a write that is
    stopped leaves the old one current."""
    root, version = lake_dir.rstrip("/"), f"{table}-v{uuid.uuid4().hex[:12]}"
    _write(df, f"{root}/{version}", table, ingest_date)
    record_version(df.sparkSession, root, table, version)


def _write(df: DataFrame, path: str, table: str, ingest_date: dt.date | Column, num_files: int | None = None) -> None:
    day = ingest_date if isinstance(ingest_date, Column) else F.lit(ingest_date)
    out = df.withColumn(INGEST_DATE, day.cast("date"))
    key = model.LAKE_APPEND_KEYS[table]
    out = out.repartition(num_files, key) if num_files else out.repartition(key)
    out.write.mode("append").partitionBy(INGEST_DATE).parquet(path)
