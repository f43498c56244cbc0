"""Warehouse tables in the session catalog.

Each version of a table is a Parquet folder of its own under the database's location, and the
catalog points at the current one. A record of the versions lies beside them, so a new process
with an empty catalog finds the tables again. Folders that a stopped write left behind are in
nobody's way.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from sales_mart.sources.lake import VERSION_RECORD, fs_path, record_version

_VERSION = re.compile("-v[0-9a-f]{12}$")


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def _plain_name(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def table_exists(spark: SparkSession, database: str | None, table: str) -> bool:
    return spark.catalog.tableExists(_plain_name(database, table))


def _location(spark: SparkSession, database: str | None) -> str:
    return spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")


def overwrite_table(df: DataFrame, database: str | None, table: str) -> None:
    """Create a warehouse table or replace its rows. Readers see the old or the new version."""
    spark = df.sparkSession
    root = _location(spark, database)
    version = f"{table}-v{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{root}/{version}")
    record_version(spark, root, table, version)
    if table_exists(spark, database, table):
        spark.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION '{root}/{version}'")
        spark.catalog.refreshTable(_plain_name(database, table))
    else:
        _register(spark, database, table, f"{root}/{version}")


def _register(spark: SparkSession, database: str | None, table: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} USING parquet LOCATION '{location}'")


def register_tables(spark: SparkSession, database: str | None) -> None:
    """Enter the current version of every recorded table that the catalog lacks."""
    root = _location(spark, database)
    fs, record = fs_path(spark, f"{root}/{VERSION_RECORD}")
    for folder in fs.listStatus(record) if fs.exists(record) else ():
        table = folder.getPath().getName()
        versions = sorted(f.getPath().getName() for f in fs.listStatus(folder.getPath()))
        if versions and not table_exists(spark, database, table):
            _register(spark, database, table, f"{root}/{versions[-1].split('.', 1)[1]}")


def table_versions(spark: SparkSession, database: str | None) -> DataFrame:
    """Every version folder of the database's tables: ``table_name``, ``location``, ``state``,
    ``unused_since`` and ``size_bytes``.

    The state is ``current``, ``replaced`` (unused since the next version was recorded) or
    ``unfinished``: without a record, because its write was stopped or still runs (unused since its
    last file changed).
    """
    root, found = _location(spark, database), []

    def at(seconds: float) -> dt.datetime:
        return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)

    fs, folder = fs_path(spark, root)
    written = {f.getPath().getName(): f for f in fs.listStatus(folder) if f.isDirectory() and _VERSION.search(f.getPath().getName())}
    _, record = fs_path(spark, f"{root}/{VERSION_RECORD}")
    for table in fs.listStatus(record) if fs.exists(record) else ():
        versions = sorted(f.getPath().getName().split(".", 1) for f in fs.listStatus(table.getPath()))
        ends = [at(int(ns) / 1e9) for ns, _ in versions[1:]] + [None]
        for (_, version), end in zip(versions, ends):
            if version in written:
                found.append((written.pop(version), "replaced" if end else "current", end))
    for status in written.values():
        files, last = fs.listFiles(status.getPath(), True), status.getModificationTime()
        while files.hasNext():
            last = max(last, files.next().getModificationTime())
        found.append((status, "unfinished", at(last / 1000)))
    rows = [(_VERSION.sub("", f.getPath().getName()), f"{root}/{f.getPath().getName()}", state, since,
             fs.getContentSummary(f.getPath()).getLength()) for f, state, since in found]
    return spark.createDataFrame(rows, "table_name string, location string, state string, unused_since timestamp_ntz, size_bytes long")


def append_bucketed(df: DataFrame, database: str | None, table: str, key: str, buckets: int) -> None:
    """Append rows to a table whose files are dealt into ``buckets`` by a hash of ``key``, created if
    it is missing. Tables with equal buckets are joined on the key without a shuffle."""
    name, rows = qualified(database, table), df.repartition(buckets, key)  # so each bucket gets one file
    if table_exists(df.sparkSession, database, table):
        rows.select(*read_table(df.sparkSession, database, table).columns).write.insertInto(name)
    else:
        rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def append_table(df: DataFrame, database: str | None, table: str) -> None:
    """Append rows to a warehouse table, created if it is missing (no duplicate check here)."""
    if table_exists(df.sparkSession, database, table):
        df.write.mode("append").format("parquet").saveAsTable(qualified(database, table))
    else:
        overwrite_table(df, database, table)


def read_table(spark: SparkSession, database: str | None, table: str) -> DataFrame:
    return spark.table(qualified(database, table))
