"""Incremental table maintenance on plain Parquet: insert-only loads and key-based merges.

Parquet tables have no MERGE, so every change is either an append of rows whose key is new
(anti-join, then append) or a copy-on-write rewrite that is swapped in by location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.session import checkpointed_slice
from sales_mart.sources import catalog


def rows_with_new_keys(batch: DataFrame, target: DataFrame, key: str, null_safe: bool = True) -> DataFrame:
    """Batch rows whose key is not among the target's keys.

    The target's key column is first reduced to the keys of the batch (a semi-join against
    the small batch key set), so the anti-join then runs against a small result even when
    the target is large. With ``null_safe`` a NULL key counts as present once the target holds
    a NULL key; otherwise NULL keys are always new. Batch rows sharing a new key all pass.
    """
    batch_keys = batch.select(F.col(key).alias("__batch_key")).distinct()
    target_keys = target.select(F.col(key).alias("__key"))
    if null_safe:
        present = (target_keys
                   .join(batch_keys, target_keys["__key"].eqNullSafe(batch_keys["__batch_key"]), "left_semi")
                   .distinct())
        return batch.join(present, batch[key].eqNullSafe(present["__key"]), "left_anti")
    present = (target_keys.join(batch_keys, target_keys["__key"] == batch_keys["__batch_key"], "left_semi")
               .distinct())
    return batch.join(present, batch[key] == present["__key"], "left_anti")


def insert_missing(spark: SparkSession, batch: DataFrame, database: str | None, table: str, key: str,
                   null_safe: bool = True, target_filter: Column | None = None) -> None:
    """Insert-only dimension load: append batch rows whose key the table lacks; existing rows
    never change. Creates the table from the batch when it does not exist yet.

    ``target_filter`` narrows the target rows compared against, when the caller knows the
    batch keys can only occur there (for example one day of a date dimension); it is pushed
    into the table scan.
    """
    if not catalog.table_exists(spark, database, table):
        catalog.overwrite_table(batch, database, table)
        return
    full_target = catalog.read_table(spark, database, table)
    target = full_target if target_filter is None else full_target.where(target_filter)
    new_rows = rows_with_new_keys(checkpointed_slice(batch), target, key, null_safe=null_safe)
    # A key's rows share a file, so a stopped write leaves whole keys and a repeat completes it.
    catalog.append_table(new_rows.select(*full_target.columns).repartition(key), database, table)


def merge_by_key(spark: SparkSession, batch: DataFrame, database: str | None, table: str, key: str,
                 newest: str | None = None) -> None:
    """Replace the rows of every batch key and insert new keys (an upsert), copy-on-write.

    The merged table is a new version of the catalog table, so readers see either the old or the
    new one and a later process finds it. Repeating a merge gives the same table. With ``newest``,
    a key whose row in the table has a later value there keeps that row, so batches may come in
    any order.
    """
    if catalog.table_exists(spark, database, table):
        target = catalog.read_table(spark, database, table)
        if newest:
            held = target.select(key, F.col(newest).alias("__held"))
            later = batch.select(key, newest).join(held, key).where(F.col("__held") > F.col(newest)).select(key).distinct()
            batch = batch.join(later, key, "left_anti")
        kept = target.join(batch.select(key).distinct(), key, "left_anti")
        batch = kept.unionByName(batch.select(*target.columns))
    catalog.overwrite_table(batch, database, table)
