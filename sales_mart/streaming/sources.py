"""Streaming reads of arriving source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.sources.tables import conform


def read_arrivals(spark: SparkSession, table: str, incoming_dir: str, max_files_per_trigger: int = 1,
                  with_arrival: bool = False) -> DataFrame:
    """A stream of one source table's rows from Parquet files landing in ``incoming_dir``,
    taken in file arrival order, conformed to the source model.

    With ``with_arrival`` the stream also carries ``__arrival``, a sortable (file time, file,
    row position) struct that orders rows as they arrived.
    """
    raw = (spark.readStream.schema(model.stored_schema(table))
           .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(incoming_dir))
    if not with_arrival:
        return conform(raw, table)
    arrival = F.struct(F.col("_metadata.file_modification_time").alias("t"),
                       F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.SCHEMAS[table].fields],
                      arrival.alias("__arrival"))


def append_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's complete result as the snapshot of that batch.

    Nothing is replaced: each batch adds a ``batch_id`` partition. A batch replayed after a
    stop adds the same rows again to its own partition, which ``latest_snapshot`` folds.
    """
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)


def latest_snapshot(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of the newest batch snapshot (partition pruning reads that folder only), with the
    declared columns, so that snapshots without rows can be read too."""
    snapshots = spark.read.schema(f"{columns}, batch_id long").parquet(path)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id").distinct()


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
