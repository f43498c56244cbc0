"""Session settings and shared locations for jobs that write lakes, tables or checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit these jobs on any cluster size; sizes are left to the deployment.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sales_mart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; used by tests and local runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one. Only a local session
    without that setting gets a folder of its own; a cluster session must set it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local_dir = tempfile.mkdtemp(prefix="sales-mart-checkpoints-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def work_root(spark: SparkSession) -> str:
    """Shared root under which jobs place lakes, warehouses and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, one per call."""
    return f"{work_root(spark)}/sales-mart-{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str = "warehouse") -> str:
    """Create a new catalog database whose tables live under the shared root."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = fresh_location(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage (survives lost
    executors, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BROADCAST_ROWS = 200_000


def checkpointed_slice(df: DataFrame) -> DataFrame:
    """``df`` checkpointed and, if it has few rows, marked to be broadcast in joins.

    Spark does not know the size of a checkpoint. Without the mark, a join of a small slice with a large
    table shuffles the whole table."""
    rows = checkpointed(df)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
