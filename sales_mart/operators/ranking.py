"""Exact order statistics without single-partition windows.

A window without PARTITION BY moves every row into one task. Instead the rows are sorted by
a range-partitioned ``orderBy`` (split across tasks whatever the skew) and each row's global
position is its partition's offset plus its place inside the partition. The offsets table has
one row per partition, so broadcasting it is bounded by the partition count. The sorted rows
are checkpointed to the shared checkpoint folder so that the positions stay fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in its lower 33 bits


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (make it a total order by
    ending it with a unique column)."""
    sorted_rows = checkpointed(df.orderBy(*order_by)
                               .withColumn("__pid", F.spark_partition_id())
                               .withColumn("__mid", F.monotonically_increasing_id()))
    counts = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("__n")).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _ROW_BITS)
    return (sorted_rows.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__offset") + local + 1)
            .drop("__pid", "__mid", "__offset"))


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, name: str) -> DataFrame:
    """Exact median of ``value_col`` per group over non-NULL values: the middle value, or the
    mean of the two middle values for an even count. Equal values are counted first, so only the
    different values of each group are sorted."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c"))
    summed = with_global_prefix_sum(counts, [F.col(c) for c in (*group_cols, value_col)], "__c", "__position", "__end")
    groups = summed.groupBy(*group_cols).agg(F.max("__end").alias("__last"), F.sum("__c").alias("__n"))
    last = F.col("__end") - F.col("__last") + F.col("__n")  # place of the value's last row in its group

    def holds(place: Column) -> Column:
        return ((last - F.col("__c") < place) & (place <= last)).cast("int")

    middles = holds(F.floor((F.col("__n") + 1) / 2)) + holds(F.floor((F.col("__n") + 2) / 2))
    return (summed.join(groups, group_cols).where(middles > 0)
            .groupBy(*group_cols).agg((F.sum(F.col(value_col).cast("double") * middles) / 2).alias(name)))


def quantile_score(df: DataFrame, order_by: list[Column], total: int, name: str, buckets: int = 5
                   ) -> DataFrame:
    """Score 1..buckets by position p in ``order_by``: 1 + floor(buckets * (p - 1) / n)."""
    positioned = with_global_position(df, order_by, "__p")
    return positioned.withColumn(
        name, (F.lit(1) + F.floor(F.lit(buckets) * (F.col("__p") - 1) / F.lit(total))).cast("int")
    ).drop("__p")


def with_global_prefix_sum(df: DataFrame, order_by: list[Column], value_col: str,
                           position: str = "position", prefix: str = "prefix") -> DataFrame:
    """Add the 1-based global position in ``order_by`` and the running sum of ``value_col``
    up to and including each row, without a single-partition window.

    Running sums are taken inside each range partition (a window per Spark partition, so
    bounded by partition size) and shifted by the totals of the earlier partitions.
    """
    sorted_rows = (df.orderBy(*order_by)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__mid", F.monotonically_increasing_id()))
    within = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    sorted_rows = checkpointed(sorted_rows.withColumn("__local_sum", F.sum(value_col).over(within)))
    totals = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.sum(value_col).alias("__s"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
                            F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__sum_offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _ROW_BITS)
    return (sorted_rows.join(F.broadcast(offsets), "__pid")
            .withColumn(position, F.col("__offset") + local + 1)
            .withColumn(prefix, F.col("__sum_offset") + F.col("__local_sum"))
            .drop("__pid", "__mid", "__offset", "__sum_offset", "__local_sum"))


def group_start(positioned: DataFrame, group_cols: list[str], position: str = "position",
                name: str = "group_start") -> DataFrame:
    """Attach the smallest position of each group (a grouped min, so hot groups aggregate
    before the shuffle)."""
    starts = positioned.groupBy(*group_cols).agg(F.min(position).alias(name))
    return positioned.join(starts, group_cols)


def previous_row(positioned: DataFrame, columns: list[str], position: str = "position",
                 suffix: str = "_prev") -> DataFrame:
    """Attach the given columns of the row one position earlier (an equi-join on a unique
    position, so no key is hot)."""
    prev = positioned.select((F.col(position) + 1).alias(position),
                             *[F.col(c).alias(c + suffix) for c in columns])
    return positioned.join(prev, position, "left")
