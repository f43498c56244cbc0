"""Comparing two versions of a table as bags of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_digest(columns: list[str]) -> Column:
    """32 bytes that stand for the values of a whole row, so that long texts need no shuffle. NULL
    equals NULL and text is compared exactly."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _EXACT), 256))


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """The rows of ``after``, the rows only in ``before`` and the rows only in ``after``.

    Repeated rows count each time, and a changed row is in both of the last two. Both tables need the
    same columns and types, in any order.
    """
    def side(df: DataFrame, old: int) -> DataFrame:
        return df.select(row_digest(after.columns).alias("row"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    counts = side(before, 1).unionAll(side(after, 0)).groupBy("row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more, fewer = F.greatest(F.col("new") - F.col("old"), F.lit(0)), F.greatest(F.col("old") - F.col("new"), F.lit(0))
    return tuple(n or 0 for n in counts.agg(F.sum("new"), F.sum(fewer), F.sum(more)).first())
