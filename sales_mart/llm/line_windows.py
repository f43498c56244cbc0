"""Removal of repeated passages by overlapping windows of lines.

Every three consecutive lines form a window. A window that occurs more than once, anywhere in
the corpus, keeps its first occurrence; the lines that later occurrences cover are removed. A
single line that many documents share (a heading, a licence) stays, because its neighbours
differ. Only hashes are shuffled to find the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.session import checkpointed


def _windows(text: Column, width: int) -> Column:
    """Per window: hash of its lines, first and last line number. Blank lines are skipped."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    filled = F.transform(F.filter(lines, lambda x: x["line"] != ""),
                         lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash")))
    ahead = [F.slice(F.col("__filled"), i + 1, F.greatest(F.size("__filled") - (width - 1), F.lit(0)))
             for i in range(width)]
    return filled, F.transform(F.arrays_zip(*[a.alias(f"w{i}") for i, a in enumerate(ahead)]), lambda w: F.struct(
        F.xxhash64(*[w[f"w{i}"]["hash"] for i in range(width)]).alias("hash"),
        w["w0"]["at"].alias("first"), w[f"w{width - 1}"]["at"].alias("last")))


def repeated_spans(docs: DataFrame, width: int = 3) -> DataFrame:
    """The line spans to remove: one row per document (``id``, ``text_hash``) that has any, with
    its sorted ``spans`` (``first``, ``last``: line numbers from 0).

    The first occurrence is the one with the smallest id, then text hash, then line."""
    filled, windows = _windows(F.col("text"), width)
    found = (docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), filled.alias("__filled"))
             .where(F.size("__filled") >= width)
             .select("id", "text_hash", F.explode(windows).alias("w"))
             .select("w.hash", F.struct("id", "text_hash", "w.first", "w.last").alias("place")))
    # Written out, so that both sides of the join are plain shuffles and adaptive execution can
    # split a window that very many documents share.
    firsts = checkpointed(found.groupBy("hash").agg(F.min("place").alias("kept"), F.max("place").alias("other"))
                          .where(F.col("kept") != F.col("other")).select("hash", "kept"))
    return (found.join(firsts, "hash").where(F.col("place") != F.col("kept"))
            .groupBy("place.id", "place.text_hash")
            .agg(F.sort_array(F.collect_set(F.struct("place.first", "place.last"))).alias("spans")))


def _covered(spans: Column) -> Column:
    """One flag per line, "1" where a span covers it, up to the last covered line. Both ends of
    the sorted spans only grow, so each adds what lies beyond the one before."""
    def piece(span: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(spans, i - 1)["last"]).otherwise(F.lit(-1))
        gap = F.greatest(span["first"] - before - 1, F.lit(0))
        return F.concat(F.repeat(F.lit("0"), gap), F.repeat(F.lit("1"), span["last"] - before - gap))

    return F.split(F.array_join(F.transform(spans, piece), ""), "")


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with the later occurrences of repeated windows removed from ``text``, and a last
    column ``lines_removed``.

    Null and empty texts and texts of fewer than ``width`` filled lines stay as they are. Exact
    repeats of a row count as one document and get the same result. Other columns are kept
    whatever their names, except that an earlier ``lines_removed`` is replaced.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    spans = repeated_spans(docs, width)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
                        F.xxhash64("text").alias("text_hash"))
    joined = (whole.join(spans, whole["doc.doc_id"].eqNullSafe(spans["id"])
                         & (whole["text_hash"] == spans["text_hash"]), "left")
              .select("doc", "spans", F.when(F.col("spans").isNotNull(), _covered(F.col("spans"))).alias("covered")))
    left = F.array_join(F.filter(F.split("doc.text", "\n"),
                                 lambda _, i: F.coalesce(F.get("covered", i), F.lit("0")) != "1"), "\n")
    text = F.when(F.col("covered").isNull(), F.col("doc.text")).otherwise(left)
    removed = F.coalesce(F.size(F.filter("covered", lambda x: x == "1")), F.lit(0))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in names],
                         removed.alias("lines_removed"))
