"""Removal of repeated passages by content-defined chunks.

A gear rolling hash over the last 16 bytes is taken at each word start. A chunk begins where the
hash is smaller than at the neighbouring word starts, so its borders depend only on nearby text
and an insertion shifts none of the later ones. Chunks are compared by digest over the whole
corpus; runs of chunks seen earlier elsewhere are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import is_white, mix, row_of, text_slices
from sales_mart.session import checkpointed, checkpointed_slice

# A border's hash is the smallest among so many word starts on either side. More make longer chunks,
# and then the whole ones inside a passage of 50 words can hold fewer than 22.
REACH = 2
_WINDOW = 16
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash h = 2h + G[byte] at each byte over the last 16 bytes, kept modulo 2^32.

    Doubling the span gives the same sums as rolling: the hash over 2n bytes is the one over the
    last n plus the one before them, shifted by n."""
    h = _GEAR[data]
    span = 1
    while span < _WINDOW:
        wider = h.copy()
        wider[span:] += h[:-span] << np.uint32(span)
        h, span = wider, span * 2
    return h


def chunk_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk starts over a buffer of texts and the number of words in each chunk.

    Every text begins a chunk. Characters of scripts written without spaces (UTF-8 lead bytes
    from E3 to ED) count as words. Hashes that tie with a neighbour make no border, so uniform
    text stays one chunk."""
    white = is_white(data)
    word = ~white
    word[1:] &= white[:-1]
    word |= (data >= 0xE3) & (data <= 0xED)
    heads = offsets[:-1][np.diff(offsets) > 0]
    word[heads] = True
    at = np.flatnonzero(word)
    if not len(at):
        return at, at
    row = row_of(at, offsets)
    before = mix(gear_hashes(data)[np.maximum(at - 1, 0)].astype(np.uint64))
    before[at - offsets[row] < _WINDOW] = ~np.uint64(0)  # the window would reach into the row above
    low = before != ~np.uint64(0)
    for d in range(1, REACH + 1):
        other = row[d:] != row[:-d]
        low[d:] &= other | (before[d:] < before[:-d])
        low[:-d] &= other | (before[:-d] < before[d:])
    low |= np.isin(at, heads, assume_unique=True)
    starts = np.flatnonzero(low)
    return at[starts], np.diff(np.append(starts, len(at)))


def chunk_digests(texts: pa.Array) -> pa.Array:
    """Per text, the digests of its chunks in order (null or empty text: none)."""
    sizes, digests = [np.zeros(1, np.int64)], []
    for first, end, data, offsets in text_slices(texts):
        starts, _ = chunk_borders(data, offsets)
        ends = np.append(starts[1:], len(data))
        view = memoryview(np.ascontiguousarray(data))
        digests.append(np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                                   np.uint64, len(starts)))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    flat = np.concatenate(digests).view(np.int64) if digests else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(flat))


def _without_chunks(least_words: int):
    @F.arrow_udf("struct<text string, words int>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        """Texts without their runs of repeated chunks of at least so many words."""
        out, words_cut = [], []
        for text, chunks in zip(texts, repeated):
            chunks = chunks.values.to_numpy() if chunks.is_valid else ()
            if not len(chunks) or not text.is_valid:
                out.append(text.as_py())
                words_cut.append(0)
                continue
            data = np.frombuffer(text.as_buffer(), np.uint8)
            starts, words = chunk_borders(data, np.array([0, len(data)]))
            seen = np.zeros(len(starts) + 1, np.int8)
            seen[chunks] = 1
            edges = np.flatnonzero(np.diff(seen, prepend=0))
            starts, total = np.append(starts, len(data)), np.append(0, np.cumsum(words))
            raw, kept, last, lost = data.tobytes(), [], 0, 0
            for a, b in edges.reshape(-1, 2).tolist():
                if total[b] - total[a] >= least_words:
                    kept.append(raw[last:starts[a]])
                    last, lost = starts[b], lost + int(total[b] - total[a])
            out.append(b"".join([*kept, raw[last:]]).decode())
            words_cut.append(lost)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(words_cut, pa.int32())], ["text", "words"])

    return cut


def _chunks(texts: DataFrame) -> DataFrame:
    """One row per chunk: its ``digest``, its text's ``id`` and ``text_hash``, and its number ``at``."""
    return (texts.select("id", "text_hash", F.posexplode(F.arrow_udf(chunk_digests, "array<long>")("text")).alias("at", "digest"))
            .select("digest", "id", "text_hash", "at"))


def _first_documents(texts: DataFrame) -> DataFrame:
    """Per digest that occurs more than once, the document that keeps it: ``kept_id``, and
    ``kept_hash`` if that id may have several texts.

    Every chunk is shuffled here, and a minimum of plain ids takes half the bytes of one of
    (id, text hash). Only null and ids with several texts need the latter."""
    several = checkpointed_slice(texts.groupBy(F.col("id").alias("shared_id"))
                                 .agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
                                 .where(F.col("shared_id").isNull() | (F.col("low") != F.col("high"))).select("shared_id"))
    exact = (_chunks(texts.join(several, F.col("id").eqNullSafe(F.col("shared_id")), "left_semi"))
             .groupBy("digest").agg(F.min(F.struct("id", "text_hash")).alias("exact")))
    smallest = (_chunks(texts).groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                .where(F.col("n") > 1))
    # Null is the smallest id, though a plain minimum passes over it.
    is_first = F.col("exact").isNotNull() & (F.col("exact.id").isNull() | (F.col("exact.id") == F.col("id")))
    return smallest.join(exact, "digest", "left").select(
        "digest", F.when(is_first, F.col("exact.id")).otherwise(F.col("id")).alias("kept_id"),
        F.when(is_first, F.col("exact.text_hash")).alias("kept_hash"))


def remove_repeated_chunks(docs: DataFrame, least_words: int = 22) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a last column ``words_removed``.

    The document with a chunk's first occurrence (smallest id, then text hash) keeps it. Runs of
    chunks seen in an earlier document go if they hold at least ``least_words`` words. A run
    misses a few words at either end of the passage it lies in, so the default finds passages of
    over 50 words wherever they stand, while common phrases and a text's own refrains stay.

    Null and empty texts stay as they are. Exact repeats of a row count as one document and get
    the same result. Other columns are kept whatever their names, except that an earlier
    ``words_removed`` is replaced.
    """
    names = [c for c in docs.columns if c != "words_removed"]
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    # Written out, so that both sides of the join are plain shuffles and adaptive execution can
    # split a passage that very many documents share.
    firsts = checkpointed(_first_documents(texts))
    elsewhere = ~F.col("id").eqNullSafe(F.col("kept_id")) | (F.col("text_hash") != F.coalesce("kept_hash", "text_hash"))
    repeated = (_chunks(texts).join(firsts, "digest").where(elsewhere)
                .groupBy("id", "text_hash").agg(F.collect_set("at").alias("repeated"))
                .withColumnRenamed("text_hash", "repeated_hash"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.xxhash64("text").alias("text_hash"))
    joined = whole.join(repeated, whole["doc.doc_id"].eqNullSafe(repeated["id"])
                        & (whole["text_hash"] == repeated["repeated_hash"]), "left")
    cleaned = joined.select("doc", _without_chunks(least_words)(F.col("doc.text"), F.col("repeated")).alias("left"))
    return cleaned.select(*[F.col("left.text").alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
                            for c in names], F.col("left.words").alias("words_removed"))
