"""Document fingerprints that add up.

Each paragraph hashes to a wide vector; a document's fingerprint is the sum of its paragraphs'
vectors modulo 2^32. So the order of paragraphs does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector. The first 8 numbers hash whole
paragraphs and tell equality. The other 128 add a random sign for each different run of 8 bytes in
the paragraph, so their direction tells how much text two documents share.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import row_of, span_hashes, text_slices

EXACT, LIKE, GRAM = 8, 128, 8
_PIECE = 1 << 20  # bytes of text whose runs are hashed at once


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every line; a text always has one more line than line breaks."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(len(offsets) - 1), row_of(breaks, offsets)])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(rows[1:] != rows[:-1], True)
    ends[last] = offsets[1:]
    return starts, ends, rows


def _run_signs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row, the sum of signs of the different runs of GRAM bytes in each of its spans; a shorter
    span is one run."""
    count = np.where(ends > starts, np.maximum(ends - starts - GRAM + 1, 1), 0)
    at = np.arange(count.sum()) + np.repeat(starts - np.cumsum(count) + count, count)
    hashes = span_hashes(data, at, np.minimum(at + GRAM, np.repeat(ends, count)))
    # A run that repeats inside its span counts once, so that repetition does not outweigh the
    # rest: sort by span (28 bits) and hash (its upper 36 bits).
    runs = np.sort(np.repeat(np.arange(len(starts), dtype=np.uint64) << np.uint64(36), count) | hashes >> np.uint64(28))
    runs = runs[np.diff(runs, prepend=~runs[:1]) != 0]
    lane = rows[runs >> np.uint64(36)] * LIKE + (runs >> np.uint64(29) & np.uint64(LIKE - 1)).astype(np.int64)
    sign = 1 - 2 * (runs & np.uint64(1)).astype(np.float64)
    return np.bincount(lane, sign, n_rows * LIKE).astype(np.int64).reshape(-1, LIKE)


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the likeness part of each text's fingerprint (null is empty)."""
    exact, like = np.zeros((len(texts), EXACT), np.uint32), np.zeros((len(texts), LIKE), np.uint32)
    for first, end, data, offsets in text_slices(texts, _PIECE):
        starts, ends, rows = _paragraphs(data, offsets)
        raw = memoryview(np.ascontiguousarray(data))
        digests = b"".join(blake2b(raw[a:b], digest_size=4 * EXACT).digest() for a, b in zip(starts.tolist(), ends.tolist()))
        heads = np.searchsorted(rows, np.arange(end - first))
        exact[first:end] = np.add.reduceat(np.frombuffer(digests, "<u4").reshape(-1, EXACT), heads, axis=0)
        # A paragraph longer than a piece is several spans, which share no run.
        spans = np.maximum(-(-(ends - starts - GRAM + 1) // _PIECE), 1)
        nth = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        starts, ends, rows = np.repeat(starts, spans) + nth * _PIECE, np.repeat(ends, spans), np.repeat(rows, spans)
        ends = np.minimum(ends, starts + _PIECE + GRAM - 1)
        borders = np.flatnonzero(np.diff(starts // _PIECE, prepend=-1, append=-1))
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            low, high = int(starts[a]), int(ends[b - 1])
            like[first:end] += _run_signs(data[low:high], starts[a:b] - low, ends[a:b] - low, rows[a:b], end - first).astype(np.uint32)
    return exact, like


def to_text(exact: np.ndarray, like: np.ndarray) -> list[str]:
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(exact.astype("<u4"), like.astype("<u4"))]


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[:4 * EXACT], "<u4"), np.frombuffer(raw[4 * EXACT:], "<u4")


def combine(fingerprint: str, other: str, remove: bool = False) -> str:
    """The fingerprint of a document after the paragraphs of ``other`` are inserted or deleted."""
    pairs = zip(from_text(fingerprint), from_text(other))
    exact, like = ((a - b if remove else a + b)[None] for a, b in pairs)
    return to_text(exact, like)[0]


def likeness(exact_a: np.ndarray, like_a: np.ndarray, exact_b: np.ndarray, like_b: np.ndarray) -> np.ndarray:
    """Estimated share of common text, 0 to 1, row by row; 1 only for equal fingerprints."""
    a, b = like_a.view(np.int32).astype(np.float64), like_b.view(np.int32).astype(np.float64)
    norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = (a * b).sum(axis=1) / np.maximum(norms, 1)
    equal = (exact_a == exact_b).all(axis=1) & (like_a == like_b).all(axis=1)
    return np.where(equal, 1.0, np.clip(cosine, 0, 0.9999))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``range``, ``guest``: documents dealt to ranges of ids, sorted, each
    range followed by a guest: the first document of the next range (after the last: of the
    first). So every document's successor is the row below it, and no task holds all rows."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.col("doc_id").cast("double").alias("place"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(keyed.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep").transform(keyed)
    # Null ids come first in ascending order.
    keyed = keyed.withColumn("range", F.when(F.col("place").isNull(), F.lit(-1)).otherwise(F.col("bucket").cast("int"))).drop("place", "bucket")
    heads = keyed.groupBy("range").agg(F.min(F.struct("doc_id", "text_hash")).alias("head"))  # a row per range
    order = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy()))
    guests = heads.select(F.col("head.doc_id").alias("head_id"), F.col("head.text_hash").alias("head_hash"), before.alias("before"))
    dealt = keyed.join(F.broadcast(guests), keyed["doc_id"].eqNullSafe(guests["head_id"]) & (keyed["text_hash"] == guests["head_hash"]), "left")
    own = F.struct("range", F.lit(0).alias("guest"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("before").alias("range"), F.lit(1).alias("guest"))))
    return (dealt.select("doc_id", "text", "text_hash", F.explode(places).alias("at"))
            .select("doc_id", "text", "text_hash", "at.range", "at.guest")
            .repartitionById(ranges, F.pmod(F.col("range"), F.lit(ranges))).sortWithinPartitions("range", "guest", "doc_id", "text_hash")
            .drop("text_hash"))


def _compare(batches):
    """Fingerprints of each row's text and of its edit, which ends like the next row begins."""
    rest: pa.Table | None = None
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            rows = pa.Table.from_batches([batch.slice(low, 512)])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            rest = rows.slice(rows.num_rows - 1)  # its successor is in the next part, unless it is a guest
            texts = [t or "" for t in rows.column("text").to_pylist()]
            own = np.flatnonzero(rows.column("guest").to_numpy()[:-1] == 0)
            if not len(own):
                continue
            edited = []
            for i in own.tolist():
                cut = len(texts[i]) // 4
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            exact, like = fingerprints(pa.array(texts, pa.large_string()))
            exact_edited, like_edited = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").combine_chunks().take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited]), pa.array(to_text(exact[own], like[own])),
                pa.array(to_text(exact_edited, like_edited)),
                pa.array(likeness(exact[own], like[own], exact_edited, like_edited)),
                pa.array(likeness(exact[own], like[own], exact[own + 1], like[own + 1]))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise an edited text, over every document.

    The edit replaces the last quarter of the code points with as many from the beginning of the
    next document in ascending ``doc_id`` (after the last: the first). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the text to its edit
    (``near_edited``) and to the next document (``near_next``).

    Null texts are empty. Null ids come first; rows that share an id are ordered by a hash of
    their text. A single document is its own successor. No rows give none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(_compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
