"""Near-duplicate detection by SimHash with bit-sliced comparison.

A text's fingerprint has 64 bits; similar texts differ in few. Fingerprints within the radius
agree in at least two of ``radius + 2`` blocks of bits, so only those that share two blocks are
compared. The comparison keeps bit planes: one machine word holds the same bit of 64
fingerprints, and carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import is_white, lower_ascii, row_of, text_parts, token_spans
from sales_mart.operators.graph import connected_components
from sales_mart.session import checkpointed

BITS = 64
BUCKET_LIMIT = 4096  # larger buckets are split further before they are compared
_HASHES_AT_ONCE = 1 << 18  # bits take a byte each while they are counted
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shingle_spans(data: np.ndarray, offsets: np.ndarray, words: int):
    """Text with single spaces between words, and start, end and row of each shingle in it."""
    starts, ends = token_spans(data, offsets, words_only=True)
    white = is_white(data)
    keep = ~white
    keep[1:] |= ~white[:-1]
    place = np.cumsum(keep) - 1
    row = row_of(starts, offsets)
    joined = np.where(white, np.uint8(0x20), data)[keep]
    starts, ends = place[starts], place[ends - 1] + 1
    first = np.searchsorted(row, np.arange(len(offsets)))
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < words))
    full = np.flatnonzero(row[words - 1:] == row[:len(row) - words + 1]) if len(row) >= words else np.zeros(0, np.int64)
    a = np.concatenate([starts[full], starts[first[short]]])
    b = np.concatenate([ends[full + words - 1], ends[first[short] + count[short] - 1]])
    r = np.concatenate([row[full], short])
    order = np.argsort(r, kind="stable") if len(short) else slice(None)
    return joined, a[order], b[order], r[order]


def simhashes(words: int):
    """A function of a string column: each text's fingerprint over shingles of so many words.
    A bit is set if it is set in over half of the shingles' hashes; a text without words is 0."""
    def fingerprint(texts: pa.Array) -> pa.Array:
        ones, total = np.zeros((len(texts), BITS), np.int64), np.zeros(len(texts), np.int64)
        for first, end, data, offsets, _ in text_parts(texts, words - 1):
            joined, starts, ends, row = _shingle_spans(lower_ascii(data), offsets, words)
            if not len(row):
                continue
            raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())),
                                 np.uint64, len(row))
            for low in range(0, len(row), _HASHES_AT_ONCE):
                bits = np.unpackbits(hashes[low:low + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                own = row[low:low + _HASHES_AT_ONCE]
                heads = np.flatnonzero(np.diff(own, prepend=-1))
                ones[first + own[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
            total[first:end] += np.bincount(row, minlength=end - first)
        return pa.array(np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view(np.int64)[:, 0])

    return fingerprint


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _blocks(free: int, n: int) -> list[int]:
    """Deal the set bits of ``free`` into n masks of nearly equal size."""
    bits = [1 << i for i in range(BITS) if free >> i & 1]
    return [sum(bits[len(bits) * k // n:len(bits) * (k + 1) // n]) for k in range(n)]


def _buckets(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (``mask``, ``key``, ``fingerprint``) such that any two fingerprints within the radius
    share a (mask, key), and none of these holds more than ``BUCKET_LIMIT`` fingerprints.

    A bucket that is too large is split by more bits: its free bits are dealt into radius + 1
    blocks, one of which any linked pair must share. Twelve free bits allow no more than 4,096
    different fingerprints, so the splitting ends."""
    full = (1 << BITS) - 1
    masks = [a | b for a, b in combinations(_blocks(full, radius + 2), 2)]
    rows = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    done = []
    while True:
        rows = rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint").distinct()
        large = checkpointed(rows.groupBy("mask", "key").count().where(F.col("count") > BUCKET_LIMIT).select("mask", "key"))
        if large.isEmpty():
            break
        done.append(rows.join(large, ["mask", "key"], "left_anti"))
        finer = {m: [m | b for b in _blocks(full & ~m, radius + 1)] for m in masks}
        masks = sorted({m for ms in finer.values() for m in ms})
        next_masks = F.create_map(*[x for m, ms in finer.items()
                                    for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in ms]))])
        rows = rows.join(large, ["mask", "key"]).select("fingerprint", F.explode(next_masks[F.col("mask")]).alias("mask"))
    for part in done:
        rows = rows.unionByName(part)
    return rows


def close_pairs(prints: np.ndarray, bucket_ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of fingerprints that differ in at most ``radius`` bits. Row i is
    compared with all rows up to its bucket's end, 64 at a time."""
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    width = radius.bit_length()
    words = (bucket_ends - 1) // 64 - np.arange(n) // 64 + 1
    found = []
    first = 0
    sums = np.cumsum(words)
    while first < n:  # blocks of about a million word comparisons bound the memory
        last = max(first + 1, int(np.searchsorted(sums, (sums[first - 1] if first else 0) + (1 << 20), "right")))
        row = np.repeat(np.arange(first, last), words[first:last])
        word = row // 64 + np.arange(len(row)) - np.repeat(np.cumsum(words[first:last]) - words[first:last], words[first:last])
        # Counters start so high that they overflow when the distance exceeds the radius.
        start = (1 << width) - 1 - radius
        count = [np.full(len(row), _FULL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(len(row), np.uint64)
        for bit in range(BITS):
            carry = planes[bit][word] ^ (np.uint64(0) - (prints[row] >> np.uint64(bit) & np.uint64(1)))
            for k in range(width):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if bit % 8 == 7:  # leave out the words in which all 64 are beyond the radius
                alive = over != _FULL
                row, word, over, count = row[alive], word[alive], over[alive], [c[alive] for c in count]
        at, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = row[at], word[at] * 64 + lane
        good = (j > i) & (j < n)
        found.append((i[good], j[good]))
        first = last
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(radius: int):
    """Links between the fingerprints of each bucket. A bucket of m linked fingerprints gives
    m - 1 links, not all its pairs."""
    def compare(batches):
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                part = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
                rest = part if rest is None else np.concatenate([rest, part])
            if rest is None or not len(rest):
                continue
            new = np.append(True, (rest[1:, :2] != rest[:-1, :2]).any(axis=1))
            heads = np.flatnonzero(new)
            cut = len(rest) if batch is None else heads[-1]  # the last bucket may go on
            if cut:
                ends = np.append(heads[1:], len(rest))[np.cumsum(new) - 1][:cut]
                prints = np.ascontiguousarray(rest[:cut, 2]).view(np.uint64)
                root = _smallest_linked(cut, *close_pairs(prints, ends, radius))
                linked = np.flatnonzero(root != np.arange(cut))
                prints = prints.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], names=["src", "dst"])
                rest = rest[cut:]

    return compare


def _with_end(batches):
    yield from batches
    yield None


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, and the ``component`` it
    belongs to with that one's smallest id, ``component_id``."""
    prints = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                      F.arrow_udf(simhashes(words), "long")("text").alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = checkpointed(_buckets(distinct, radius).repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
                         .mapInArrow(_links(radius), "src long, dst long").distinct())
    nodes = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    linked = connected_components(nodes, links).withColumnRenamed("id", "fingerprint")
    joined = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written out, so that adaptive execution can split a fingerprint that very many copies share.
    groups = checkpointed(joined.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the row's own included. Copies share one
    fingerprint and are compared once, so their number does not matter.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. A null
    ``doc_id`` never names a component unless the whole component has none.
    """
    return _grouped(docs, words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row stays, with the
    smallest ``doc_id`` (null last), then text hash. Of exact repeats of that row one stays."""
    def keys(doc_id, text_hash):
        return F.xxhash64(doc_id, text_hash).alias("key"), text_hash.alias("text_hash")

    kept = (_grouped(docs, words, radius)
            .groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
            .select(*keys(F.col("first.doc_id"), F.col("first.text_hash"))))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *keys(F.col("doc_id"), F.xxhash64("text")))
    repeats = Window.partitionBy("key", "text_hash").orderBy("key")
    rows = whole.join(kept, ["key", "text_hash"], "left_semi").withColumn("nth", F.row_number().over(repeats)).where("nth = 1")
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
