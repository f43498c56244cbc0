"""Token ids on disk, compressed by grammar.

Re-Pair: the frequent pairs of neighbouring ids in a shard are replaced by new symbols, again
and again, so a new symbol can stand for a long run of ids. Each new symbol's two parts and the
number of ids it stands for are stored with the shard. These lengths tell where any id lies, so a
range of ids is read without expanding the rest.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import parts_at_spaces
from sales_mart.llm.word_tokenizer import WordTokenizer, word_tokenizer

SHARD_IDS = 1 << 20
LEAST_REPEATS = 16  # a pair that is rarer gets no symbol
_LEAST_GAIN = 0.02  # stop when a pass makes the shard shorter by less
_SLOT_BITS = 18
_BLOCK = "first_rule int, left binary, right binary, sizes binary, symbols binary"


@dataclass(frozen=True)
class Block:
    """Up to ``SHARD_IDS`` ids. Symbol ``first_rule + i`` stands for ``left[i]`` and ``right[i]``
    and covers ``sizes[i]`` ids; smaller symbols are ids."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        while len(at := np.flatnonzero(symbols >= self.first_rule)):
            rule = symbols[at] - self.first_rule
            count = np.ones(len(symbols), np.int8)
            count[at] = 2
            symbols = np.repeat(symbols, count)
            at += np.arange(len(at))
            symbols[at], symbols[at + 1] = self.left[rule], self.right[rule]
        return symbols

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only the symbols over them are expanded."""
        covered = np.ones(len(self.symbols), np.int64)
        ruled = self.symbols >= self.first_rule
        covered[ruled] = self.sizes[self.symbols[ruled] - self.first_rule]
        ends = np.cumsum(covered)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last + 1])[start - before:end - before]

    def stored(self) -> dict:
        return {"first_rule": self.first_rule} | {n: getattr(self, n).astype("<u4").tobytes() for n in ("left", "right", "sizes", "symbols")}

    @classmethod
    def load(cls, row: dict) -> Block:
        return cls(row["first_rule"], *[np.frombuffer(row[n], "<u4") for n in ("left", "right", "sizes", "symbols")])


def compress(ids: np.ndarray, least_repeats: int = LEAST_REPEATS) -> Block:
    """The grammar of a run of ids.

    Each pass counts all pairs in a hash table. Where neighbouring pairs overlap, the more
    frequent one is replaced. Of pairs that share a place in the table one gets a symbol; the
    others have a new chance in the next pass, which hashes differently."""
    symbols = ids.astype(np.uint32)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 1
    left, right, sizes = [], [], []
    covered = np.ones(first_rule, np.uint32)  # ids under each symbol so far
    factor = 0x9E3779B97F4A7C15
    while len(symbols) > 1:
        pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slot = (pair * np.uint64(factor) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        times = np.bincount(slot, minlength=1 << _SLOT_BITS)
        frequent = np.flatnonzero(times >= least_repeats)
        rank = np.zeros(1 << _SLOT_BITS, np.int32)
        rank[frequent[np.argsort(times[frequent], kind="stable")]] = np.arange(1, len(frequent) + 1)
        here = np.zeros(len(slot) + 2, np.int32)
        here[1:-1] = rank[slot]
        chosen = np.flatnonzero((here[1:-1] >= here[:-2]) & (here[1:-1] >= here[2:]) & (here[1:-1] > 0))
        # Neighbours of equal rank come from a repeated symbol: take every other one.
        nth = np.arange(len(chosen))
        chosen = chosen[(nth - np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) > 1, nth, 0))) % 2 == 0]
        slot, pair = slot[chosen], pair[chosen]
        owner = np.zeros(1 << _SLOT_BITS, np.uint64)
        owner[slot] = pair
        own = owner[slot] == pair
        new = np.flatnonzero(np.bincount(slot[own], minlength=1 << _SLOT_BITS) >= least_repeats)
        number = np.zeros(1 << _SLOT_BITS, np.uint32)
        number[new] = len(covered) + np.arange(len(new))
        own &= number[slot] > 0
        chosen = chosen[own]
        if len(chosen) <= _LEAST_GAIN * len(symbols):
            break
        left.append((owner[new] >> np.uint64(32)).astype(np.uint32))
        right.append(owner[new].astype(np.uint32))
        sizes.append(covered[left[-1]] + covered[right[-1]])
        covered = np.concatenate([covered, sizes[-1]])
        symbols[chosen] = number[slot[own]]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols = symbols[stay]
        factor = factor * 5 & (1 << 64) - 1
    return Block(first_rule, *[np.concatenate([np.zeros(0, np.uint32), *x]) for x in (left, right, sizes)], symbols)


def _encoded(tokenizer: WordTokenizer, texts: list[str | None], end_id: int):
    """The ids of each text, closed by ``end_id``. Long texts are encoded in parts."""
    for low in range(0, len(texts), 256):
        some = texts[low:low + 256]
        parts = [list(parts_at_spaces(t or "")) for t in some]
        ids, borders = tokenizer.encode([p for own in parts for p in own])
        last = np.cumsum([len(own) for own in parts])
        for a, b in zip(borders[np.append(0, last[:-1])].tolist(), borders[last].tolist()):
            yield np.append(ids[a:b], np.uint32(end_id))


def _shards(tokenizer_path: str, end_id: int, shard_ids: int, id_type: pa.DataType):
    """Whole documents, gathered until they fill a shard. A longer document has several blocks."""
    def write(batches):
        tokenizer, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        doc_ids, runs, held, before = [], [], 0, 0

        def shard():
            ids = np.concatenate(runs)
            blocks = [compress(ids[i:i + shard_ids]).stored() for i in range(0, len(ids), shard_ids)]
            return pa.RecordBatch.from_pylist([{"part": part, "before": before, "doc_ids": doc_ids, "sizes": [len(r) for r in runs], "blocks": blocks}],
                                              schema=schema)

        schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(id_type)), ("sizes", pa.list_(pa.int64())),
                            ("blocks", pa.list_(pa.struct([("first_rule", pa.int32()), *[(n, pa.binary()) for n in ("left", "right", "sizes", "symbols")]])))])
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), _encoded(tokenizer, batch.column(1).to_pylist(), end_id)):
                if runs and held + len(ids) > shard_ids:
                    yield shard()
                    doc_ids, runs, held, before = [], [], 0, before + held
                doc_ids.append(doc_id)
                runs.append(ids)
                held += len(ids)
        if runs:
            yield shard()

    return write


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, shard_ids: int = SHARD_IDS) -> None:
    """Write the token ids of all documents, each closed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` becomes a Parquet folder with one row per shard: the task that wrote it (``part``), the
    ids that this task wrote before it, the documents with their number of ids, and the grammar in
    blocks. Tasks are numbered in the order of their documents.

    Null and empty texts are ``end_id`` alone. Null ids come first; rows that share an id are
    ordered by a hash of their text. No rows give a folder without shards.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    empty = docs.select("doc_id").limit(0).toArrow()
    schema = f"part int, before long, doc_ids array<{id_type}>, sizes array<long>, blocks array<struct<{_BLOCK.replace(' ', ': ').replace(',:', ',')}>>"
    ordered.mapInArrow(_shards(tokenizer_path, end_id, shard_ids, empty.schema.field(0).type), schema).write.parquet(path)


def _documents(id_type: pa.DataType, with_ids: bool):
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                ends = np.cumsum(sizes)
                sums, kept, at, doc = [0] * len(sizes), [[] for _ in sizes] if with_ids else None, 0, 0
                for stored in row["blocks"]:
                    block = Block.load(stored)
                    raw = memoryview(block.expand(block.symbols).astype("<u4", copy=False)).cast("B")
                    first, at = at, at + len(raw) // 4
                    while doc < len(sizes):
                        begin = max(int(ends[doc] - sizes[doc]), first)
                        own = raw[4 * (begin - first):4 * (min(int(ends[doc]), at) - first)]
                        sums[doc] = zlib.crc32(own, sums[doc])
                        if with_ids:
                            kept[doc].append(bytes(own))
                        if ends[doc] > at:
                            break  # goes on in the next block
                        doc += 1
                columns = [pa.array(row["doc_ids"], id_type), pa.array([row["part"]] * len(sizes), pa.int32()),
                           pa.array(row["before"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                names = ["doc_id", "part", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([b"".join(k) for k in kept], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return read


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of a folder that ``write_token_ids`` wrote: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers)
    and, with ``with_ids``, those bytes as ``ids``."""
    shards = spark.read.parquet(path)
    id_field = shards.schema["doc_ids"].dataType.elementType
    # One row per task that wrote, whatever the number of documents.
    totals = shards.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    arrow_type = spark.createDataFrame([], f"x {id_field.simpleString()}").toArrow().schema.field(0).type
    docs = shards.mapInArrow(_documents(arrow_type, with_ids),
                             f"doc_id {id_field.simpleString()}, part int, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
