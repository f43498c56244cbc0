"""Packing of tokenised documents into training sequences by length patterns.

How documents share sequences depends only on their lengths, and lengths are bounded by the
sequence size. So the plan is made from the histogram of lengths, whatever the number of
documents: patterns of up to three lengths that fill a sequence get repeat counts by
non-negative least squares, and best fit places what is left. Spark then numbers the documents
of each length and looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.llm.word_tokenizer import word_tokenizer
from sales_mart.session import checkpointed

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long, part int, nth long"


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |ax - b|, by the active-set method: the variable with the
    steepest descent enters, and any that turn negative leave."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * (1 + np.abs(b).max()):
            break
        used[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            negative = used & (fit <= 0)
            if not negative.any():
                break
            with np.errstate(divide="ignore", invalid="ignore"):
                step = np.min(x[negative] / (x[negative] - fit[negative]))
            x += step * (fit - x)
            used &= ~(negative & (x <= 1e-9 * (1 + x.max())))
            x[~used] = 0
        x = fit
    return x


class _Plan:
    """Sequences under way, held as groups: so many with consecutive numbers and equal fill."""

    def __init__(self, capacity: int, histogram: dict[int, int]):
        self.capacity, self.left = capacity, dict(histogram)
        self.lengths = sorted(n for n, k in histogram.items() if k)
        self.nth = dict.fromkeys(histogram, 0)
        self.placed: list[tuple[int, int, int, int]] = []  # length, first number, sequence, offset
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)
        self.free: list[int] = []

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.placed.append((length, self.nth[length], sequence, offset))
        self.nth[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def leave(self, free: int, sequence: int, count: int) -> None:
        if free and count:
            if free not in self.open:
                self.open[free] = []
                insort(self.free, free)
            self.open[free].append((sequence, count))

    def take(self, free: int) -> tuple[int, int]:
        group = self.open[free].pop()
        if not self.open[free]:
            del self.open[free]
            self.free.pop(bisect_left(self.free, free))
        return group

    def longest(self, at_most: int, least: int = 1) -> int | None:
        i = bisect_left(self.lengths, at_most + 1) - 1
        return self.lengths[i] if i >= 0 and self.lengths[i] >= least else None


def _fit_patterns(plan: _Plan, width: int) -> None:
    """Start the sequences that the fitted patterns ask for. The last document of each is the
    longest that fits the space left to the token."""
    bins = plan.capacity // width
    wanted = np.zeros(bins + 1)
    for length, count in plan.left.items():
        wanted[-(-length // width)] += count
    patterns = [p for p in ((bins - a - b, a, b) for a, b in combinations_with_replacement(range(bins), 2))
                if p[0] >= p[2]]
    shares = np.zeros((bins + 1, len(patterns)))
    for slot in range(3):
        np.add.at(shares, (np.array([p[slot] for p in patterns]), np.arange(len(patterns))), 1)
    shares[0] = 0
    repeats = np.floor(non_negative_least_squares(shares, np.where(np.arange(bins + 1) > 0, wanted, 0)) + 1e-6)
    for k in np.argsort(-repeats, kind="stable"):
        parts = sorted((b for b in patterns[k] if b), reverse=True)
        times = int(min(repeats[k], *(wanted[b] // parts.count(b) for b in parts)))  # the fit may overshoot
        if times < 1:
            continue
        for part in parts:
            wanted[part] -= times
        groups = [(plan.sequences, times, 0)]
        plan.sequences += times
        for i, part in enumerate(parts):
            last, after = i > 0 and i == len(parts) - 1, []
            while groups:
                sequence, count, fill = groups.pop()
                top = plan.capacity - fill if last else min(part * width, plan.capacity - fill)
                length = plan.longest(top, (part - 1) * width + 1)
                if length is None:
                    after.append((sequence, count, fill))
                    continue
                n = min(count, plan.left[length])
                plan.put(length, n, sequence, fill)
                after.append((sequence, n, fill + length))
                if n < count:
                    groups.append((sequence + n, count - n, fill))
            groups = after
        for sequence, count, fill in groups:
            plan.leave(plan.capacity - fill, sequence, count)


def plan_sequences(histogram: dict[int, int], capacity: int, width: int = 32) -> tuple[np.ndarray, int]:
    """Where the documents of each length go, and the number of sequences.

    Rows (length, first, sequence, offset): document number ``first + i`` of that length, up to
    the next row's ``first``, stands in sequence ``sequence + i`` at ``offset``. Their number
    depends on the capacity and not on how many documents there are. ``width`` is the step in
    which lengths are rounded for the fit; keep it under a sixteenth of the capacity, since coarser
    patterns leave space unused."""
    plan = _Plan(capacity, histogram)
    if plan.lengths:
        _fit_patterns(plan, width)
    while plan.lengths:
        length = plan.lengths[-1]
        i = bisect_left(plan.free, length)
        if i < len(plan.free):  # best fit: the smallest space that is large enough
            free = plan.free[i]
            sequence, count = plan.take(free)
            n = min(count, plan.left[length])
            plan.leave(free, sequence + n, count - n)
        else:
            free, sequence, n = capacity, plan.sequences, max(1, plan.left[length] // (capacity // length))
            plan.sequences += n
        plan.put(length, n, sequence, capacity - free)
        plan.leave(free - length, sequence, n)
    return np.array(sorted(plan.placed), np.int64).reshape(-1, 4), plan.sequences


def _pieces(tokenizer_path: str, capacity: int, end_id: int, with_ids: bool):
    """Tokenise and cut. Numbers the pieces of each length within the task."""
    def cut(batches):
        tokenizer, part, seen = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                ids, borders = tokenizer.encode(rows.column(1).to_pylist())
                out = [[] for _ in range(7)]
                for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        raw = own[start:start + capacity].tobytes()
                        length = len(raw) // 4
                        for column, value in zip(out, (row, start // capacity, start, length, zlib.crc32(raw), seen[length], raw)):
                            column.append(value)
                        seen[length] += 1
                columns = [rows.column(0).take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()),
                           *[pa.array(c, pa.int64()) for c in out[2:5]], pa.array([part] * len(out[0]), pa.int32()),
                           pa.array(out[5], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                if with_ids:
                    columns, names = [*columns, pa.array(out[6], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone. Only
    longer documents are cut, into pieces of ``capacity`` tokens. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``;
    sequences have no gaps. With ``with_ids`` also ``ids``, those bytes, from which sequences
    can be written. Repeated rows are packed as often as they occur. No rows give no pieces.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE_COLUMNS}" + ", ids binary" * with_ids
    pieces = checkpointed(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity, end_id, with_ids), schema))
    counts = checkpointed(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = plan_sequences(histogram, capacity)
    keys, sequences, offsets = (plan[:, 0] << 44) + plan[:, 1], plan[:, 2], plan[:, 3]

    def places(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length.to_numpy(zero_copy_only=False) << 44) + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - plan[at, 1]), pa.array(offsets[at])],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (pieces.join(before, ["part", "length"])
              .withColumn("place", F.arrow_udf(places, "sequence_id long, offset long")("length", F.col("before") + F.col("nth"))))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset",
                         *["ids"] * with_ids)
