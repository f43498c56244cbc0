"""Vectorised helpers over the UTF-8 bytes of many texts at once.

Arrow hands a batch of strings to Python as one byte buffer with row offsets. These helpers
find words, lines and hashes in that buffer with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # bounds the working memory of the vectorised steps
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE, WORD, SYMBOL = 0, 1, 2
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[_WHITE] = SPACE
_KIND[0x80:] = WORD
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = WORD
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes (a longer text stands
    alone). Yields (first row, end row, bytes, row offsets into the bytes); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def is_white(data: np.ndarray) -> np.ndarray:
    return _WHITE[data]


def token_spans(data: np.ndarray, offsets: np.ndarray, words_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of one kind (letters and digits, or symbols), never across rows.
    ``words_only`` takes runs of anything but white space."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = (~_WHITE[data]).view(np.uint8) if words_only else _KIND[data]
    change = np.empty(len(data), bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    keep = kind[starts] != SPACE
    return starts[keep], ends[keep]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they lie.

    A polynomial hash modulo 2^64: prefix sums give any span in constant time, and the base is
    odd, so its inverse moves the span's sum back to position 0."""
    size = 1 << max(SLICE_BYTES.bit_length() - 1, int(len(data) - 1).bit_length())  # one table serves all slices
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def row_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row in which each byte position lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def _next(data: np.ndarray, start: int, white: bool) -> int:
    """The next byte that is white space, or that is not."""
    while start < len(data):
        hit = np.flatnonzero(_WHITE[data[start:start + 4096]] == white)
        if len(hit):
            return start + int(hit[0])
        start += 4096
    return len(data)


def text_parts(column: pa.Array, words: int, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """Like ``text_slices``, but a long text comes in parts, so that it needs no more working memory
    than others. Each part is cut before white space and repeats the last ``words`` words of the one
    before it; the fifth item tells where its new bytes begin. A single word is never split."""
    for first, end, data, offsets in text_slices(column, limit):
        at = new = look = 0
        while len(data) - look > 2 * limit:  # only a text that stands alone is so long
            look = _next(data, look + limit, True)
            if _next(data, look, False) == len(data):
                break
            starts = token_spans(data[at:look], np.array([0, look - at]), words_only=True)[0]
            if len(starts) <= words:
                continue
            yield first, end, data[at:look], np.array([0, look - at]), new - at
            at, new = at + int(starts[-words]) if words else look, look
        yield first, end, data[at:], offsets if not at else np.array([0, len(data) - at]), new - at


def parts_at_spaces(text, limit: int = 1 << 20) -> Iterator:
    """A long text or byte string in parts of about ``limit``, each cut before a space. So no word
    is split, and one without spaces stays whole."""
    space, first = " " if isinstance(text, str) else b" ", 0
    while len(text) - first > limit:
        cut = text.find(space, first + limit)
        if cut < 0:
            break
        yield text[first:cut]
        first = cut
    yield text[first:] if first else text
