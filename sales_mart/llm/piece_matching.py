"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined into one text and its suffixes are sorted. Two binary
searches per vocabulary piece give all its occurrences at once. These are edges from where a
piece begins to where it ends; sorted by position they are relaxed from left to right.

The vocabulary is of the BPE kind: its encoding is the result of merges, not the path of the best
total. Any beginning of a text has one such encoding, so each position has one right last piece:
the one that, behind the last piece before it, the merges would leave apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sales_mart.llm.word_tokenizer import WordCache, flatten

SPACE = "\u2581"
_CHARS_AT_ONCE = 150_000  # of distinct words in one suffix array
_NONE, _FREE = -2, -1  # no encoding ends here; anything may follow


def _successor(piece: str) -> str:
    """The smallest text behind all that begin with ``piece``."""
    return piece[:-1] + chr(ord(piece[-1]) + 1)


class PieceMatcher(WordCache):
    """Encoder and decoder for a BPE model file with byte fallback and no normalisation."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] for i in usable):
            raise ValueError("pieces of this vocabulary cross word borders")
        self._rank = {names[i]: model.get_score(i) for i in usable}
        self._names = names
        self._pieces = np.array([names[i] for i in usable])
        self._after = np.array([_successor(names[i]) for i in usable])
        self._piece_ids, self._sizes = np.array(usable), np.array([len(names[i]) for i in usable])
        self._width = int(self._sizes.max()) + 1
        self._apart: dict[int, bool] = {}
        self._raw = [names[i].encode() for i in range(size)]
        for b, i in enumerate(self._bytes):
            self._raw[i] = bytes([b])
        self._parts = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

    def split(self, text: str) -> list[str]:
        return self._parts.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _merged(self, text: str) -> list[str]:
        """The merges of BPE on a short text: the best-ranked pair first, the left one of equals."""
        parts = list(text)
        while True:
            ranks = [self._rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or max(ranks) == -np.inf:
                return parts
            i = ranks.index(max(ranks))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merges leave the two pieces as they are (``left`` may be free)."""
        parts = [self._names[right]] if left == _FREE else [self._names[left], self._names[right]]
        return self._merged("".join(parts)) == parts

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece, by end and falling length."""
        padded = np.append(codes, np.zeros(self._width, np.uint32))
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self._width)[:len(codes)])
        suffixes = suffixes.view(f"<U{self._width}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self._pieces)
        high = np.searchsorted(suffixes, self._after)
        count = high - low
        starts = order[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        ends = starts + np.repeat(self._sizes, count)
        by_end = np.argsort(ends * self._width - np.repeat(self._sizes, count))  # the longest first: it is mostly right
        return starts[by_end], ends[by_end], np.repeat(self._piece_ids, count)[by_end]

    def _encode_some(self, parts: list[str]) -> Iterable[list[int]]:
        text = "\0".join(parts) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts, ends, pieces = self._edges(codes)
        # A character that is no piece becomes its bytes; merges never reach across it.
        single = np.zeros(len(codes) + 1, bool)
        single[starts[ends - starts == 1]] = True
        last = np.full(len(codes) + 1, _NONE)
        lone = np.flatnonzero(~single[:-1])
        last[lone + 1] = _FREE
        last[0] = _FREE
        last, size = last.tolist(), [1] * (len(codes) + 1)
        known, vocabulary = self._apart, len(self._names)
        for start, end, piece in zip(starts.tolist(), ends.tolist(), pieces.tolist()):
            if last[end] != _NONE or (before := last[start]) == _NONE:
                continue
            pair = before * vocabulary + piece
            apart = known.get(pair)
            if apart is None:
                apart = known[pair] = self._stay_apart(before, piece)
            if apart:
                last[end], size[end] = piece, end - start
        end = -1
        for part in parts:
            begin, end = end + 1, end + 1 + len(part)
            at, ids = end, []
            while at > begin:
                if last[at] >= 0:
                    ids.append(last[at])
                else:
                    ids.extend(self._bytes[b] for b in reversed(text[at - 1].encode()))
                at -= size[at]
            yield ids[::-1]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flatten(self._encode_all(parts))

    def _encode_all(self, parts: list[str]) -> Iterable[list[int]]:
        if len(self._apart) > 500_000:
            self._apart.clear()
        first, chars = 0, 0
        for i, part in enumerate(parts):
            chars += len(part) + 1
            if chars > _CHARS_AT_ONCE:
                yield from self._encode_some(parts[first:i + 1])
                first, chars = i + 1, 0
        if first < len(parts):
            yield from self._encode_some(parts[first:])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        raw = b"".join(map(self._raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return raw[1:] if raw.startswith(" ") else raw


@lru_cache(maxsize=2)
def piece_matcher(path: str) -> PieceMatcher:
    """One matcher for each worker process."""
    return PieceMatcher(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` (array of int) and ``restored``: whether decoding
    them gives the text again. That holds but for texts with the model's own space mark
    (U+2581), which decodes as a space. Null and empty texts have no ids."""
    def encode(texts: pa.Array) -> pa.Array:
        matcher, flat, sizes, restored = piece_matcher(model_path), [], [], []
        for low in range(0, len(texts), 256):
            part = texts[low:low + 256].to_pylist()
            ids, borders = matcher.encode(part)
            flat.append(ids.astype(np.int32))
            sizes.append(np.diff(borders))
            listed = ids.tolist()
            restored += [matcher.decode(listed[a:b]) == (text or "")
                         for text, a, b in zip(part, borders.tolist(), borders[1:].tolist())]
        offsets = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *flat])))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return (docs.select("doc_id", F.arrow_udf(encode, "struct<ids: array<int>, restored: boolean>")("text").alias("coded"))
            .select("doc_id", "coded.ids", "coded.restored"))
