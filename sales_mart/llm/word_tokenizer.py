"""Fast batch tokenisation for public BPE vocabularies whose tokens don't cross certain borders."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer

_MOST_IDS = 4_000_000  # the word cache starts anew beyond this size
_AT_ONCE = 2_000  # parts encoded in one call


def flatten(coded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each list has."""
    coded = list(coded)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    return np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum())), sizes


class WordCache:
    """Encodes each distinct part of the texts once and looks up the rest. Subclasses say how to
    split a text and how to encode parts, so that a text's ids are those of its parts in a row."""

    def __init__(self) -> None:
        self._clear()

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def split_all(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """The parts of all texts in a row, and how many each text has."""
        split = [self.split(t) for t in texts]
        return [p for own in split for p in own], [len(own) for own in split]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        raise NotImplementedError

    def _clear(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        ids, sizes = self.encode_parts(parts)
        self._index.update(zip(parts, range(len(self._index), len(self._index) + len(parts))))
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and each text's offsets in it (null is empty)."""
        if len(self._ids) > _MOST_IDS:
            self._clear()
        parts, counts = self.split_all([t or "" for t in texts])
        at = np.fromiter(map(self._index.get, parts, repeat(-1)), np.int64, len(parts))
        if len(new := np.flatnonzero(at < 0)):
            self._learn(sorted({parts[i] for i in new.tolist()}))
            at[new] = [self._index[parts[i]] for i in new.tolist()]
        first, size = self._starts[at], self._starts[at + 1] - self._starts[at]
        ends = np.cumsum(size)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]
        borders = np.cumsum([0, *counts])
        return ids, np.append(0, ends)[borders]


class WordTokenizer(WordCache):
    """For vocabulary files whose tokens never cross white space. Texts are split at plain spaces
    and line breaks only; normalisation and splitting of the file work on each part alone."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._mark_id, mark = next(iter(self._tokenizer.get_added_tokens_decoder().items()))
        self._mark = mark.content

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def split_all(self, texts: list[str]) -> tuple[list[str], list[int]]:
        joined = " ".join(texts).replace("\n", " ")
        return joined.split(" ") if texts else [], [t.count(" ") + t.count("\n") + 1 for t in texts]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [self._encode_some(parts[i:i + _AT_ONCE]) for i in range(0, len(parts), _AT_ONCE)]
        return np.concatenate([ids for ids, _ in coded]), np.concatenate([sizes for _, sizes in coded])

    def _encode_some(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call takes many parts with a special token after each, which cuts the text before
        anything else happens to it. Parts that hold that token are encoded alone."""
        alone = [i for i, part in enumerate(parts) if self._mark in part]
        joined = [*parts, ""]
        for i in alone:
            joined[i] = ""
        ids = self._encode(self._mark.join(joined))
        ends = ids == self._mark_id
        ids, sizes = ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1
        for i in alone:
            own = self._encode(parts[i])
            ids, sizes[i] = np.insert(ids, sizes[:i].sum(), own), len(own)
        return ids, sizes

    def _encode(self, text: str) -> np.ndarray:
        # The fast call leaves out the tokens' places in the text.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(path)
