"""One very long text needs little memory and gives the same result as in one go. Texts are made up."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sales_mart.llm import byte_text, importance_sampling, multiset_hash, simhash


@pytest.fixture(scope="module")
def long_text():
    rng = random.Random(5)
    return " ".join("".join(rng.choices("abcdefghij-", k=rng.randint(1, 9))) for _ in range(2_000_000))


def _peak(job):
    tracemalloc.start()
    job()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_parts_hold_every_run_of_words_once():
    rng = random.Random(6)
    for trial in range(300):
        texts = [" ".join("x" * rng.choice([1, 2, 3, 40]) + str(i) for i in range(rng.randint(0, 60))) + " " * rng.choice([0, 0, 90]) for _ in range(3)]
        words, found = rng.randint(1, 4), Counter()
        for first, end, data, offsets, new in byte_text.text_parts(pa.array(texts), words - 1, 20):
            for row in range(end - first):
                own = data[offsets[row]:offsets[row + 1]].tobytes().decode().split()
                assert new == 0 or len(own) >= words
                found.update((first + row, *own[i:i + words]) for i in range(len(own) - words + 1))
        want = Counter((row, *own[i:i + words]) for row, own in enumerate(t.split() for t in texts) for i in range(len(own) - words + 1))
        assert found == want


def test_simhash_of_a_long_text(long_text):
    words = long_text.split()[:400_000]  # over two parts
    text = " ".join(words)
    ones = np.zeros(64, np.int64)
    for i in range(len(words) - 2):
        ones += np.unpackbits(np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42)], "<u8").view(np.uint8), bitorder="little")
    want = np.packbits(2 * ones > len(words) - 2, bitorder="little").view(np.int64)[0]
    assert simhash.simhashes(3)(pa.array(["a b", text, None])).to_pylist()[1] == want


def test_importance_of_a_long_text(long_text):
    ratios = np.random.default_rng(1).normal(size=1 << importance_sampling.BUCKET_BITS)
    data = np.frombuffer(long_text.encode(), np.uint8)
    buckets, _ = importance_sampling._ngrams(data, np.array([0, len(data)]), 0)
    parts = [importance_sampling._ngrams(d, o, new)[0] for _, _, d, o, new in byte_text.text_parts(pa.array([long_text]), 1)]
    assert len(parts) > 5 and np.array_equal(np.sort(np.concatenate(parts)), np.sort(buckets))
    assert np.isclose(ratios[np.concatenate(parts)].sum(), ratios[buckets].sum())


def test_long_texts_need_little_memory(long_text):
    column = pa.array([long_text])
    for job in (simhash.simhashes(3), multiset_hash.fingerprints,
                lambda c: sum(len(importance_sampling._ngrams(d, o, n)[0]) for _, _, d, o, n in byte_text.text_parts(c, 1))):
        assert _peak(lambda: job(column)) < 250e6  # whatever the length


def test_fingerprints_of_long_texts_add_up(long_text):
    lines = [long_text[:3_000_000], long_text[3_000_000:3_000_100], "", long_text[4_000_000:7_000_000]]
    whole = multiset_hash.fingerprints(pa.array(["\n".join(lines), "\n".join(lines[::-1])]))
    apart = multiset_hash.fingerprints(pa.array(lines))
    for both, own in zip(whole, apart):
        assert np.array_equal(both[0], both[1]) and np.array_equal(both[0], own.sum(axis=0, dtype=np.uint32))
