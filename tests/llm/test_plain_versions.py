"""Chunk removal and language identification against plain Python versions. All texts are made up."""

import random
from itertools import groupby

import numpy as np
import zstandard

from sales_mart.llm import chunk_dedup, language_id
from sales_mart.llm.byte_text import mix

WHITE = b" \t\n\v\f\r"


def _chunks(text):
    """The chunks of a text with their number of words, found byte by byte."""
    data = text.encode()
    at = [i for i, c in enumerate(data) if i == 0 or 0xE3 <= c <= 0xED or (c not in WHITE and data[i - 1] in WHITE)]
    rank = []
    for i in at:
        h = 0
        for c in data[i - 16:i] if i >= 16 else b"":
            h = (2 * h + int(chunk_dedup._GEAR[c])) % 2**32
        rank.append(int(mix(np.array([h], np.uint64))[0]) if i >= 16 else 2**64 - 1)
    reach = chunk_dedup.REACH
    first = [k for k, r in enumerate(rank) if k == 0 or (r < 2**64 - 1 and all(
        r < other for other in rank[max(k - reach, 0):k] + rank[k + 1:k + 1 + reach]))]
    return [(data[at[k]:at[n] if n < len(at) else len(data)], n - k) for k, n in zip(first, [*first[1:], len(at)])]


def test_repeated_chunks_equal_a_plain_version(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeçé漢", k=rng.randint(1, 8))) for _ in range(400)]

    def passage(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "  "]) for _ in range(n))

    shared = [passage(rng.randint(5, 90)) for _ in range(12)]
    texts = ["".join(rng.choice([passage(rng.randint(0, 40)), rng.choice(shared)]) for _ in range(rng.randint(0, 7))) for _ in range(150)]
    chunks, owner = [_chunks(t) for t in texts], {}
    for doc, own in enumerate(chunks):
        for chunk, _ in own:
            owner.setdefault(chunk, doc)
    want = {None: (None, 0)}
    for doc, own in enumerate(chunks):
        kept, lost = b"", 0
        for repeated, run in groupby(own, lambda c: owner[c[0]] != doc):
            run = list(run)
            words = sum(n for _, n in run)
            if repeated and words >= 22:
                lost += words
            else:
                kept += b"".join(c for c, _ in run)
        want[doc] = (kept.decode(), lost)
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["words_removed"]) for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    assert got == want and sum(lost > 0 for _, lost in want.values()) > 40
    assert chunk_dedup.remove_repeated_chunks(docs.limit(0)).collect() == []


def test_languages_equal_a_plain_version(spark):
    rng = random.Random(12)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(200)] for lang, letters in (("aa", "abcdefg"), ("bb", "efghijk"), ("cc", "ijklmno"))}

    def text(lang, n):
        return " ".join(rng.choices(words[lang], k=n))

    samples = {lang: text(lang, 900).encode() for lang in words}
    texts = [text(rng.choice(list(words)), rng.randint(1, 900)).title() for _ in range(80)] + ["", None, "12 + 3", "É"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(docs, samples).collect()}
    for i, t in enumerate(texts):
        if not t or not any(c.isalpha() for c in t):
            assert got[i] == ("und", 0.0)
            continue
        raw, sizes = t.lower().encode(), []
        for lang, sample in samples.items():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_content_size=False)
            sizes.append((sum(len(packer.compress(raw[k:k + 2048])) for k in range(0, len(raw), 2048)), lang))
        best, second = sorted(sizes)[:2]
        assert got[i][0] == best[1] and abs(got[i][1] - (1 - best[0] / second[0])) < 0.02
    assert language_id.identify_languages(docs.limit(0), samples).collect() == []
