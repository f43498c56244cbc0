"""Classifiers on labelled documents, fingerprints and packing plans."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sales_mart.llm import decision_rules, importance_sampling, language_id, multiset_hash, packing


def _tables(spark, folder):
    return (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


def test_importance_keeps_good_texts(spark, odd_dir):
    docs, labels = _tables(spark, odd_dir)
    kept, _, _ = importance_sampling.resample(docs, labels)
    rates = {r["quality"]: r["rate"] for r in kept.join(labels, "doc_id").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.3
    assert importance_sampling.keep_sampled(docs, labels).columns == docs.columns
    assert importance_sampling.resample(docs.limit(0), labels)[0].collect() == []


def test_importance_weights_equal_a_plain_version(spark):
    chance = random.Random(8)
    words = "red green blue! one-two Über 語 x1 the The".split()
    rows = [(i, " ".join(chance.choices(words, k=chance.randint(0, 9))) or None, chance.choice(["a", "b", None])) for i in range(80)]
    labels = [(i, int(i % 3 > 0)) for i in range(0, 80, 2)]
    grams, sizes, good_sizes = {}, Counter(), Counter()
    good = {i for i, quality in labels if quality}
    for i, text, lang in rows:
        tokens = re.findall(r"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower().decode("latin-1"))
        grams[i] = Counter(tokens) + Counter(zip(tokens, tokens[1:]))
        sizes[lang] += len(text or "")
        good_sizes[lang] += len(text or "") * (i in good)
    everything, wanted = sum(grams.values(), Counter()), Counter()
    for i, _, lang in rows:
        share = round(1000 * sizes[lang] / sizes.total() / good_sizes[lang] * good_sizes.total()) / 1000
        for gram, n in grams[i].items():
            wanted[gram] += n * share * (i in good)
    ratio = {g: np.log((wanted[g] + 20) / (n / everything.total() * wanted.total() + 20)) for g, n in everything.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ratios = importance_sampling.fit_log_ratios(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r["doc_id"]: r["log_weight"] for r in importance_sampling.sample_keys(docs, ratios).collect()}
    assert all(abs(found[i] - sum(n * ratio[g] for g, n in own.items())) < 1e-5 for i, own in grams.items())


def test_importance_drops_poor_texts_of_hidden_labels(spark, data_root):
    docs, labels = _tables(spark, f"{data_root}/sf0.1")
    hidden = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    kept, _, _ = importance_sampling.resample(docs, labels.where(~hidden))
    rates = {r["quality"]: r["rate"] for r in kept.join(labels.where(hidden), "doc_id").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.05, rates


def test_threshold_has_fewest_errors():
    best = importance_sampling.best_threshold
    assert best(np.array([3.0, -1.0, -5.0, 0.0]), np.array([True, True, False, True])) == -3
    assert best(np.array([1.0, 1.0, 1.0, 2.0]), np.array([False, True, False, True])) == 1.5
    assert best(np.array([1.0, 2.0]), np.array([True, True])) == best(np.zeros(0), np.zeros(0, bool)) == -np.inf


def test_kth_largest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "_EXACT_AT", 5)
    chance = random.Random(1)
    values = [chance.choice([chance.gauss(0, 1), 3.0, -1e6, 7.5]) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 17, 200, 400, 1000):
        assert importance_sampling.kth_largest(rows, "x", k) == sorted(values, reverse=True)[min(k, 400) - 1]
    assert importance_sampling.kth_largest(rows, "x", 0) is None


def test_rules_and_counts(spark, odd_dir):
    docs, labels = _tables(spark, odd_dir)
    judged, rules = decision_rules.judge_documents(docs, labels)
    good = judged.join(labels.where("quality = 1"), "doc_id").where("not base_failed")
    assert rules and good.where("not kept").count() <= 0.01 * good.count()
    counted = {tuple(r) for r in judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for doc, text in docs.select("doc_id", "text").collect():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)) in counted


def test_held_out_languages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    held_out = F.xxhash64("doc_id") % 3 == 0
    found = language_id.identify_languages(docs.where(held_out), language_id.learn_dictionaries(docs.where(~held_out)))
    known = found.join(docs.where("lang is not null").select("doc_id", "lang").distinct(), "doc_id").where("lang_pred <> 'und'")
    assert known.where("lang = lang_pred").count() > 0.95 * known.count()
    blank = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    for dictionaries in ({}, {"xx": b"some words"}):
        assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(blank, dictionaries).collect()} == {("und", 0.0)}


def test_dictionaries_of_long_and_copied_texts(spark):
    # Made-up texts: one language has a single long one, the other mostly copies.
    texts = [("xx", "zorba kelmi " * 2000)] + [("yy", "copied text " * 20)] * 2000 + [("yy", f"text number {i} " * 20) for i in range(20)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = language_id.learn_dictionaries(rows)
    assert b"zorba kelmi" in found["xx"] and len(found["xx"]) <= 7500
    ends = spark.createDataFrame([(1, "xx", "start " + "a " * 9000 + "middle" + " b" * 9000 + " end")], "doc_id long, lang string, text string")
    assert all(word in language_id.learn_dictionaries(ends)["xx"] for word in (b"start", b"middle", b"end"))
    assert all(f"text number {i} ".encode() in found["yy"] for i in range(20)) and found["yy"].count(b"copied text") == 20


def _print(text):
    return multiset_hash.to_text(*multiset_hash.fingerprints(pa.array([text])))[0]


def test_fingerprints_add_up():
    assert _print("one line\nanother\n") == _print("\nanother\none line") != _print("one line\nanother")
    grown = multiset_hash.combine(_print("one line\nanother"), _print("a third"))
    assert grown == _print("one line\na third\nanother")
    assert multiset_hash.combine(grown, _print("one line"), remove=True) == _print("another\na third")


def test_likeness_of_long_repetitive_texts():
    line = "the same line again\n"
    texts = pa.array([line * 40_000, line * 30_000 + "now something else\n" * 10_000])
    exact, like = multiset_hash.fingerprints(texts)
    assert multiset_hash.likeness(exact[:1], like[:1], exact[1:], like[1:])[0] > 0.7


def test_a_repeated_word_does_not_outweigh_the_rest():
    chance = random.Random(3)
    words = " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(400))
    exact, like = multiset_hash.fingerprints(pa.array([words, words[:2100] + " again" * 116]))
    assert multiset_hash.likeness(exact[:1], like[:1], exact[1:], like[1:])[0] > 0.6


def test_edits_use_the_next_document(spark):
    texts = {5: "abcdefghé", 9: None, 12: "xyz", None: "first of all", 7: "12345678" * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = sorted(texts, key=lambda i: (i is not None, i))
    got = {r["doc_id"]: r for r in multiset_hash.compare_with_edits(docs).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i]["fingerprint"] == _print(text) and got[i]["edited_fingerprint"] == _print(edited)
        assert got[i]["edited_sha256"] == multiset_hash.sha256(edited.encode()).hexdigest()
    assert multiset_hash.compare_with_edits(docs.limit(0)).collect() == []


def test_plans_place_everything_once():
    chance = random.Random(4)
    for capacity, n in ((64, 0), (64, 1), (64, 500), (512, 3000)):
        histogram = Counter(min(capacity, 1 + int(chance.expovariate(4 / capacity))) for _ in range(n))
        plan, sequences = packing.plan_sequences(dict(histogram), capacity, width=capacity // 64)
        fill = [[] for _ in range(sequences)]
        rows = [tuple(r) for r in plan.tolist()]
        for k, (length, first, sequence, offset) in enumerate(rows):
            last = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else histogram[length]
            for i in range(last - first):
                fill[sequence + i].append((offset, length))
        assert Counter(length for own in fill for _, length in own) == histogram
        for own in fill:
            own.sort()
            assert own[0][0] == 0 and all(a + b == c for (a, b), (c, _) in zip(own, own[1:])) and sum(own[-1]) <= capacity
        assert sequences <= -(-sum(k * v for k, v in histogram.items()) // capacity) * 1.02 + 1
