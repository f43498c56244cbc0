"""Duplicate removal against brute-force versions. All texts are made up for the tests."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sales_mart.llm import simhash
from sales_mart.llm.chunk_dedup import remove_repeated_chunks
from sales_mart.llm.line_windows import remove_repeated_lines

SCHEMA = "doc_id long, text string, hash long, doc string, text_hash string"


def _docs(spark, rows):
    """Documents with extra columns named like those that the operators use inside."""
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def _words(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghiklmnoprstu") for _ in range(chance.randint(1, 9))) for _ in range(n))


def test_close_pairs_are_all_found():
    chance = np.random.default_rng(3)
    base = chance.integers(0, 1 << 63, 30, np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (300, 5), np.uint64)
    prints = np.concatenate([base[i % 30:i % 30 + 1] ^ np.bitwise_xor.reduce(flips[i, :i % 6]) for i in range(300)])
    for radius in (1, 3, 4):
        i, j = simhash.close_pairs(prints, np.full(300, 300), radius)
        want = {(a, b) for a in range(300) for b in range(a + 1, 300) if (int(prints[a]) ^ int(prints[b])).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist())) == want


def _fingerprint(text):
    words = (text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rows = [(i, _words(i % 9, 150) + (f" end {i}" if i % 2 else "")) for i in range(40)]
    rows += [(50, None), (51, ""), (52, " \n"), (7, rows[7][1]), (None, rows[3][1]), (53, "two words"), (54, "é")]
    prints = [_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(len(rows)):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group)), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(_docs(spark, rows)).collect()), key=str) == want
    kept = simhash.keep_one_per_group(_docs(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == _docs(spark, rows).columns
    assert simhash.near_duplicates(_docs(spark, rows).limit(0)).collect() == []


def _without_windows(rows):
    seen, out = {}, []
    for doc, text in rows:
        lines = (text or "").split("\n")
        filled, gone = [i for i, line in enumerate(lines) if line.strip(" ")], set()
        for k in range(len(filled) - 2):
            key, place = tuple(lines[i].strip(" ") for i in filled[k:k + 3]), (doc, k)
            if seen.setdefault(key, place) != place:
                gone |= set(range(filled[k], filled[k + 2] + 1))
        out.append((doc, text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return out


def test_repeated_lines_equal_brute_force(spark):
    chance = random.Random(2)
    rows = [(i, "\n".join(chance.choice(["a", "b", " c ", "", "d"]) for _ in range(chance.randint(0, 14)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "x\ny\nz\nx\ny\nz\nx\ny\nz")]
    got = remove_repeated_lines(_docs(spark, rows + [rows[0]]))
    assert got.columns == [*_docs(spark, rows).columns, "lines_removed"]
    found = sorted(((r["doc_id"], r["text"], r["lines_removed"]) for r in got.collect()), key=str)
    want = _without_windows(rows)
    assert found == sorted(want + [want[0]], key=str)


def test_passages_of_51_words_are_all_found(spark):
    rows = []
    for i in range(3000):
        passage = _words(5 * i, 51)
        rows += [(2 * i + k, f"{_words(5 * i + 1 + k, 20)} {passage} {_words(5 * i + 3 + k, 20)}") for k in range(2)]
    removed = {r["doc_id"]: r["words_removed"] for r in remove_repeated_chunks(_docs(spark, rows)).collect()}
    assert [i for i, n in removed.items() if (n >= 22) != (i % 2 == 1)] == []


def test_shared_passages_are_cut_and_others_stay(spark):
    passage = _words(99, 60)
    rows = [(i, f"{_words(i, 40 + i)} {passage} {_words(100 + i, 30)}") for i in range(30)]
    clean = [(100 + i, _words(200 + i, 80) + "\nReleased under a licence.") for i in range(20)] + [(130, None), (131, ""), (132, "a " * 500)]
    got = {r["doc_id"]: r for r in remove_repeated_chunks(_docs(spark, rows + clean + [rows[5]])).collect()}
    assert got[0]["text"] == rows[0][1]
    shared = passage.split()
    for i, text in rows[1:]:
        left = got[i]["text"]
        assert " ".join(shared[20:40]) not in left and got[i]["words_removed"] >= 22
        assert left.startswith(_words(i, 40 + i)[:100]) and left.endswith(_words(100 + i, 30)[-80:])
    for i, text in clean:
        assert (got[i]["text"], got[i]["words_removed"]) == (text, 0)


def test_texts_under_one_id_count_as_documents_of_their_own(spark):
    """Of those with the smallest id (null comes first), the smallest text hash keeps the passage."""
    rows = []
    for k, ids in enumerate([(5, 5, 5, 7), (None, None, 3, 3), (9, 8, 8, 9), (None, 4), (6, 2), (1, 1)]):
        passage = _words(1000 + k, 60)
        rows += [(k, i, f"{_words(10 * k + n, 30)} {passage} {_words(500 + 10 * k + n, 30)}") for n, i in enumerate(ids)]
    docs = spark.createDataFrame([r for r in rows for _ in range(2)], "family int, doc_id long, text string")
    found = remove_repeated_chunks(docs.withColumn("text_hash", F.xxhash64("text"))).collect()
    for k in range(6):
        family = [r for r in found if r["family"] == k]
        first = min((r["doc_id"] is not None, r["doc_id"] or 0, r["text_hash"]) for r in family)
        for r in family:
            is_first = (r["doc_id"] is not None, r["doc_id"] or 0, r["text_hash"]) == first
            assert (r["words_removed"] == 0) == is_first and (is_first or r["words_removed"] >= 22)


def _shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in found if f.getName().endswith(".data")}


def test_chunks_are_shuffled_in_small_rows(spark):
    docs = _docs(spark, [(i, _words(i, 300)) for i in range(3000)]).repartition(4).localCheckpoint()
    before = _shuffle_files(spark)
    remove_repeated_chunks(docs).write.format("noop").mode("overwrite").save()
    written = sum(size for name, size in _shuffle_files(spark).items() if name not in before)
    assert 0 < written < 2.2 * docs.agg(F.sum(F.length("text"))).first()[0]


def test_a_passage_in_every_document_is_split_over_tasks(spark):
    """With low limits, adaptive execution must split the hot key of each join."""
    shared = "\n".join(_words(i, 40) for i in (1, 2, 3))
    docs = _docs(spark, [(i, f"{shared}\n{_words(10 + i, 5)}") for i in range(4000)]).repartition(8)
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        for remove in (remove_repeated_lines, remove_repeated_chunks):
            result = remove(docs)
            left = result.where("length(text) < 200").count()
            plan = result.where("length(text) < 200")
            plan.collect()
            assert left == 3999 and "skew=true" in plan._jdf.queryExecution().executedPlan().toString(), remove
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
