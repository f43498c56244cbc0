"""Packed sequences against the tokenizer's own ids, and the whole pipeline. All texts are made up
for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sales_mart.llm.packing import pack


def test_sequences_hold_every_token_once(spark):
    chance, path = random.Random(6), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(chance.choices(["red", "green", "Blue!", "über", "x12"], k=chance.choice([0, 3, 20, 90, 700]))) for _ in range(150)]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, None, 2), (3, texts[3], 1)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5), path, capacity=512, with_ids=True).collect()
    library = Tokenizer.from_file(path)
    want = sorted([*library.encode(text or "", add_special_tokens=False).ids, 1] for _, text, _ in rows)
    documents, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"] or -1, r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] and r["start"] == 512 * r["piece"]
        documents.setdefault((r["doc_id"], r["piece"]), []).append(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    whole = []
    for (doc, piece), copies in documents.items():
        if piece == 0:
            rest = [documents[key][0] for key in sorted(k for k in documents if k[0] == doc and k[1] > 0)] if doc is not None else []
            whole += [sum(rest, copy) for copy in copies]
    assert sorted(whole) == want
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 512
    assert len(sequences) <= -(-sum(map(len, want)) // 512) + 2


def test_every_stage_takes_tables_without_rows_and_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    _, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs.limit(0), odd_dir).count() == 0
