"""Compressed token shards: exact round trips. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sales_mart.llm.pair_grammar import Block, compress, read_token_ids, write_token_ids
from sales_mart.session import fresh_location

COLUMNS = "doc_id long, text string, start string, part int, n_tokens string"


@pytest.mark.parametrize("ids", [
    [], [7], [1] * 5000, [1, 2] * 3000, [*range(3000)], [0] * 17 + [5, 0] * 400,
    np.random.default_rng(1).integers(0, 6, 20_000), np.random.default_rng(2).zipf(1.5, 20_000) % 49_408])
def test_grammar_gives_the_ids_again(ids):
    ids = np.array(ids, np.uint32)
    block = Block.load(compress(ids).stored())
    assert (block.expand(block.symbols) == ids).all()
    rng = np.random.default_rng(0)
    for start, end in np.sort(rng.integers(0, len(ids) + 1, (50, 2)), axis=1).tolist():
        assert (block.read(start, end) == ids[start:end]).all()
    assert all(len(block.expand(np.array([block.first_rule + i], np.uint32))) == n for i, n in enumerate(block.sizes[:200]))


def test_repetition_becomes_short():
    block = compress(np.tile(np.arange(64, dtype=np.uint32), 1000))
    assert len(block.symbols) + 3 * len(block.left) < 64_000 / 20


@pytest.mark.parametrize("shard_ids", [50, 1 << 20])
def test_documents_come_back_in_order(spark, shard_ids):
    texts = [None, "", " ", "Hello, World!", "the cat " * 500, "naïve 語 <|endoftext|> \n\n x", "a\tb\r\nc"]
    rows = [(1000 - i, texts[i % 7] and texts[i % 7] + str(i % 3), None, 1, "x") for i in range(300)]
    rows += [(None, "no id", None, None, None)] * 2 + [(500, "same id", None, None, None)]
    path = fresh_location(spark, "token-test")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(spark.createDataFrame(rows, COLUMNS).repartition(6), path, vocabulary, shard_ids=shard_ids)
    found = read_token_ids(spark, path, with_ids=True).orderBy("start").collect()
    library = Tokenizer.from_file(vocabulary)
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    wanted = sorted((r[0] or 0, [*library.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows)
    assert sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == wanted
    start = 0
    for r in found:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(r["ids"]) // 4, zlib.crc32(r["ids"]))
        start += r["n_tokens"]


def test_no_documents(spark):
    path = fresh_location(spark, "token-test")
    write_token_ids(spark.createDataFrame([], COLUMNS), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_token_ids(spark, path).count() == 0
