"""Cached and matched encodings against the libraries that own the vocabulary files. The texts
are made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sales_mart.llm.piece_matching import PieceMatcher, encode_documents
from sales_mart.llm.word_tokenizer import WordTokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")

ODD = ["", " ", "a", "  two  spaces ", "line\r\nbreak\n\n", "tab\there\x0b\x1c\x85end", "日本語 漢字", "é ́x", "😀😀 ok",
       "<|endoftext|> in<|startoftext|>side", "it's WE'LL 1234", "x" * 3000, "▁ mark▁", "ababab aaa" * 40, "the\U0010ffff the\U0010fffe\U0010ffff"]


def _texts():
    chance = random.Random(5)
    return ODD + ["".join(chance.choice(" \nabcdehiorstn é€😀.,'01<|>") for _ in range(chance.randint(0, 80))) for _ in range(800)]


def _lists(ids, borders):
    return [ids[a:b].tolist() for a, b in zip(borders, borders[1:])]


def test_cached_words_equal_whole_texts():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole, cached = Tokenizer.from_file(path), WordTokenizer(path)
    texts = _texts()
    for _ in range(2):
        assert _lists(*cached.encode(texts)) == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert _lists(*cached.encode([None])) == [[]]


def test_matched_pieces_equal_the_library():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, matcher = SentencePieceProcessor(model_file=path), PieceMatcher(path)
    texts = _texts()
    ids = _lists(*matcher.encode(texts))
    assert ids == [library.encode(t) for t in texts]
    assert [matcher.decode(i) for i in ids] == [library.decode(i) for i in ids]


def test_documents_decode_to_their_text(spark):
    docs = spark.createDataFrame([(1, "some text\nhere "), (2, None), (3, ""), (3, "é▁"), (None, " x")], "doc_id long, text string")
    rows = encode_documents(docs, os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert [(r["doc_id"], r["restored"], len(r["ids"]) > 0) for r in rows] == [
        (1, True, True), (2, True, False), (3, True, False), (3, False, True), (None, True, True)]
