"""Corpus jobs over the tables ``documents``, ``labels``, ``conversations`` and ``embeddings`` of a folder.

Each is a function of (spark, folder) that applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.llm import (
    centroid_clusters, chat_repair, chunk_dedup, decision_rules, importance_sampling, language_id, line_windows,
    multiset_hash, packing, pair_grammar, piece_matching, simhash, source_divergence,
)
from sales_mart.llm.workers import share_package
from sales_mart.session import fresh_location


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it."""
    return importance_sampling.resample(read(spark, folder, "documents"), read(spark, folder, "labels"))[0]


def repeated_chunks_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return chunk_dedup.remove_repeated_chunks(read(spark, folder, "documents")).select("doc_id", "text", "words_removed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later occurrences of three-line passages."""
    return line_windows.remove_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 4,096 tokens."""
    return packing.pack(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return decision_rules.judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))[0].select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the text."""
    return piece_matching.encode_documents(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. A quarter of the ids is held out from learning, so that the
    accuracy can be measured on them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and of the next document."""
    return multiset_hash.compare_with_edits(read(spark, folder, "documents"))


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation's turns, repaired and rendered."""
    return chat_repair.repair_chats(read(spark, folder, "conversations"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to new compressed shards and read them back: where each
    document begins, how many ids it has and their checksum."""
    path = fresh_location(spark, "token-ids")
    pair_grammar.write_token_ids(read(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"))
    return pair_grammar.read_token_ids(spark, path)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the words of each language's sources differ, and which words set a source apart."""
    return source_divergence.audit_sources(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and distance to its centroid."""
    return centroid_clusters.cluster_vectors(read(spark, folder, "embeddings"))
