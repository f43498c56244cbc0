"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns the documents
that the next one works on; the last returns the packed pieces. ``run`` writes every stage as
Parquet under the shared checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.llm import chunk_dedup, importance_sampling, line_windows, packing, simhash
from sales_mart.llm.queries import read, vocabulary
from sales_mart.llm.workers import share_package
from sales_mart.session import fresh_location


def _with_text_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    share_package(spark)
    return importance_sampling.keep_sampled(docs, read(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove later occurrences of three-line passages."""
    return _with_text_length(line_windows.remove_repeated_lines(docs), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    share_package(spark)
    return simhash.keep_one_per_group(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    share_package(spark)
    return _with_text_length(chunk_dedup.remove_repeated_chunks(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    share_package(spark)
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = read(spark, folder, "documents")
    root = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
