"""Quality filter by importance resampling.

Two generative models give each text a log-likelihood: one of the texts judged good, one of the
whole corpus. Both are unigram-and-bigram models over hashed n-grams, so their size is fixed.
The difference of the two is a document's log importance weight. Adding Gumbel noise and taking
the k largest sums samples k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import lower_ascii, mix, row_of, span_hashes, text_parts, token_spans
from sales_mart.session import checkpointed

BUCKET_BITS = 20  # so that most rare words have a bucket of their own in a corpus of any size
_EXACT_AT = 10_000  # the k-th key is picked among at most so many on the driver


def _ngrams(data: np.ndarray, offsets: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every token and every pair of neighbouring tokens that end past ``new``."""
    data = lower_ascii(data)
    starts, ends = token_spans(data, offsets)
    one, row = span_hashes(data, starts, ends), row_of(starts, offsets)
    head = int(np.searchsorted(starts, new))  # the tokens before are those that the part repeats
    paired = row[1:] == row[:-1]
    paired[:max(head - 1, 0)] = False
    two = mix(one[:-1] * np.uint64(3) + one[1:])[paired]
    buckets = (np.concatenate([one[head:], two]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.concatenate([row[head:], row[1:][paired]])


def _count_ngrams(batches):
    """One row per bucket and task: how often the bucket occurs in all texts, and in wanted ones
    times their weight."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size), np.int64)
    for batch in batches:
        weight = batch.column("weight").to_numpy(zero_copy_only=False)
        for first, end, data, offsets, new in text_parts(batch.column("text"), 1):
            buckets, row = _ngrams(data, offsets, new)
            counts[0] += np.bincount(buckets, minlength=size)
            own = weight[first:end]
            if own.any():
                wanted = own[row] > 0
                counts[1] += np.bincount(buckets[wanted], own[row[wanted]], size).astype(np.int64)
    seen = np.flatnonzero(counts[0])
    if len(seen):
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         names=["bucket", "n_all", "n_wanted"])


def _some_of(labels: DataFrame, most: int) -> DataFrame:
    """At most so many rows, chosen by a hash of their id, so that the list can be broadcast."""
    return labels.distinct().orderBy(F.xxhash64("doc_id"), *labels.columns).limit(most)


def _weighted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text`` and ``weight`` of every document: thousandths for a wanted one, 0 for the rest.

    Labelled texts may have another mix of languages than the corpus, which would decide on every
    long text. So each wanted text weighs as much as makes its language as frequent among them as in
    the corpus, by length. Whole numbers keep the sums the same in whatever order they are added."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    flagged = docs.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(wanted), "doc_id", "left").drop("doc_id")
    size = F.length("text").cast("double")
    sizes = flagged.groupBy("lang").agg(F.sum(size).alias("own"), F.sum(F.when(F.col("wanted"), size)).alias("own_wanted"))
    total = sizes.agg(F.sum("own").alias("all"), F.sum("own_wanted").alias("all_wanted")).first()
    share = F.try_divide(F.col("own") * F.lit(total["all_wanted"]), F.col("own_wanted") * F.lit(total["all"]))
    by_language = sizes.select("lang", F.greatest(F.round(1000 * share), F.lit(1)).cast("long").alias("weight"))  # a row per language
    return flagged.join(F.broadcast(by_language), "lang").select(
        "text", F.when(F.col("wanted"), F.coalesce("weight", F.lit(1000))).otherwise(0).cast("long").alias("weight"))


def fit_log_ratios(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                   prior: float = 20.0) -> np.ndarray:
    """Per n-gram bucket, the log ratio of its probability in wanted and in all texts.

    The corpus model counts every text of ``docs``. The wanted model counts the documents of at
    most ``max_labelled`` labels of quality 1, weighted so that each ``lang`` has its share of the
    corpus. Each bucket starts with ``prior`` n-grams in
    either model, so one with little evidence has a ratio near 0. Without any wanted text every
    ratio is 0.
    """
    good_ids = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id")
    wanted = _some_of(good_ids, max_labelled).withColumn("wanted", F.lit(True))
    counts = (_weighted(docs, wanted).mapInArrow(_count_ngrams, "bucket long, n_all long, n_wanted long")
              .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_wanted").alias("n_wanted"))).toArrow()
    size = 1 << BUCKET_BITS
    seen, good = np.zeros(size), np.zeros(size)
    buckets = counts["bucket"].to_numpy()
    seen[buckets], good[buckets] = counts["n_all"].to_numpy(), counts["n_wanted"].to_numpy() / 1000
    expected = seen / max(seen.sum(), 1) * good.sum()
    return np.log((good + prior) / (expected + prior)).astype(np.float32)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A text's log importance weight: the sum of its n-grams' log ratios (null or empty: 0)."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, end, data, offsets, new in text_parts(texts, 1):
            buckets, row = _ngrams(data, offsets, new)
            out[first:end] += np.bincount(row, ratios[buckets], end - first)
        return pa.array(out)

    return weigh(text)


def gumbel_noise(*of: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends only on the given values and the seed, so a task that
    runs again draws the same."""
    uniform = (F.pmod(F.xxhash64(*of, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value, found by counting in ever narrower ranges; only 4,096 counts or
    10,000 values at a time reach the driver. None if k is 0 or there are no rows."""
    x = F.col(column)
    low, high, n = values.agg(F.min(x), F.max(x), F.count(x)).first()
    k = min(k, n)
    if k <= 0:
        return None
    while low < high and n > _EXACT_AT:
        step = (high - low) / 4096
        if low + step == low:
            break
        bins = (values.where(x.between(low, high)).groupBy(F.floor((x - F.lit(low)) / F.lit(step)).alias("bin"))
                .agg(F.count(x), F.min(x), F.max(x)).orderBy(F.desc("bin")).collect())
        for _, n, low, high in bins:
            if k <= n:
                break
            k -= n
    if low == high:
        return low
    return values.where(x.between(low, high)).select(column).orderBy(x.desc()).limit(k).agg(F.min(x)).first()[0]


def sample_keys(docs: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """``docs`` with two more columns: ``log_weight`` and ``sample_key`` (weight plus noise)."""
    return (docs.withColumn("log_weight", log_weight(F.col("text"), ratios))
            .withColumn("sample_key", F.col("log_weight") + gumbel_noise(F.col("doc_id"), F.col("text"), seed=seed)))


def best_threshold(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from poor texts with the fewest on the wrong side.

    It lies in the middle between the two neighbouring weights. If dropping nothing is as good
    as any other choice, as without poor texts, it is minus infinity."""
    order = np.argsort(weights)
    weights, good = np.append(-np.inf, weights[order]), good[order]
    wrong = np.append(0, np.cumsum(np.where(good, 1, -1)))  # more than if nothing is dropped
    borders = np.flatnonzero(np.append(weights[1:] > weights[:-1], False))
    if not len(borders) or wrong[borders].min() >= 0:
        return -np.inf
    at = borders[np.argmin(wrong[borders])]
    return float(weights[at:at + 2].mean())


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, least_weight: float | None = None,
             seed: int = 0, max_labelled: int = 20_000) -> tuple[DataFrame, np.ndarray, float]:
    """Sample ``k`` documents by importance. Returns one row per document (``doc_id``,
    ``log_weight``, ``sample_key``, ``kept``), the log ratios and the smallest key kept.

    Without ``k``, as many are sampled as have a log weight of at least ``least_weight``. So ``k``
    follows the share of poor text, whatever the size of the corpus. Weights spread more widely
    the more often the corpus repeats its words, so by default the threshold is learned too: a
    quarter of the labels is kept from the model of good texts, and ``best_threshold`` parts
    them. Labels without a poor text drop nothing; give ``k`` with those.

    Null and empty texts have weight 0. Repeated rows draw the same noise, so they stay or go
    together, and rows that tie with the k-th key all stay. Tables without rows give none.
    """
    docs = docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])
    learn = k is None and least_weight is None
    apart = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(4)) == 0
    ratios = fit_log_ratios(docs, labels.where(~apart) if learn else labels, max_labelled)
    keys = checkpointed(sample_keys(docs, ratios, seed).drop("text", "lang"))
    if learn:
        judged = labels.where(apart & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
        weights = (keys.join(F.broadcast(_some_of(judged, max_labelled)), "doc_id")
                   .groupBy("doc_id", "quality").agg(F.min("log_weight").alias("log_weight"))).toArrow()
        least_weight = best_threshold(weights["log_weight"].to_numpy(), weights["quality"].to_numpy() == 1)
    if k is None:
        k = keys.where(F.col("log_weight") >= least_weight).count()
    cut = kth_largest(keys, "sample_key", k)
    cut = float("inf") if cut is None else cut
    return keys.withColumn("kept", F.col("sample_key") >= F.lit(cut)), ratios, cut


def keep_sampled(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with all their columns."""
    _, ratios, cut = resample(docs, labels, **options)
    key = log_weight(F.col("text"), ratios) + gumbel_noise(F.col("doc_id"), F.col("text"),
                                                          seed=options.get("seed", 0))
    return docs.where(key >= F.lit(cut))
