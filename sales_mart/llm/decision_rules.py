"""Quality rules learned as a decision list.

Each text gets a few counted features. From labelled documents, sequential covering learns an
ordered list of rules, each a short conjunction of thresholds that poor texts meet and good ones
don't. The result is one Spark expression that anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.session import checkpointed

WORD_BREAK = r"[\x20\x09-\x0D]+"
FEATURES = ("symbols_per_word", "duplicate_line_share", "repeated_word_share", "mean_word_chars",
            "capital_share", "words")
_BINS = 24


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        x = F.col(self.feature)
        return x >= F.lit(self.threshold) if self.at_least else x < F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def text_counts(docs: DataFrame, window: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and counts over its whole text (null: no words).

    ``n_words`` (runs of anything but white space), ``word_chars`` (code points in them),
    ``n_symbols`` (``# * $ % & | < >``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in windows of ``window`` words that occur more than once in
    the text), ``n_capitals`` (A to Z) and ``n_lines`` (lines with a word).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", F.filter(F.split(text, WORD_BREAK), lambda w: w != "").alias("words"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"), lines.alias("lines"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_capitals", "n_lines")
    hashed = split.select("doc_id", F.size("words").cast("long").alias("n_words"),
                          F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          "n_capitals", F.size("lines").cast("long").alias("n_lines"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - (window - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, window)]))
    windowed = hashed.select("doc_id", *counts, windows.alias("windows"))
    # Only texts that repeat a window are sorted. Equal windows are then neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.select("doc_id", *counts, F.when(repeats, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered"))
    twice = F.filter("ordered", lambda w, i: (w["hash"] == F.get("ordered", i - 1)["hash"])
                     | (w["hash"] == F.get("ordered", i + 1)["hash"]))
    placed = ordered.select("doc_id", *counts, F.array_sort(F.transform(twice, lambda w: w["at"])).alias("at"))
    # A window covers its words up to the next repeated window.
    covered = F.aggregate(F.transform("at", lambda a, i: F.least(F.lit(window), F.get("at", i + 1) - a)),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.select("doc_id", *counts, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def with_features(counts: DataFrame) -> DataFrame:
    """Add the ratios that the rules test; each is 0 where it has no denominator."""
    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    return counts.withColumns(dict(zip(FEATURES, (
        ratio("n_symbols", "n_words"), ratio("n_dup_lines", "n_lines"), ratio("n_repeat_words", "n_words"),
        ratio("word_chars", "n_words"), ratio("n_capitals", "word_chars"), F.col("n_words").cast("double")))))


def _meets(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much a condition adds to the certainty that what it covers is poor."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Add the condition with the largest gain until none helps or no good text is covered.
    One small table of counts per feature and range holds all that a step compares."""
    rule: Rule = ()
    while len(rule) < most:
        bins = F.array(*[F.struct(F.lit(f).alias("feature"), reduce(
            lambda a, b: a + b, [(F.col(f) >= F.lit(c)).cast("int") for c in cuts[f]]).alias("bin")) for f in cuts])
        counts: dict[str, list[list[int]]] = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
        for r in (rows.where(_meets(rule)).select("poor", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
                  .agg(F.count_if("poor").alias("bad"), F.count_if(~F.col("poor")).alias("good")).collect()):
            counts[r["feature"]][r["bin"]] = [r["bad"], r["good"]]
        total = [sum(c[i] for c in next(iter(counts.values()))) for i in (0, 1)]
        if not total[0] or not total[1]:
            break
        options = []
        for f, table in counts.items():
            below = [0, 0]
            for cut, (bad, good) in zip(cuts[f], table):
                below = [below[0] + bad, below[1] + good]
                options.append((_gain(*below, *total), f, False, cut))
                options.append((_gain(total[0] - below[0], total[1] - below[1], *total), f, True, cut))
        gain, feature, at_least, cut = max(options)
        if gain <= 1e-9:
            break
        rule += (Condition(feature, at_least, cut),)
    return rule


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.95,
                least_covered: int = 5) -> list[Rule]:
    """Learn rules for ``poor`` texts from rows with that boolean and the features.

    Two thirds of the rows, dealt by a hash of ``doc_id``, grow a rule; the rest prune it to the
    prefix with the best balance of poor and good. A rule is taken if at least
    ``least_precision`` of the texts it covers are poor, in either part, and it covers at least
    ``least_covered`` of them; then its texts leave and the next is learned. Too few rows give no
    rules.
    """
    rows = checkpointed(labelled.select("poor", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")))
    steps = [i / _BINS for i in range(1, _BINS)]
    found = rows.groupBy("poor").agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({x for r in found for x in r[f] or ()}) for f in FEATURES}
    cuts = {f: c for f, c in cuts.items() if c}
    rules: list[Rule] = []
    while cuts and len(rules) < most_rules:
        rule = _grow(rows.where("grows"), cuts, most_conditions)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        tests = [x for i, p in enumerate(prefixes) for x in (
            F.count_if(~F.col("grows") & _meets(p) & F.col("poor")).alias(f"bad{i}"),
            F.count_if(~F.col("grows") & _meets(p) & ~F.col("poor")).alias(f"good{i}"),
            F.count_if(_meets(p) & F.col("poor")).alias(f"all_bad{i}"), F.count_if(_meets(p)).alias(f"all{i}"))]
        seen = rows.agg(*tests).first()
        i = max(range(len(prefixes)), key=lambda i: ((seen[f"bad{i}"] - seen[f"good{i}"]) / max(1, seen[f"bad{i}"] + seen[f"good{i}"]), -i))
        held, all_ = seen[f"bad{i}"] + seen[f"good{i}"], seen[f"all{i}"]
        if all_ < least_covered or seen[f"all_bad{i}"] < least_precision * all_ or seen[f"bad{i}"] < least_precision * held:
            break
        rules.append(prefixes[i])
        rows = rows.where(~_meets(prefixes[i]))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a row meets, or null."""
    result = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        result = F.when(_meets(rule), F.lit(i)).otherwise(result)
    return result


def judge_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Counts, base checks and the learned verdict for each row of ``docs``; and the rules.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated windows.
    ``rule``: the first learned rule that the text meets. ``kept``: neither applies. Null and
    empty texts fail. Labels without a quality, a doc_id or a document are left out; repeated
    rows are judged alike.
    """
    counts = checkpointed(text_counts(docs))
    features = with_features(counts)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    rules = learn_rules(features.join(known, "doc_id").select("doc_id", "poor", *FEATURES))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = (features.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
              .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule"), rules
