"""How much the sources of each language differ in their words.

Identical texts are collapsed first: each is split into words once, and its words count as often
as the text occurs in each source. Sources are then compared by smoothed word shares. Most
words are missing from most sources, and all that are missing have the same share there. So a pair
of sources needs only the words that either has, and those that both have are found by a join.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_mart.llm.byte_text import parts_at_spaces
from sales_mart.session import checkpointed

ONE = 1_000_000_000  # shares are whole numbers of billionths
SMOOTHING = 5
_TERM = re.compile(rb"[a-z\x80-\xff]+")  # in lower-cased UTF-8: letters of ASCII and all beyond it
_MOST_TERMS = 600_000  # of all sources together, held before they are passed on


def collapse_texts(docs: DataFrame) -> DataFrame:
    """One row per different text of a ``lang``: ``lang``, ``text`` and ``copies``, a list of
    (``source``, ``n``). Equal texts are found by digest, so that copies are counted before any
    text is shuffled and each text is shuffled once."""
    keyed = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _count_terms(batches):
    """Per source and term: in how many documents the term occurs, and how often."""
    found, held = defaultdict(lambda: (defaultdict(int), defaultdict(int))), 0

    def counted():
        for (lang, source), (docs, times) in found.items():
            yield pa.RecordBatch.from_arrays([
                *[pa.array(c, pa.string()) for c in ([lang] * len(docs), [source] * len(docs), [t.decode() for t in docs])],
                pa.array(docs.values(), pa.int64()), pa.array(times.values(), pa.int64())],
                names=["lang", "source", "term", "docs", "times"])
        found.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(i) for i in range(3))):
            lang, own = lang.as_py(), Counter()
            for part in parts_at_spaces(text.as_py().encode().lower()):  # lower() changes A to Z only in bytes
                own.update(_TERM.findall(part))
            for copy in copies.as_py():
                n, (docs, times) = copy["n"], found[lang, copy["source"]]
                held -= len(docs)
                for term, count in own.items():
                    docs[term] += n
                    times[term] += n * count
                held += len(docs)
            if held > _MOST_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def kept_terms(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """The terms in at least so many documents of their ``lang``: ``lang``, ``term`` and
    ``sources``, a list of (``source``, ``times``) for those that have the term."""
    counts = (collapse_texts(docs).mapInArrow(_count_terms, "lang string, source string, term string, docs long, times long")
              .repartition("lang", "term")  # serves both groupings; the tasks have added up their own counts
              .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times")))
    return (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("sources"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _share(times: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, rounded down and never 0. Decimal numbers keep it
    exact."""
    whole = F.call_function("div", F.lit(ONE).cast("decimal(10,0)") * (times + SMOOTHING).cast("decimal(20,0)"),
                            (total + terms * SMOOTHING).cast("decimal(20,0)"))
    return F.when(terms > 0, whole + 1).otherwise(F.lit(0))


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Per pair of sources of a ``lang`` the sum of |p - q| over all kept terms.

    ``absent`` is the share of a term that the source lacks. The sum starts with all terms absent
    from both. The terms of one source are added as if the other lacked them; there, only the
    number of terms with the same share matters. The terms that both have are put right last."""
    one, other = groups.alias("a"), groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    apart = F.abs(F.col("absent") - F.col("item_absent"))
    pairs = one.join(other, "lang").where(F.col("source") != F.col("item")).select("lang", "source", "item", (F.col("terms") * apart).alias("f"))
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("n"))
    single = (alike.join(other, "lang").where(F.col("source") != F.col("item"))
              .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (F.abs(F.col("p") - F.col("item_absent")) - apart)).alias("f")))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("p").alias("q"))
    both = (shares.join(theirs, ["lang", "term"]).where(F.col("source") < F.col("item"))  # each term has one row per source
            .groupBy("lang", "source", "item")
            .agg(F.sum(F.abs(F.col("p") - F.col("q")) - F.abs(F.col("p") - F.col("item_absent"))
                       - F.abs(F.col("q") - F.col("absent")) + apart).alias("f")))

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "f")

    parts = [pairs, single, turned(single), both, turned(both)]
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)
    return parts[0].groupBy("lang", "source", "item").agg(F.sum("f").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their words, and name the words that set each apart.

    Terms are runs of letters (any character beyond ASCII counts as one), with A to Z lower-cased.
    A language keeps those in at least ``least_docs`` of its documents. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, items are the other
    sources of the language and values the summed differences of all terms' shares, in
    billionths. In part ``term``, items are the ``most_terms`` terms that are more frequent in the
    source than in its language, by that difference.

    Null texts, languages and sources are empty ones. Repeated rows count as documents of their
    own. A source without terms is compared as well; without kept terms all values are 0. Ties
    are ranked by the item. No rows give none.
    """
    kept = checkpointed(kept_terms(docs, least_docs))
    in_source = kept.select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.source", "s.times")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = in_source.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    names = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = checkpointed(names.join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "total"])
                          .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))))
    shares = (in_source.join(groups, ["lang", "source"])
              .withColumn("p", _share(F.col("times"), F.col("total"), F.col("terms"))))
    pairs = _source_pairs(groups.drop("total"), shares.select("lang", "term", "source", "absent", "p"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    overall = (in_source.groupBy("lang", "term").agg(F.sum("times").alias("lang_times")).join(whole, "lang"))
    marked = (shares.join(overall, ["lang", "term"])
              .withColumn("value", F.col("p") - _share(F.col("lang_times"), F.col("lang_total"), F.col("terms")))
              .where(F.col("value") > 0).select("lang", "source", F.col("term").alias("item"), "value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit(part))
              for part, rows in (("pair", pairs), ("term", marked))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms)).select("lang", "source", "part", "item", "value", "rank")
