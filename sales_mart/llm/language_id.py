"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language gets a zstandard
raw-content dictionary of sample text; a document's blocks are compressed with every dictionary
and the language with the smallest total wins. Case is ignored, so that capitals match too. A
narrow win is marked as rejected.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK_BYTES = 2048  # short blocks, so that text matches the dictionary and not itself


def learn_dictionaries(training: DataFrame, dictionary_bytes: int = 30_000, most_texts: int = 128) -> dict[str, bytes]:
    """Sample text of each ``lang`` in ``training``.

    A language's sample has at most ``most_texts`` different texts, chosen by a hash of the text,
    and ``dictionary_bytes`` bytes. A long text gives excerpts from its beginning, middle and end,
    so that no single one fills the sample: together a sixteenth in characters, which is at most a
    quarter in bytes.
    """
    size = dictionary_bytes // 16
    part, length = size // 3, F.length("text")
    excerpts = [F.substring(F.col("text"), start, F.lit(part)) for start in (F.lit(1), F.floor((length - part) / 2).cast("int") + 1, length - part + 1)]
    shown = F.when(length <= size, F.col("text")).otherwise(F.concat_ws("\n", *excerpts))
    known = (training.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
             .select("lang", shown.alias("text"))
             .withColumn("pick", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("pick")
    picks = (known.select("lang", "pick").distinct()
             .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most_texts).drop("nth"))
    rows = (known.join(F.broadcast(picks), ["lang", "pick"]).dropDuplicates(["lang", "pick"])
            .orderBy("lang", "pick").collect())
    samples: dict[str, bytes] = {}
    for row in rows:
        samples[row["lang"]] = (samples.get(row["lang"], b"") + row["text"].lower().encode() + b"\n")[:dictionary_bytes]
    return {lang: sample for lang, sample in samples.items() if len(sample) >= 8}


def _classify(dictionaries: dict[str, bytes], level: int):
    packed: list = []

    def classify(texts: pa.Array) -> pa.Array:
        """The best language and by how much smaller its total is than the next one's."""
        if not packed:
            for lang, sample in sorted(dictionaries.items()):
                known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=level)
                packed.append((lang, zstandard.ZstdCompressor(dict_data=known, write_content_size=False)))
        langs, margins = [], []
        for text in texts:
            raw = (text.as_py() or "").lower().encode()
            blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in packed)
            langs.append(sizes[0][1])
            margins.append(1 - sizes[0][0] / max(1, sizes[1][0]) if len(sizes) > 1 else 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(margins, pa.float64())], ["lang", "margin"])

    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01, level: int = 6) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` (0 to 1) is the share by which the best language's size undercuts the next one's;
    below ``least_margin`` the row is ``rejected``: its best guess stands, but mixed or garbled
    text may hide behind it. Texts that are null or hold no letter are ``und`` with score 0, as
    is every text if no dictionary was learned. Ties go to the first language by name.
    """
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not dictionaries:
        has_letters = F.lit(False)
    best = F.arrow_udf(_classify(dictionaries, level), "lang string, margin double")("text") if dictionaries else \
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("margin"))
    judged = docs.select("doc_id", has_letters.alias("lettered"), best.alias("best"))
    score = F.when(F.col("lettered"), F.greatest("best.margin", F.lit(0.0))).otherwise(F.lit(0.0))
    return judged.select("doc_id", F.when(F.col("lettered"), F.col("best.lang")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
                         score.alias("score"), (score < least_margin).alias("rejected"))
