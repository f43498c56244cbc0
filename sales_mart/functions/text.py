"""Text helpers: city-name keys, blank detection and word splitting."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Separator of words: anything that is not a Unicode letter or digit.
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# A text that is empty or holds only Unicode white space.
BLANK_PATTERN = r"(?U)^\s*$"


def city_key_of(text: str | None) -> str | None:
    """Trim, collapse white space, lower-case and strip accents (NFD, combining marks dropped)."""
    if text is None:
        return None
    collapsed = " ".join(text.split()).lower()
    decomposed = unicodedata.normalize("NFD", collapsed)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    """Arrow-batched city key; Spark has no Unicode decomposition built in."""
    return cities.map(city_key_of, na_action="ignore")


def is_blank(c: Column) -> Column:
    """Non-NULL text that is empty or only white space."""
    return c.isNotNull() & c.rlike(BLANK_PATTERN)


def words(c: Column) -> Column:
    """Array of lower-case words: maximal runs of Unicode letters and digits."""
    return F.transform(F.filter(F.split(c, WORD_SEPARATOR), lambda w: F.length(w) > 0), lambda w: F.lower(w))
