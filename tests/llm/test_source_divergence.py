"""Source comparison against a plain Python version. All texts are made up for the tests."""

import re
from collections import Counter

import pytest

from sales_mart.llm.byte_text import parts_at_spaces
from sales_mart.llm.source_divergence import audit_sources

COLUMNS = "doc_id long, text string, lang string, source string, value string, rank int"


def plainly(rows, least_docs, most_terms):
    rows = [(lang or "", source or "", text or "") for _, text, lang, source, *_ in rows]
    out = []
    for lang in {r[0] for r in rows}:
        own = [(source, re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
               for at, source, text in rows if at == lang]
        docs = Counter(term for _, terms in own for term in set(terms))
        kept = {t for t, n in docs.items() if n >= least_docs}
        sources = {s: Counter(t for at, terms in own for t in terms if at == s and t in kept) for s, _ in own}

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts.values()) + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, counts in sources.items():
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[t] and p[s][t] > q[t])[:most_terms]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -f, i + 1) for i, (f, item) in enumerate(found)]
    return sorted(out)


def some_rows():
    words = "the The cat sat on a Müller straße zebra_zebra naïve x1y2 ÀB 語 語語".split()
    rows = []
    for i in range(400):
        text = " ".join(words[(i * k + k * k) % len(words)] for k in range(i % 13)) + (" the" * (i % 4))
        rows.append((i, text, ("en", "de", None, "")[i % 7 % 4], f"s{i % 5}" if i % 11 else None, "odd", i))
    rows += [(1000 + i, "copied text of the copied kind", "en", f"s{i % 3}", None, None) for i in range(60)]
    rows += [(None, None, "en", "only empty", None, None), (1, "alone", "xx", "s1", None, None), (2, "", "xx", "s2", None, None)]
    rows += [(5, "long " * 300_000 + "the", "en", "s1", None, None)] * 2
    return rows


@pytest.mark.parametrize("least_docs, most_terms", [(30, 50), (3, 4), (10_000, 50)])
def test_equals_the_plain_version(spark, least_docs, most_terms):
    rows = some_rows()
    found = audit_sources(spark.createDataFrame(rows, COLUMNS), least_docs, most_terms)
    assert [f.dataType.simpleString() for f in found.schema] == ["string"] * 4 + ["bigint", "int"]
    assert sorted(map(tuple, found.collect())) == plainly(rows, least_docs, most_terms)


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_texts_are_cut_before_spaces():
    for text in ("", "a", "a b cc  ddd", "abcdefgh", " x", "abc " * 5):
        for limit in (1, 2, 3, 100):
            parts = list(parts_at_spaces(text, limit))
            assert "".join(parts) == text and all(p.startswith(" ") for p in parts[1:])
            assert list(parts_at_spaces(text.encode(), limit)) == [p.encode() for p in parts]
