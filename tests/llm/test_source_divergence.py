import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blockwise.llm import source_divergence
from blockwise.llm.source_divergence import divergence

# Made-up texts with words that few or many documents and sources share.
ROWS = [
    (i, " ".join(f"w{'abcdefghij'[(i * k) % 10]}{'xyz'[k % 3]}" for k in range(1, 3 + i % 17)) + [" Ünï-Code", " THE the", "", " 漢字 x1y"][i % 4], "en" if i % 5 else "de", f"s{i % 7}")
    for i in range(120)
]
ODD = [(200, None, "en", None), (201, "", None, "s1"), (202, "alone here", "fr", "s1"), (203, None, "fr", "s2"), (203, None, "fr", "s2"), (204, "the " * 50_000, "en", "s9")]


def brute_force(rows, least, top):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        langs[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(times, kept=kept):
            total = sum(times[t] for t in kept)
            return {t: 1 + 10**9 * (times[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = shares(own), shares(langs[lang])
        cost = lambda a, b: (a - b) ** 2 // (a + b)
        pairs = [(sum(cost(p[t], r[t]) for t in kept), s) for (other, s), times in counts.items() if other == lang and s != source for r in [shares(times)]]
        terms = [(cost(p[t], q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sources", [32, 3])
def test_equals_brute_force_also_when_sources_are_split(spark, monkeypatch, sources):
    monkeypatch.setattr(source_divergence, "SOURCES", sources)
    docs = spark.createDataFrame(ROWS + ODD, "doc_id long, text string, lang string, source string").withColumn("term", F.lit("clash"))
    found = [tuple(r) for r in divergence(docs, least_documents=5, top=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(ROWS + ODD, 5, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
