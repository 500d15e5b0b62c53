"""Benchmark hits against a comparison of every document window with every item window."""

import random
import re

from blockwise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    out = []
    for d, text in docs:
        words, hit, ids = plain_words(text), set(), set()
        for i, item in items:
            item = plain_words(item)
            n = min(window, len(item))
            sought = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in sought:
                    hit |= set(range(a, a + n))
                    ids.add(str(i))
        out.append((d, len(words), len(hit), sorted(ids)))
    return sorted(out, key=str)


def test_equals_comparison_of_all_windows(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "É", "é", "x1", "漢字", "And", "and", *(f"w{i}" for i in range(60))]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "--"]) for _ in range(n))
    items = [(i, make(rng.choice([3, 4, 9, 25]))) for i in range(30)]
    items += [(30, None), (31, "?!"), (32, "the the the the the"), (9, items[8][1]), (9, items[8][1])]
    docs = [(0, None), (1, ""), (2, " ,"), (3, items[5][1]), (3, items[5][1]), (None, items[6][1].upper()), (4, "x the " * 9 + "the " * 9)]
    for i in range(80):
        item = items[rng.randrange(30)][1].split(" ")
        a = rng.randrange(len(item))
        docs.append((10 + i, f"{make(rng.randrange(30))} {' '.join(item[a : a + rng.randrange(1, 30)])} {make(rng.randrange(9))}"))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, item int")
    got = decontamination.contamination(df, bench, window=4).select("doc_id", "leaks.*").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == plain(docs, items, 4)
    assert sum(r.n_hit > 0 for r in got) > 20


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "a rare big bird"), (2, "rare very big bird"), (3, "bird one two three four rare")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "rare bird")], "item_id long, text string")
    found = lambda slack: sorted(r.id for r in decontamination.proximity_matches(docs, items, slack=slack).select("id").distinct().collect())
    assert found(0) == []
    assert found(1) == [1]
    assert found(2) == [1, 2]


def test_proximity_needs_all_words_in_order(spark):
    texts = ["one rare two big bird sings", "rare bird sings", "rare big sings bird", "rare x big x bird x sings", "x Rare, big bird x x sings"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, "rare big bird sings")], "item_id long, text string")
    found = decontamination.proximity_matches(docs, items, slack=2).select("id", "base").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (4, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, items).first()["leaks"].n_hit == 0
    assert decontamination.contamination(docs.limit(0), items).collect() == []
