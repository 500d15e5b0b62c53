import random

import pytest
from pyspark.sql import functions as F

from blockwise.llm import jaccard_join
from blockwise.llm.jaccard_join import similar_documents


def made_up_texts():
    """Made-up texts: groups of near copies with more and more changed words, short texts, a shared passage."""
    draw = random.Random(7)
    word = lambda: f"w{draw.randrange(5000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "a b c", "a b  c", "a b c d", "a b c d e", "\u00a0 x\u3000y z w"]
    for size in (5, 6, 7, 8, 9, 12, 15, 20, 30, 60, 150, 400):
        base = [word() for _ in range(size)]
        for changes in range(9):
            copy = list(base)
            for _ in range(changes * size // 100 + changes % 3):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - changes % 4]))
        texts.append(" ".join(passage + base))
    chain = [word() for _ in range(200)]
    for i in range(15):  # neighbours are similar, the ends are not
        chain[i * 12 : i * 12 + 3] = ["x", f"y{i}", "z"]
        texts.append(" ".join(chain))
    texts += [" ".join(["again"] * n) for n in (3, 4, 5, 500)]
    return texts


def brute_force(rows, percent=85):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    ids = {}
    for i, (key, _) in enumerate(rows):
        ids[find(i)] = min(ids.get(find(i), key), key)
    return sorted((key, len(sets[i]), ids[find(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("cell, few", [(4096, 1), (3, 4)])
def test_equals_brute_force_also_with_crowded_keys_and_many_neighbourhoods(spark, monkeypatch, cell, few):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    monkeypatch.setattr(jaccard_join, "FEW", few)
    rows = [(1000 - i, text) for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set", F.lit("clash"))
    found = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert found == brute_force(rows)
    assert 20 < len({c for *_, c in found}) < len(rows) - 20


def test_real_documents_equal_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == brute_force(rows)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (3, "other words"), (4, None)]
    found = [tuple(r) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 3), (3, 1, 3), (3, 1, 3), (3, 1, 3), (4, 0, 4)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_texts_of_long_documents_are_compared_only_if_nearly_similar(spark):
    """Made-up words: long texts that share a passage, and a near copy whose sketch has more bits."""
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage, base = words(500), words(8100)
    texts = [" ".join(x) for x in (base, base + words(300), passage + words(9000), passage + words(9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "cast(text as binary) text", "0L version")
    own = jaccard_join.sets(docs, 4).selectExpr("set", "n", "sketch", "struct(id, version) first")
    name = {r["first"].id: r["set"] for r in own.collect()}
    stored = jaccard_join._texts(own.select("set"), docs, own, 4)
    pairs = spark.createDataFrame([(name[a], name[b]) for a in range(4) for b in range(a)], "a long, b long")
    assert [tuple(r) for r in jaccard_join._near(pairs, stored, 85).collect()] == [(name[1], name[0])]


def test_long_texts_that_share_a_key_give_no_pair_unless_nearly_similar(spark):
    """Made-up words: long texts without a common passage, and a near copy, all under one index key."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    base = words(8100)
    texts = [" ".join(x) for x in (base, base + words(300), words(8100), words(8200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "cast(text as binary) text", "0L version")
    own = jaccard_join.sets(docs, 4)
    name = {r.id: r.set for r in own.select("id", "set").collect()}
    entries = own.selectExpr("1L key", "set", "set root", "n", "sketch")
    assert [tuple(r) for r in jaccard_join._close(entries, 85, nearest=False).collect()] == [tuple(sorted((name[0], name[1])))]
