"""Repeated passages against a scan of every byte string of the match length."""

import random
from collections import Counter

import pytest

from blockwise.llm import suffix_dedup


def plain(rows, length):
    """Per row: kept bytes and number of removed runs."""
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(x[i : i + length] for x in texts for i in range(len(x) - length + 1))
    out = []
    for (d, _), x in zip(rows, texts, strict=True):
        gone = bytearray(len(x) + 1)
        for i in range(len(x) - length + 1):
            if times[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(x)))
        out.append((d, len(x), sum(gone), runs, bytes(b for b, g in zip(x, gone, strict=False) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, length, lead, crowded", [(1, 40, 12, 1000), (3, 40, 12, 3), (4, 30, 30, 0)])
def test_equals_scan_of_every_string(spark, monkeypatch, batches, length, lead, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(7)
    make = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [make(n) for n in (25, 39, 45, 70, 300)]
    rows = [(0, None), (1, ""), (2, "x" * 35), (3, "ab" * 90), (4, make(500)), (5, shared[4]), (5, shared[4]), (None, shared[3] + make(9))]
    for i in range(60):
        parts = [make(rng.randrange(1, 120))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            a = rng.randrange(len(passage) // 2)
            parts += [passage[a : a + rng.randrange(10, 300)], make(rng.randrange(0, 60))]
        rows.append((10 + i, "".join(parts)))
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, repeats int")
    got = suffix_dedup.remove_repeats(df, length=length, lead=lead, batches=batches).select("doc_id", "text", "repeats.*").collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == plain(rows, length)
    assert any(r.n_removed for r in got)


def test_samples_cover_every_passage_alike():
    data = bytes(random.Random(1).choices(b"abc", k=900)) + b"z" * 90
    for scan in (50, 64, 1 << 19):
        lead_of = {}
        for first, n, key, _ in suffix_dedup.sample(data * 2, 40, 12, scan):
            for p in range(first, first + n):
                lead_of.setdefault((data * 2)[p : p + 40], set()).add(key)
        assert lead_of.keys() == {(data * 2)[p : p + 40] for p in range(2 * len(data) - 39)}
        assert all(len(keys) == 1 for keys in lead_of.values())


def test_levels_merge_geometrically(spark, tmp_path):
    index = suffix_dedup.SuffixIndex(spark, str(tmp_path))
    for i in range(5):
        index.add(spark.createDataFrame([(i, 0, 0, 5, 7, i % 2)], "id long, version int, start long, n long, key long, body long"))
    assert sorted(index.levels) == [0, 2]
    assert sorted(r.copies for r in index.levels[2].collect()) == [2, 2]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_characters_that_lose_bytes_go_whole(spark):
    """A repeated run of bytes ends inside a character: its first byte is shared, its last is not."""
    texts = ["0123456789é-", "abc 0123456789è+"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = suffix_dedup.remove_repeats(df, length=8, lead=3, as_text=True).orderBy("doc_id").select("repeats.*").collect()
    assert [(r.n_removed, r.n_spans, r.kept) for r in got] == [(11, 1, "-"), (11, 1, "abc +")]


def test_places_of_common_suffixes_keep_their_counts(spark):
    sampled = spark.createDataFrame([(i, 0, i, 1, i % 3, 0) for i in range(30)], "id long, version int, start long, n long, key long, body long")
    shared = spark.createDataFrame([(0, 0, 4, 1), (0, 0, 10, 2), (1, 0, 2, 1)], "key long, body long, copies long, bodies long")
    found = suffix_dedup._with_counts(sampled, shared, cell=3).select("id", "copies", "bodies").collect()
    assert sorted(map(tuple, found)) == [(i, *((10, 2) if i % 3 == 0 else (2, 1))) for i in range(30) if i % 3 < 2]


def test_a_filter_on_the_result_does_not_cut_again(spark, capsys):
    docs = spark.createDataFrame([(1, "some words"), (2, "some words")], "doc_id long, text string")
    kept = suffix_dedup.remove_repeats(docs, length=6, lead=3).filter("repeats.n_removed < repeats.n_bytes")
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def plain_words(texts, count):
    """The words of each text that no repeated run of ``count`` words covers."""
    split = [t.split() for t in texts]
    times = Counter(tuple(w[i : i + count]) for w in split for i in range(len(w) - count + 1))
    gone = [{j for i in range(len(w) - count + 1) if times[tuple(w[i : i + count])] > 1 for j in range(i, i + count)} for w in split]
    return [[x for j, x in enumerate(w) if j not in g] for w, g in zip(split, gone, strict=True)]


@pytest.mark.parametrize("crowded", [1000, 0])
def test_passages_of_many_short_words(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(5)
    make = lambda n: rng.choices(["a", "be", "sea", "é", "tree"], k=n)
    shared = [make(n) for n in (9, 14, 60)]
    texts = ["", "  ", "\n " + " ".join(shared[2])]
    for _ in range(60):
        words = [w for _ in range(3) for w in make(rng.randrange(30)) + rng.choice(shared)[rng.randrange(9) :]]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = suffix_dedup.remove_repeats(df, as_text=True, words=12).orderBy("doc_id").select("repeats.*").collect()
    assert [r.kept.split() for r in got] == plain_words(texts, 12)
    assert got[1].kept == "  " and got[2].kept == "" and {r.n_removed for r in got if r.n_spans == 0} == {0}


def test_passages_of_common_beginnings_are_dealt_out_in_groups(spark, monkeypatch):
    """Made-up texts with one beginning: their single passages are compared only where a shared stretch ends."""
    monkeypatch.setattr(suffix_dedup, "CROWDED", 10)
    made = []
    map_batches = suffix_dedup.map_batches
    monkeypatch.setattr(suffix_dedup, "map_batches", lambda *a: made.append(map_batches(*a)) or made[-1])
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    start, shared = make(150), make(60)
    rows = [(i, make(200) + start + (shared if i % 3 == 0 else "") + make(200)) for i in range(60)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=200, lead=50).select("doc_id", "text", "repeats.*").collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == plain(rows, 200)
    dealt = [df for df in made if df.columns[-1] in ("print", "whole")]
    assert dealt and 0 < sum(df.count() for df in dealt) < 60 * 151 / 3
