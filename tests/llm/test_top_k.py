"""Nearest vectors against scores of all pairs in Python integers."""

import math
import random

from blockwise.llm import top_k


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_PER_PASS", 7)
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(9)]) for i in range(150)]
    rows += [(150 + i, rows[3][1]) for i in range(60)] + [(3, rows[3][1]), (300, None), (301, [None] * 9), (302, [math.nan] * 9), (303, [math.inf] * 9), (304, []), (None, rows[0][1]), (310, [0.5]), (320, [0.25])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    got = sorted(tuple(r) for r in top_k.nearest(df, df.filter("vec_id % 10 = 0")).collect())
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, v in usable:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in usable if i != q and len(w) == len(v))
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.nearest(empty, empty).collect() == []
