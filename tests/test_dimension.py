"""Dimension loads checked against a page-by-page replay written in plain Python."""

import datetime as dt

from blockwise.plans import jobs, runs
from blockwise.schemas import BEER_ATTRS, BEER_DIM, BEER_FEED
from tests.conftest import data_dir


def replay(dim_rows, feed_rows):
    """Merge pages one at a time in fetch order, as the staged daily job would."""
    dim = {r["id"]: dict(r) for r in dim_rows}
    pages = {}
    for r in feed_rows:
        pages.setdefault(r["fetched_at"], {}).setdefault(r["id"], []).append(r)
    for clock in sorted(pages):
        for i, rows in pages[clock].items():
            r = rows[0]
            if i in dim:
                dim[i].update({c: r[c] for c in ("name", "style", "brand")}, updated_at=clock)
            else:
                dim[i] = {"id": i, **{c: r[c] for c in BEER_ATTRS}, "created_at": clock, "updated_at": clock}
    return dim


def test_dimension_load_equals_page_replay(spark, tmp_path):
    # Dimension pages made up for the test.
    t = [dt.datetime(2024, 11, 1) + dt.timedelta(hours=h) for h in range(5)]
    old = dt.datetime(2024, 1, 1)
    a = lambda name, hop="H": ["u", "B", name, "S", hop, "M", "5%", "12°Blg"]
    dim = [(1, *a("one"), old, old), (2, *a("two"), old, old)]
    feed = [
        (1, *a("one-b", "X"), t[1]), (1, *a("one-c", "Y"), t[3]), (1, *a("one-c", "Y"), t[3]),
        (3, *a("three", "P"), t[0]), (3, *a("three-b", "Q"), t[2]),
        (4, *a(None, None), t[4]),
    ]
    spark.createDataFrame(dim, BEER_DIM).write.parquet(str(tmp_path / "beer_dim.parquet"))
    spark.createDataFrame(feed, BEER_FEED).write.parquet(str(tmp_path / "beer_feed.parquet"))
    got = {r.id: r.asDict() for r in jobs.dimension_load(spark, str(tmp_path)).collect()}
    cols = ["id", *BEER_ATTRS, "created_at", "updated_at"]
    want = replay([dict(zip(cols, r)) for r in dim], [dict(zip(["id", *BEER_ATTRS, "fetched_at"], r)) for r in feed])
    assert got == want


def test_latest_feed_and_merge_on_odd_rows(spark):
    d = data_dir("odd")
    feed = [r.asDict() for r in spark.read.parquet(f"{d}/beer_feed.parquet").collect()]
    latest = {r.id: r.asDict() for r in runs.beer_feed_latest(spark, d).collect()}
    by_id = {}
    for r in feed:
        by_id.setdefault(r["id"], []).append(r)
    assert set(latest) == set(by_id)
    for i, rows in by_id.items():
        top = max(r["fetched_at"] for r in rows)
        assert latest[i]["fetched_at"] == top and latest[i]["n_fetches"] == len(rows)
        candidates = [{c: r[c] for c in BEER_ATTRS} for r in rows if r["fetched_at"] == top]
        assert {c: latest[i][c] for c in BEER_ATTRS} in candidates
    merged = runs.merge_dimension(spark, d)
    dim_ids = {r.id for r in spark.read.parquet(f"{d}/beer_dim.parquet").select("id").collect()}
    assert merged.count() == len(dim_ids | set(by_id))


def test_pages_to_feed_then_merge(spark):
    from pyspark.sql import functions as F

    from blockwise.operators.dimension import pages_to_feed
    from blockwise.operators.merge import merge_dimension
    from blockwise.plans.runs import latest_feed

    # Pages of a random-record API, made up for the test.
    t1, t2 = dt.datetime(2024, 11, 1, 1), dt.datetime(2024, 11, 1, 2)
    rec = lambda i, name: (
        f'{{"id": {i}, "uid": "u{i}", "brand": "B", "name": "{name}", "style": "S", "hop": null, '
        f'"malts": "M", "alcohol": "5%", "blg": "12°Blg", "extra": 1}}'
    )
    pages = spark.createDataFrame(
        [(200, t1, f"[{rec(1, 'a')}, {rec(2, 'b')}]"), (200, t2, f"[{rec(1, 'c')}]"), (500, t2, "busy"),
         (200, t2, '[{"uid": "no id"}]'), (200, t2, "[1,")],
        "status int, fetched_at timestamp, body string",
    )
    feed = pages_to_feed(pages)
    got = sorted((r.id, r.name, r.hop, r.fetched_at) for r in feed.collect())
    assert got == [(1, "a", None, t1), (1, "c", None, t2), (2, "b", None, t1)]
    now = dt.datetime(2025, 2, 1)
    empty = spark.createDataFrame([], "id long, " + ", ".join(f"{c} string" for c in BEER_ATTRS) + ", created_at timestamp, updated_at timestamp")
    dim = {r.id: r for r in merge_dimension(empty, latest_feed(feed), F.lit(now).cast("timestamp")).collect()}
    assert dim[1].name == "c" and dim[2].created_at == now
