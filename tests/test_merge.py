"""Keyed upserts, latest-wins collapsing, first blocks and key checks on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockwise.operators import merge
from blockwise.schemas import BLOCKS

D = [dt.datetime(2024, 11, d) for d in range(1, 10)]
DAY = dt.timedelta(days=1)


def blocks(spark, rows):
    return spark.createDataFrame(rows, BLOCKS)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("limit", [1000, 0])
def test_merge_cases(spark, limit):
    target = blocks(spark, [
        (1, D[0], D[1], 100, 90, 80, "low"),          # only in target
        (1, D[1], D[2], 110, 90, 80, "low"),          # revised
        (1, D[2], D[3], 120, 90, 80, "low"),          # revised to NULL
        (1, D[3], D[4], 100, 90, 80, "low"),          # same start, other end in source
        (1, D[5], D[6], 50, 40, 30, "low"),           # repeated in target, revised
        (1, D[5], D[6], 50, 40, 30, "low"),
    ])
    source = blocks(spark, [
        (1, D[1], D[2], 230, 200, 150, "high"),
        (1, D[2], D[3], None, None, None, None),
        (1, D[4], D[5], 90, 80, 70, "low"),           # new
        (1, D[3], D[3] + dt.timedelta(hours=4), 80, 70, 60, "low"),
        (1, D[5], D[6], 60, 50, 40, "moderate"),
    ])
    out = merge.merge_upsert(target, source, broadcast_rows=limit)
    expected = [
        (1, D[0], D[1], 100, 90, 80, "low"),
        (1, D[1], D[2], 230, 200, 150, "high"),
        (1, D[2], D[3], None, None, None, None),
        (1, D[3], D[4], 100, 90, 80, "low"),
        (1, D[5], D[6], 60, 50, 40, "moderate"),
        (1, D[5], D[6], 60, 50, 40, "moderate"),
        (1, D[4], D[5], 90, 80, 70, "low"),
        (1, D[3], D[3] + dt.timedelta(hours=4), 80, 70, 60, "low"),
    ]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, out.collect()), key=key) == sorted(expected, key=key)
    assert out.dtypes == target.dtypes
    again = merge.merge_upsert(out, source, broadcast_rows=limit)
    assert as_set(again) == as_set(out)
    assert out.count() == target.count() + 2


def test_latest_per_key_order(spark):
    t1, t2 = dt.datetime(2024, 11, 2, 6), dt.datetime(2024, 11, 3, 6)
    rows = [
        (1, D[1], D[2], 100, 90, 80, "low", 10, 0, t1),
        (1, D[1], D[2], 200, 190, 180, "high", 11, 1, t2),   # later fetch wins
        (1, D[2], D[3], 1, 1, 1, "a", 20, 0, t2),
        (1, D[2], D[3], 2, 2, 2, "b", 21, 0, t2),            # same fetch time, greater response id
        (1, D[3], D[4], 3, 3, 3, "c", 30, 0, t2),
        (1, D[3], D[4], None, None, None, None, 30, 1, t2),  # same response, greater pos; NULLs kept
    ]
    df = spark.createDataFrame(rows, "site_id long, from_date timestamp, to_date timestamp, intensity_max smallint, "
                               "intensity_average smallint, intensity_min smallint, intensity_index string, "
                               "response_id long, pos int, fetched_at timestamp")
    got = {(r.from_date, r.response_id): r.intensity_max for r in merge.latest_per_key(df).collect()}
    assert got == {(D[1], 11): 200, (D[2], 21): 2, (D[3], 30): None}


def test_first_block_per_run(spark):
    run = dt.datetime(2024, 11, 3)
    t1, t2 = dt.datetime(2024, 11, 3, 6), dt.datetime(2024, 11, 3, 6, 1)
    rows = [
        (1, run, 5, 0, t1, D[2], D[3], 300, "high"),
        (1, run, 6, 1, t2, D[3], D[4], 100, "low"),      # retry: later response wins
        (1, run, 6, 0, t2, D[2], D[3], 150, "moderate"), # earliest block of that response
    ]
    df = spark.createDataFrame(rows, "site_id long, run_start timestamp, response_id long, pos int, fetched_at timestamp, "
                               "from_date timestamp, to_date timestamp, intensity_max smallint, intensity_index string")
    (r,) = merge.first_block_per_run(df).collect()
    assert (r.response_id, r.from_date, r.intensity_max) == (6, D[2], 150)


def test_key_check(spark):
    df = blocks(spark, [
        (1, D[0], D[1], 1, 1, 1, "a"), (1, D[0], D[1], 1, 1, 1, "a"), (1, D[0], D[1], 2, 1, 1, "a"),
        (1, D[1], D[2], 1, 1, 1, "a"), (1, D[1], D[1] + dt.timedelta(hours=4), 1, 1, 1, "a"),
    ])
    full = {(r.from_date, r.to_date): (r.n, r.distinct_rows) for r in merge.key_check(df).collect()}
    assert full == {(D[0], D[1]): (3, 2)}
    short = {(r.from_date, r.to_date): (r.n, r.distinct_rows) for r in merge.key_check(df, ["site_id", "from_date"]).collect()}
    assert short == {(D[0], None): (3, 2), (D[1], None): (2, 2)}


def test_merge_dimension(spark):
    cols = "id long, uid string, brand string, name string, style string, hop string, malts string, alcohol string, blg string"
    old = dt.datetime(2024, 1, 1)
    now = dt.datetime(2025, 2, 1)
    target = spark.createDataFrame(
        [(1, "u1", "B", "Old", "S", "H1", "M", "5%", "12°Blg", old, old), (2, "u2", "B2", "N2", "S2", "H2", "M2", "4%", "10°Blg", old, old)],
        cols + ", created_at timestamp, updated_at timestamp",
    )
    source = spark.createDataFrame(
        [(1, "u1", "B", "New", None, "H9", "M9", "6%", "13°Blg"), (3, "u3", "B3", "N3", "S3", "H3", "M3", "7%", "14°Blg")], cols
    )
    out = {r.id: r for r in merge.merge_dimension(target, source, F.lit(now).cast("timestamp")).collect()}
    assert (out[1].name, out[1].style, out[1].hop, out[1].created_at, out[1].updated_at) == ("New", None, "H1", old, now)
    assert (out[2].name, out[2].updated_at) == ("N2", old)
    assert (out[3].hop, out[3].created_at, out[3].updated_at) == ("H3", now, now)


def test_one_merge_of_many_runs_equals_merging_in_order(spark):
    """Runs overlap on keys; merging their latest values at once leaves what sequential merges leave."""
    import random

    rnd = random.Random(7)
    cols = ("site_id long, from_date timestamp, to_date timestamp, intensity_max smallint, intensity_average smallint, "
            "intensity_min smallint, intensity_index string, response_id long, pos int, fetched_at timestamp")
    target = blocks(spark, [(1, D[k], D[k + 1], 10, 9, 8, "low") for k in range(0, 8, 2)] * 2)
    runs = []
    for run in range(6):
        fetched = dt.datetime(2024, 11, 10) + dt.timedelta(hours=run)
        rows = []
        for pos, k in enumerate(rnd.sample(range(8), 4)):
            v = rnd.choice([None, rnd.randint(0, 400)])
            rows.append((1, D[k], D[k + 1], v, v, v, rnd.choice([None, "low", "high"]), 100 + run, pos, fetched))
        runs.append(rows)
    sequential = target
    for rows in runs:
        batch = merge.latest_per_key(spark.createDataFrame(rows, cols))
        sequential = spark.createDataFrame(merge.merge_upsert(sequential, batch).collect(), target.schema)
    at_once = merge.merge_upsert(target, merge.latest_per_key(spark.createDataFrame([r for rows in runs for r in rows], cols)))
    assert as_set(at_once) == as_set(sequential)


def test_staged_batch_key_guard(spark):
    batch = blocks(spark, [(1, D[0], D[1], 1, 1, 1, "a"), (1, D[0], D[1], 2, 2, 2, "b"), (None, D[1], D[2], 1, 1, 1, "a"),
                           (1, D[2], D[3], 1, 1, 1, "a")])
    bad = {(r.site_id, r.from_date) for r in merge.require_unique(batch, ["site_id", "from_date", "to_date"]).collect()}
    assert bad == {(1, D[0]), (None, D[1])}
