"""Queries without a SQL statement of their result, checked against plain-Python brute force."""

import datetime as dt
import math
import os

from blockwise.plans import blocks, readings, runs
from blockwise.schemas import BEER_ATTRS
from tests.conftest import data_dir
from tests.oracle import duck

EFFECTIVE = """
SELECT region_id, CAST(ts AS DATE) AS day, intensity FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
  FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1
"""


def test_percentiles_within_one_percent_rank_error(spark):
    d = data_dir("sf0.01")
    exact = {}
    for r in duck(d, EFFECTIVE).itertuples(index=False):
        exact.setdefault((r.region_id, r.day.date() if hasattr(r.day, "date") else r.day), []).append(int(r.intensity))
    got = readings.approx_region_percentiles(spark, d).collect()
    assert len(got) == len(exact)
    for row in got:
        xs = sorted(exact[(row.region_id, row.day)])
        n = len(xs)
        assert row.n_readings == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            assert any(xs[j - 1] == v and abs(j - target) <= 0.01 * n for j in range(1, n + 1)), (row, q)


def test_preview_is_the_head_of_the_full_sort(spark):
    d = data_dir("odd")
    rows = spark.read.parquet(os.path.join(d, "intensity_blocks.parquet")).collect()
    key = lambda r: (r.to_date, r.site_id, r.from_date, -1 if r.intensity_max is None else r.intensity_max)
    want = [key(r) for r in sorted(rows, key=key)[:5]]
    got = sorted(blocks.preview(spark, d).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [key(r) for r in got] == want


def test_merge_dimension_row_by_row(spark):
    d = data_dir("odd")
    now = dt.datetime(2025, 2, 1)
    dim = {r.id: r.asDict() for r in spark.read.parquet(os.path.join(d, "beer_dim.parquet")).collect()}
    latest = {r.id: r.asDict() for r in runs.beer_feed_latest(spark, d).collect()}
    out = {r.id: r.asDict() for r in runs.merge_dimension(spark, d).collect()}
    assert set(out) == set(dim) | set(latest)
    for i, row in out.items():
        if i in latest and i in dim:
            assert all(row[c] == latest[i][c] for c in ("name", "style", "brand"))
            assert all(row[c] == dim[i][c] for c in ("uid", "hop", "malts", "alcohol", "blg", "created_at"))
            assert row["updated_at"] == now
        elif i in latest:
            assert all(row[c] == latest[i][c] for c in BEER_ATTRS) and row["created_at"] == row["updated_at"] == now
        else:
            assert row == dim[i]
