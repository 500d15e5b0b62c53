"""Sinks: month-partitioned upserts, sorted files, staging reloads, catalog tables, snapshots, JDBC."""

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq

from blockwise.plans import storage
from blockwise.schemas import BLOCKS, READINGS, RESPONSES
from blockwise.sinks import catalog, landing, partitioned
from tests.conftest import data_dir

D = [dt.datetime(2024, 11, 28) + dt.timedelta(days=k) for k in range(70)]


def rows(spark, data):
    return spark.createDataFrame(data, BLOCKS)


def test_merge_months_rewrites_only_touched_months(spark, tmp_path):
    path = str(tmp_path / "blocks")
    target = rows(spark, [(1, D[k], D[k + 1], 100, 90, 80, "low") for k in range(0, 60, 3)])
    partitioned.write_months(target, path)
    before = partitioned.months_on_disk(path)
    batch = rows(spark, [(1, D[6], D[7], 200, 150, 100, "high"), (1, D[7], D[8], 10, 9, 8, "low")])
    merged = partitioned.merge_months(spark, path, batch)
    after = partitioned.months_on_disk(path)
    touched = D[6].strftime("%Y-%m")
    assert set(before) == set(after)
    for month in before:
        assert (before[month] == after[month]) == (month != touched), month
    got = {(r.from_date, r.intensity_max) for r in merged.collect()}
    assert (D[6], 200) in got and (D[7], 10) in got and merged.count() == target.count() + 1


def test_sorted_write_files_are_sorted(spark, tmp_path):
    data = [(k % 5, D[(k * 13) % 60], D[(k * 13) % 60 + 1], k, k, k, None) for k in range(200)]
    out = partitioned.sorted_write(rows(spark, data), str(tmp_path / "sorted"), partitions=4)
    assert out.count() == 200
    files = glob.glob(str(tmp_path / "sorted" / "*.parquet"))
    assert len(files) > 1
    for f in files:
        ends = pq.read_table(f, columns=["to_date"]).column(0).to_pylist()
        assert ends == sorted(ends)


def test_stage_reload_and_create_twice(spark, tmp_path):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    names = catalog.create_block_tables(spark, ns, str(tmp_path / "wh"))
    _, stage = names
    b1 = rows(spark, [(1, D[0], D[1], 1, 1, 1, "a"), (1, D[1], D[2], 2, 2, 2, "b")])
    catalog.stage_reload(b1, stage)
    catalog.stage_reload(b1, stage)
    assert spark.table(stage).count() == 2
    catalog.stage_reload(b1.limit(1), stage)
    assert spark.table(stage).count() == 1
    again = catalog.create_block_tables(spark, ns, str(tmp_path / "wh"))
    assert again == names and spark.table(stage).count() == 1
    cols = [(r.table_name, r.column_name, r.position) for r in catalog.describe_columns(spark, names).collect()]
    assert cols[:7] == [("intensity_blocks", c, i + 1) for i, c in enumerate(
        ["site_id", "from_date", "to_date", "intensity_max", "intensity_average", "intensity_min", "intensity_index"])]


def test_append_matches_columns_by_name(spark, tmp_path):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    target, _ = catalog.create_block_tables(spark, ns, str(tmp_path / "wh"))
    batch = rows(spark, [(1, D[0], D[1], 3, 2, 1, "a")])
    reordered = batch.select("intensity_index", "intensity_min", "site_id", "to_date", "from_date", "intensity_max", "intensity_average")
    catalog.append_load(reordered, target)
    catalog.append_load(reordered, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [(1, D[0], D[1], 3, 2, 1, "a")] * 2


def test_snapshot_files_follow_the_ordinal(spark, tmp_path):
    storage.blocks_snapshot(rows(spark, [(k % 7, D[k], D[k + 1], k, k, k, None) for k in range(60)]), str(tmp_path / "s"))
    files = sorted(glob.glob(str(tmp_path / "s" / "part-*.csv")))
    assert len(files) > 1
    lines = [line for f in files for line in open(f).read().splitlines()[1:]]
    assert [int(line.split(",")[0]) for line in lines] == list(range(60))


def test_landing_rerun_adds_nothing(spark, tmp_path):
    t = dt.datetime(2024, 11, 3, 6)
    resp = spark.createDataFrame(
        [(1, 7, "daily", "u", t, t, 24, 200, "{}"), (1, 7, "daily", "u", t, t, 24, 200, "{}"), (2, 7, "daily", "u", t, t, 24, None, None)],
        RESPONSES,
    )
    path = str(tmp_path / "landed")
    landing.land_responses(resp, path)
    landing.land_responses(resp, path)
    assert sorted(r.response_id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_reading_ingest_on_odd_rows(spark):
    d = data_dir("odd")
    out = storage.reading_ingest(spark, d)
    assert out.count() == out.select("reading_id").distinct().count()
    assert out.filter("intensity IS NULL OR intensity < 0 OR intensity > 32767").count() == 0


def test_more_readings_take_more_tasks(spark, tmp_path, monkeypatch):
    """A day with many readings is written by as many tasks as it needs, whatever the session's shuffle width."""
    monkeypatch.setattr(partitioned, "TASK_ROWS", 10)
    made_up = [(i, i, 1, D[0], "actual", 100, D[1], "feed") for i in range(200)]
    landing.ingest_readings(spark.createDataFrame(made_up * 2, READINGS), f"{tmp_path}/readings", f"{tmp_path}/bad")
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 200
    assert len(glob.glob(f"{tmp_path}/readings/day=*/*.parquet")) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
