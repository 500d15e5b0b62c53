"""Loads into a lasting table, the forecast and the block stream, on the given tables or hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockwise.operators import stats
from blockwise.plans import jobs, readings
from blockwise.plans.common import tables
from blockwise.schemas import BLOCKS, READINGS, SITES
from blockwise.streaming import blocks as block_stream
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)
D = dt.datetime(2024, 11, 1)


def as_set(df):
    return sorted(map(str, df.collect()))


def test_repeated_keys_are_refused(spark):
    rows = spark.createDataFrame([(1, D, D + DAY, 3, 2, 1, "low")] * 2, BLOCKS)
    store = jobs.BlockStore.copy_of(rows.limit(0), "refused")
    with pytest.raises(ValueError, match="repeated"):
        store.stage_and_merge(rows)
    assert store.stage_and_merge(rows.limit(1)).count() == 1


def test_second_catch_up_loads_nothing(spark, odd):
    sites, runs, stored, resp = tables(spark, odd, "sites", "load_runs", "intensity_blocks", "responses")
    store = jobs.BlockStore.copy_of(stored, "twice")
    runs.write.parquet(f"{store.path}/load_runs")
    daily = resp.filter("job = 'daily'")
    jobs.catch_up(store, sites, daily, "2024-11-01T00:00Z", "2025-02-01T00:00Z")
    rows, attempts = as_set(store.table()), store.history().count()
    assert attempts > runs.count()
    reopened = jobs.BlockStore(spark, store.path, store.target.split(".")[0])
    jobs.catch_up(reopened, sites, daily, "2024-11-01T00:00Z", "2025-02-01T00:00Z")
    assert (as_set(reopened.table()), reopened.history().count()) == (rows, attempts)


def test_a_failed_write_keeps_earlier_intervals(spark, odd, monkeypatch):
    sites, runs, stored, resp = tables(spark, odd, "sites", "load_runs", "intensity_blocks", "responses")

    def load(store):
        jobs.catch_up(store, sites, resp.filter("job = 'daily'"), "2024-11-01T00:00Z", "2025-02-01T00:00Z")

    whole, broken = (jobs.BlockStore.copy_of(stored, name) for name in ("whole", "broken"))
    for store in (whole, broken):
        runs.write.parquet(f"{store.path}/load_runs")
    load(whole)
    merge, batches = broken.stage_and_merge, []

    def fail_once(batch):
        batches.append(batch)
        if len(batches) == 2:
            raise OSError("made up for the test")
        return merge(batch)

    monkeypatch.setattr(broken, "stage_and_merge", fail_once)
    with pytest.raises(OSError):
        load(broken)
    assert runs.count() < broken.history().count() < whole.history().count()
    load(broken)
    assert broken.history().count() == whole.history().count()
    assert as_set(broken.table()) == as_set(whole.table())


def test_daily_job_asks_again_and_only_for_what_is_missing(spark, tmp_path):
    """The answers are made up for the test: site 1 fails once, site 2 never answers."""
    sites = spark.createDataFrame([(i, 1, f"s{i}", "x", 24, D, None) for i in (1, 2)], SITES)
    body = '{"data":[{"from":"2024-11-01T00:00Z","to":"2024-11-02T00:00Z","intensity":{"max":9,"average":5,"min":1,"index":"low"}}]}'
    asked = []

    def ask(requests, attempt):
        asked.append(requests.count())
        good = (F.col("site_id") == 1) & F.lit(attempt == 2)
        return requests.withColumns({
            "status": F.when(good, 200).otherwise(503), "body": F.when(good, body).otherwise("busy"), "fetched_at": F.current_timestamp()})

    store = jobs.BlockStore(spark, f"file:{tmp_path}/store", f"daily_{tmp_path.name}".replace("-", "_"))
    load = lambda: jobs.load_from_api(store, sites, ask, "2024-11-01T00:00Z", "2024-11-02T00:00Z")
    assert [tuple(r) for r in load().collect()] == [(1, D, D + DAY, 9, 5, 1, "low")]
    assert asked == [2, 2, 1, 1]
    assert spark.read.parquet(f"{store.path}/landed").count() == 6
    assert spark.read.parquet(f"{store.path}/alerts").count() == 1
    assert load().count() == 1 and asked[4:] == [1, 1, 1, 1]


def test_forecast_beats_the_sites_mean(spark):
    d = data_dir("sf0.1")
    found = readings.two_day_forecast(spark, d)
    assert found.groupBy("site_id").count().filter("count <> 96").isEmpty()
    known = tables(spark, d, "readings").filter("kind = 'actual' and intensity between 0 and 32767 and ingested_at < '2025-01-30'")
    mean = known.dropDuplicates(["reading_id"]).groupBy("site_id").agg(F.avg("intensity").alias("mean"))
    truth = readings.effective_readings(spark, d).filter("kind = 'actual'").select("site_id", "ts", "intensity")
    ours, plain = found.join(truth, ["site_id", "ts"]).join(mean, "site_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("intensity"))), F.avg(F.abs(F.col("mean") - F.col("intensity")))).first()
    assert ours <= 0.75 * plain, (ours, plain)


def test_a_very_late_reading_changes_its_day(spark, tmp_path):
    """Readings made up for the test; the last file brings one that is 51 days late."""
    half = dt.timedelta(minutes=30)
    day = [(i, 1, 1, D + i * half, "actual", 100, D + i * half + half, "feed") for i in range(47)]
    later = [(100 + i, 1, 1, D + i * DAY, "actual", 50, D + i * DAY + half, "feed") for i in range(1, 50)]
    late = [(999, 1, 1, D + 47 * half, "actual", 300, D + 51 * DAY, "feed")]
    path = lambda name: f"{tmp_path}/{name}"
    for rows in (day, later, late, late):
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(path("in"))
        stream = spark.readStream.schema(READINGS).parquet(path("in"))
        block_stream.stream_block_stats(stream, path("stats"), path("effective"), path("checkpoint"))
    found = block_stream.read_block_stats(spark, path("stats"))
    assert as_set(found) == as_set(stats.reading_blocks(spark.read.parquet(path("in"))))
    first = found.filter(F.col("from_date") == F.lit(D)).first()
    assert (first.n_readings, first.intensity_max, first.intensity_average) == (48, 300, 104)


def test_a_day_of_many_sites_is_shared_out(spark, tmp_path, monkeypatch):
    """Readings made up for the test: each of two files rewrites the day, whose sites lie in several shares."""
    monkeypatch.setattr(block_stream, "SHARE_ROWS", 10)
    path = lambda name: f"{tmp_path}/{name}"
    for kind, value in (("forecast", 10), ("actual", 20)):
        rows = [(100 * value + i, i, 1, D, kind, value + i, D, "feed") for i in range(60)]
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(path("in"))
        stream = spark.readStream.schema(READINGS).parquet(path("in"))
        block_stream.stream_block_stats(stream, path("stats"), path("effective"), path("checkpoint"))
        assert as_set(block_stream.read_block_stats(spark, path("stats"))) == as_set(stats.reading_blocks(spark.read.parquet(path("in"))))
    effective = spark.read.parquet(path("effective"))
    assert effective.count() == 60 and len(effective.inputFiles()) > 3
