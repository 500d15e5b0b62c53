"""Effective readings, block statistics, alerts, ranges and ordinals on small built rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockwise.functions import alerts
from blockwise.operators import ranges, stats
from blockwise.plans.readings import PERCENTILE_RANK_ERROR
from blockwise.schemas import READINGS

T = dt.datetime(2024, 11, 1)
H = dt.timedelta(minutes=30)


def readings(spark, rows):
    full = [(i, site, 3, ts, kind, v, ing, "feed") for i, (site, ts, kind, v, ing) in enumerate(rows)]
    return spark.createDataFrame(full, READINGS)


def test_dedup_prefers_actual_then_latest(spark):
    r = readings(spark, [
        (1, T, "forecast", 100, T + H * 10),
        (1, T, "actual", 90, T + H * 2),
        (1, T, "actual", 95, T + H * 3),          # latest actual wins
        (1, T + H, "forecast", 50, T),
        (1, T + H, "forecast", 60, T + H),        # latest forecast wins
        (1, T + 2 * H, "actual", None, T),        # invalid rows are ignored
        (1, T + 2 * H, "actual", -1, T),
        (1, T + 2 * H, "actual", 40000, T),
    ])
    got = {r.ts: r.intensity for r in stats.reading_dedup(r).collect()}
    assert got == {T: 95, T + H: 60}


def test_block_stats_rounding_and_anchor(spark):
    r = readings(spark, [(1, T + H * k, "actual", v, T + H * 50) for k, v in enumerate([1, 2, 2, 2])])
    (row,) = stats.block_stats(stats.reading_dedup(r), 24).collect()
    assert (row.from_date, row.to_date, row.intensity_max, row.intensity_average, row.intensity_min, row.n_readings) == (
        T, T + dt.timedelta(days=1), 2, 2, 1, 4)  # mean 1.75 rounds to 2
    r2 = readings(spark, [(1, T + H * k, "actual", v, T) for k, v in enumerate([1, 2])])
    assert stats.block_stats(stats.reading_dedup(r2), 24).first().intensity_average == 2  # 1.5 rounds half up
    five = stats.block_stats(stats.reading_dedup(readings(spark, [(1, T - H, "actual", 7, T)])), 5).first()
    assert five.from_date == T - dt.timedelta(hours=5)  # blocks are anchored at the anchor, not the epoch


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 32767), min_size=1, max_size=20))
def test_min_le_average_le_max(spark, values):
    r = readings(spark, [(1, T + H * k, "actual", v, T) for k, v in enumerate(values)])
    row = stats.block_stats(stats.reading_dedup(r), 24).first()
    assert row.intensity_min <= row.intensity_average <= row.intensity_max
    assert row.intensity_average == (2 * sum(values) + len(values)) // (2 * len(values))


def test_alert_rule_cases(spark):
    cases = [(220, "moderate", False), (221, "moderate", True), (245, "high", True), (295, "very high", True),
             (210, "high", True), (210, "very high", False), (None, "low", False), (100, "High", False),
             (100, "high ", False), (None, None, False)]
    df = spark.createDataFrame([(m, i) for m, i, _ in cases], "m smallint, i string")
    got = [r.a for r in df.select(alerts.threshold_alert(F.col("m"), F.col("i")).alias("a")).collect()]
    assert got == [c[2] for c in cases]
    msg = df.limit(1).select(alerts.alert_body(F.col("m"), F.lit(None).cast("string")).alias("b")).first().b
    assert msg == "Maximum intensity: 220\nIndex: "


@settings(max_examples=20, deadline=None)
@given(st.integers(0, 400), st.integers(1, 200), st.integers(1, 45))
def test_request_windows_tile(spark, offset, length, span):
    start = dt.datetime(2024, 1, 1) + dt.timedelta(days=offset)
    end = start + dt.timedelta(days=length)
    df = spark.createDataFrame([(1, start, end)], "site_id long, range_start timestamp, range_end timestamp")
    w = sorted(ranges.request_windows(df, span).collect(), key=lambda r: r.window_no)
    days = []
    for r in w:
        assert r.window_to.hour == 23 and r.window_to.minute == 59 and r.window_from.hour == 0
        n = (r.window_to.date() - r.window_from.date()).days + 1
        assert 1 <= n <= span
        days += [r.window_from.date() + dt.timedelta(days=i) for i in range(n)]
    assert days == [start.date() + dt.timedelta(days=i) for i in range(length)]
    assert all((r.window_to.date() - r.window_from.date()).days + 1 == span for r in w[:-1])


def test_interval_table_and_pending(spark):
    sites = spark.createDataFrame([(1,), (2,)], "site_id long")
    iv = ranges.interval_table(sites, "2024-11-01T00:00Z", "2024-11-04T12:00Z")
    assert iv.count() == 6  # the unfinished fourth day is not listed
    runs = spark.createDataFrame(
        [(1, dt.datetime(2024, 11, 1), "success"), (1, dt.datetime(2024, 11, 2), "failed"), (2, dt.datetime(2024, 11, 1), "Success")],
        "site_id long, interval_start timestamp, state string",
    )
    pending = {(r.site_id, r.interval_start.day) for r in ranges.pending_intervals(iv, runs).collect()}
    assert pending == {(1, 2), (1, 3), (2, 1), (2, 2), (2, 3)}


def test_approx_percentiles_within_rank_error(spark):
    import math

    values = [(i * 7919) % 1000 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    accuracy = int(round(10 / PERCENTILE_RANK_ERROR))
    p50, p95 = df.agg(F.percentile_approx("v", [0.5, 0.95], accuracy)).first()[0]
    xs = sorted(values)
    n = len(xs)
    for q, got in ((0.5, p50), (0.95, p95)):
        target = math.ceil(q * n)
        ok = [j for j in range(1, n + 1) if xs[j - 1] == got and abs(j - target) <= 0.01 * n]
        assert ok, (q, got)


def test_missing_blocks_uses_utc_midnights(spark):
    from blockwise.operators.quality import missing_blocks
    from blockwise.schemas import BLOCKS

    day = dt.timedelta(days=1)
    start = dt.datetime(2024, 11, 1, 6)  # a daily block that does not start at midnight
    rows = [(1, start, start + day, 1, 1, 1, "a"), (1, dt.datetime(2024, 11, 3), dt.datetime(2024, 11, 4), 1, 1, 1, "a"),
            (1, dt.datetime(2024, 11, 5), dt.datetime(2024, 11, 6), 1, 1, 1, "a"),
            (1, dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 4, 4), 1, 1, 1, "a")]  # a 4-hour block is not a day
    got = sorted(r.missing_from for r in missing_blocks(spark.createDataFrame(rows, BLOCKS)).collect())
    assert got == [dt.datetime(2024, 11, 2), dt.datetime(2024, 11, 4)]
