"""Queries over run intervals, request planning, run history, model scores and the dimension feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions import timefmt
from blockwise.functions.timefmt import ts_lit
from blockwise.operators import merge, ranges
from blockwise.plans.common import tables
from blockwise.schemas import BEER_ATTRS

# Request defaults of the block-statistics API.
API_BASE = "https://api.intensity-stats.example/intensity"
API_ENDPOINT = "stats"
DEFAULT_START = "2024-11-01T00:00Z"
DEFAULT_END = "2025-02-01T00:00Z"


def interval_table(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, every_seconds: int = 86_400) -> DataFrame:
    """Every completed daily interval of every site since ``start``."""
    return ranges.interval_table(tables(spark, data_dir, "sites"), start, end, every_seconds)


def pending_intervals(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily intervals of each site with no successful load yet."""
    sites, runs = tables(spark, data_dir, "sites", "load_runs")
    return ranges.pending_intervals(ranges.interval_table(sites, start, end), runs)


def snap_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request range of each run: 00:00 of its first day to 23:59 of its last."""
    runs = tables(spark, data_dir, "load_runs")
    frm, to = snap_day_bounds_cols()
    return runs.select("run_id", "site_id", frm.alias("request_from"), to.alias("request_to"))


def snap_day_bounds_cols():
    return timefmt.snap_day_bounds(F.col("interval_start"), F.col("interval_end"))


def lookback_range(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_END, days=(1, 30, 180)) -> DataFrame:
    """Per site and lookback length, the range ending at ``as_of``."""
    return ranges.lookback_range(tables(spark, data_dir, "sites"), as_of, days)


def request_windows(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, span_days: int = 30) -> DataFrame:
    """Each site's range cut into request windows of at most ``span_days`` days."""
    sites = tables(spark, data_dir, "sites").select(
        "site_id", ts_lit(start).alias("range_start"), ts_lit(end).alias("range_end")
    )
    return ranges.request_windows(sites, span_days).select("site_id", "window_no", "window_from", "window_to")


def request_url(spark: SparkSession, data_dir: str, base: str = API_BASE, endpoint: str = API_ENDPOINT, block: int = 24) -> DataFrame:
    """The request URL of each daily run from its snapped range, block length and site code."""
    runs, sites = tables(spark, data_dir, "load_runs", "sites")
    frm, to = snap_day_bounds_cols()
    j = runs.join(sites.select("site_id", "code"), "site_id")
    return j.select("run_id", "site_id", ranges.request_url(base, endpoint, frm, to, F.lit(block), F.col("code")).alias("url"))


def backfill_requests(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_END, days: int = 180, span_days: int = 30,
    block: int = 24, base: str = API_BASE, endpoint: str = API_ENDPOINT,
) -> DataFrame:
    """The backfill's requests: a lookback cut into windows, one URL per site and window."""
    sites = tables(spark, data_dir, "sites")
    lb = ranges.lookback_range(sites, as_of, (days,)).join(sites.select("site_id", "code"), "site_id")
    w = ranges.request_windows(lb, span_days)
    return w.select(
        "site_id", "window_no", "window_from", "window_to",
        ranges.request_url(base, endpoint, F.col("window_from"), F.col("window_to"), F.lit(block), F.col("code")).alias("url"),
    )


def final_attempts(runs: DataFrame) -> DataFrame:
    """The last attempt of each ``(site_id, interval_start)``: highest try, then greatest run id."""
    return merge.pick_max(
        runs, ["site_id", "interval_start"], ["try_number", "run_id"], ["run_id", "state", "try_number", "started_at"]
    )


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day interval, how many site loads ended in each state after retries."""
    f = final_attempts(tables(spark, data_dir, "load_runs"))
    return f.groupBy(F.to_date("interval_start").alias("interval_day"), "state").agg(F.count(F.lit(1)).alias("n_sites"))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site intervals whose last attempt failed or never finished."""
    f = final_attempts(tables(spark, data_dir, "load_runs"))
    return f.filter(F.col("state").isin("failed", "running")).select(
        "site_id", "interval_start", "run_id", "state", "try_number", "started_at"
    )


def best_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest accuracy among the candidates of each experiment and day (value only)."""
    s = tables(spark, data_dir, "model_scores")
    return s.groupBy("experiment_id", "run_day").agg(
        F.max("accuracy").alias("best_accuracy"), F.count(F.lit(1)).alias("n_scores")
    )


def latest_feed(feed: DataFrame) -> DataFrame:
    """Latest version of each id and its number of fetches.

    Rows sharing the latest ``fetched_at`` are ordered by a hash of their attributes, so the pick
    is deterministic; the aggregate is partial on the map side, which absorbs ids fetched very often.
    """
    tie = F.xxhash64(*[F.col(c) for c in BEER_ATTRS])
    agg = feed.groupBy("id").agg(
        F.max(F.struct(F.col("fetched_at").alias("_f"), tie.alias("_t"), *[F.col(c) for c in BEER_ATTRS])).alias("_w"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return agg.select("id", *[F.col(f"_w.{c}").alias(c) for c in BEER_ATTRS], F.col("_w._f").alias("fetched_at"), "n_fetches")


def beer_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched version of each dimension id, ready to stage."""
    return latest_feed(tables(spark, data_dir, "beer_feed"))


def merge_dimension(spark: SparkSession, data_dir: str, now: str = DEFAULT_END) -> DataFrame:
    """The stored dimension after one upsert of the latest feed version of each id."""
    feed, dim = tables(spark, data_dir, "beer_feed", "beer_dim")
    return merge.merge_dimension(dim, latest_feed(feed), ts_lit(now))
