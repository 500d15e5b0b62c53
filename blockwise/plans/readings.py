"""Queries over raw half-hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.functions.timefmt import DAY_SECONDS, ts_lit
from blockwise.operators import quality, stats
from blockwise.plans.common import tables
from blockwise.session import checked_broadcast, run_dir

# Rank error allowed for approximate percentiles, as a fraction of the group size.
PERCENTILE_RANK_ERROR = 0.01
# Readings of a site at one time of day that weigh as much as the pattern of all sites.
PROFILE_WEIGHT = 10.0


def effective_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective reading per site and half hour (actual over forecast, latest arrival)."""
    return stats.reading_dedup(tables(spark, data_dir, "readings"))


def block_stats(spark: SparkSession, data_dir: str, block_hours: int = 24, anchor: str = stats.DEFAULT_ANCHOR) -> DataFrame:
    """Max, rounded average and min intensity per site and fixed-length block."""
    return stats.reading_blocks(tables(spark, data_dir, "readings"), block_hours, anchor)


def block_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of 1, 4 and 24-hour blocks per site, region and overall, served from stored hourly summaries."""
    path = run_dir(spark, "hourly")
    hourly = stats.hourly_summaries(effective_readings(spark, data_dir))
    hourly.write.parquet(path)
    return stats.roll_up(spark.read.schema(hourly.schema).parquet(path))


def time_range_filter(spark: SparkSession, data_dir: str, start: str = "2024-12-01T00:00Z", end: str = "2025-01-01T00:00Z") -> DataFrame:
    """Readings with ``start <= ts < end``, unchanged; the range reaches the Parquet scan as a filter."""
    r = tables(spark, data_dir, "readings")
    return r.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a NULL, negative or too large intensity, each reading once, with the reason."""
    r = tables(spark, data_dir, "readings")
    reason = stats.reading_reason(F.col("intensity"))
    return r.filter(reason.isNotNull()).select(
        "reading_id", "site_id", "ts", "kind", "intensity", reason.alias("reason")
    ).distinct()


def late_readings(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Actual readings that arrived more than ``lateness`` after their half hour ended."""
    r = tables(spark, data_dir, "readings").filter(F.col("kind") == F.lit("actual"))
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("ts") - F.lit(1_800_000_000)) / F.lit(1_000_000))
    return r.select(
        "reading_id", "site_id", "ts", "ingested_at", delay.cast("long").alias("delay_seconds")
    ).filter(F.col("delay_seconds") > lateness_seconds).distinct()


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing half hours between each site's first and last effective reading."""
    return quality.reading_gaps(effective_readings(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half hours with an effective reading per site and UTC day, out of 48."""
    e = effective_readings(spark, data_dir)
    return e.groupBy("site_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("slots")).withColumn(
        "coverage", F.col("slots") / F.lit(48.0)
    )


def region_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily max, rounded mean and min per region over all its sites' effective readings."""
    e = effective_readings(spark, data_dir)
    agg = e.groupBy("region_id", F.to_date("ts").alias("day")).agg(
        F.max("intensity").alias("intensity_max"),
        F.sum(F.col("intensity").cast("long")).alias("_sum"),
        F.min("intensity").alias("intensity_min"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("site_id").alias("n_sites"),
    )
    return agg.select(
        "region_id", "day", "intensity_max", stats.rounded_mean("_sum", "n_readings").alias("intensity_average"),
        "intensity_min", "n_readings", "n_sites",
    )


def rolling_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of each site's daily mean over the days that have data.

    The window runs over one row per site and day, a bound set by the calendar, not the data size.
    """
    e = effective_readings(spark, data_dir)
    daily = e.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.col("intensity").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    ).withColumn("daily_average", F.col("_sum") / F.col("_n")).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("site_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "site_id", "day", "daily_average",
        F.avg("daily_average").over(w).alias("rolling_average"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean intensity per region and UTC hour of day over the whole period."""
    e = effective_readings(spark, data_dir)
    return e.groupBy("region_id", F.hour("ts").alias("hour")).agg(
        F.avg("intensity").alias("mean_intensity"), F.count(F.lit(1)).alias("n_readings")
    )


def approx_region_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per region and day.

    ``percentile_approx`` keeps a mergeable sketch per group, built partially on the map side, with
    rank error at most ``1/accuracy`` of the group size; the accuracy is set well inside the stated
    1% bound.
    """
    e = effective_readings(spark, data_dir)
    accuracy = int(round(10 / PERCENTILE_RANK_ERROR))
    agg = e.groupBy("region_id", F.to_date("ts").alias("day")).agg(
        F.percentile_approx("intensity", [0.5, 0.95], accuracy).alias("_p"), F.count(F.lit(1)).alias("n_readings")
    )
    return agg.select(
        "region_id", "day", F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p95"), "n_readings"
    )


def site_block_stats(spark: SparkSession, data_dir: str, anchor: str = stats.DEFAULT_ANCHOR) -> DataFrame:
    """Block statistics where each site uses its configured block length, with band labels."""
    readings, sites, bands = tables(spark, data_dir, "readings", "sites", "bands")
    with_len = readings.join(checked_broadcast(sites.select("site_id", "block_hours")), "site_id")
    blocks = stats.reading_blocks(with_len, F.col("block_hours"), anchor)
    return stats.band_classify(blocks, bands)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far published forecasts were from the actual values, per region and UTC day.

    For each site and half hour with both kinds among valid readings, the latest forecast is
    compared with the latest actual (ties by the greater reading id). Both picks are partial
    aggregations per ``(site_id, ts)``, so no half hour is ever held whole in one task.
    """
    v = stats.valid_readings(tables(spark, data_dir, "readings"))
    latest = v.groupBy("site_id", "ts", "region_id").agg(
        F.max(F.when(F.col("kind") == "forecast", F.struct("ingested_at", "reading_id", "intensity"))).alias("_f"),
        F.max(F.when(F.col("kind") == "actual", F.struct("ingested_at", "reading_id", "intensity"))).alias("_a"),
    ).filter(F.col("_f").isNotNull() & F.col("_a").isNotNull())
    err = (F.col("_f.intensity") - F.col("_a.intensity")).cast("long")
    return latest.groupBy("region_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("mean_error"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )


def site_freshness(spark: SparkSession, data_dir: str, as_of: str = "2025-02-01T00:00Z", quiet_hours: int = 24) -> DataFrame:
    """Per site: the newest measured half hour and the newest arrival up to ``as_of``, and whether
    the feed has gone quiet (no arrival within ``quiet_hours`` before ``as_of``).

    Sites without any reading up to ``as_of`` are listed as quiet with NULL times. One partial
    aggregation per site; the join with sites then sees one row per site.
    """
    readings_, sites = tables(spark, data_dir, "readings", "sites")
    cutoff = ts_lit(as_of)
    seen = readings_.filter(F.col("ingested_at") <= cutoff).groupBy("site_id").agg(
        F.max("ts").alias("last_ts"), F.max("ingested_at").alias("last_ingested_at"), F.count(F.lit(1)).alias("n_rows")
    )
    out = sites.select("site_id", "region_id").join(seen, "site_id", "left")
    lag = (F.unix_micros(cutoff) - F.unix_micros("last_ingested_at")) / F.lit(3_600_000_000.0)
    return out.select(
        "site_id", "region_id", "last_ts", "last_ingested_at", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        lag.alias("lag_hours"), F.coalesce(lag > quiet_hours, F.lit(True)).alias("quiet"),
    )


def cleanest_window(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """Each region's span of ``hours`` with the lowest mean intensity per UTC day, beside the day's mean.

    A span counts when each of its half hours has a reading of the region; the earliest wins a tie.
    Readings are summed per region and half hour first, so the window sees at most 48 rows a day.
    """
    size = 2 * hours
    slot = F.floor(F.unix_seconds("ts") / quality.SLOT_SECONDS).cast("long")
    slots = effective_readings(spark, data_dir).groupBy("region_id", F.to_date("ts").alias("day"), slot.alias("slot")).agg(
        F.sum("intensity").alias("total"), F.count("intensity").alias("n")
    )
    ahead = Window.partitionBy("region_id", "day").orderBy("slot").rangeBetween(0, size - 1)
    spans = slots.select(
        "region_id", "day", "slot", "total", "n", F.count("slot").over(ahead).alias("filled"),
        (F.sum("total").over(ahead) / F.sum("n").over(ahead)).alias("mean"),
    )
    best = spans.groupBy("region_id", "day").agg(
        F.min(F.when(F.col("filled") == size, F.struct("mean", "slot"))).alias("best"), (F.sum("total") / F.sum("n")).alias("day_mean")
    ).filter(F.col("best").isNotNull())
    return best.select(
        "region_id", "day",
        F.timestamp_seconds(F.col("best.slot") * quality.SLOT_SECONDS).alias("window_start"),
        F.timestamp_seconds((F.col("best.slot") + size) * quality.SLOT_SECONDS).alias("window_end"),
        F.col("best.mean").alias("window_mean"), "day_mean",
    )


def two_day_forecast(spark: SparkSession, data_dir: str, as_of: str = "2025-01-30T00:00Z") -> DataFrame:
    """Expected intensity of each site for the 96 half hours from ``as_of``, from actuals known by then.

    A prediction is the site's mean plus its usual difference from that mean at this time of day. The
    difference leans on that of all sites where a site has few readings (``PROFILE_WEIGHT``).
    """
    known = tables(spark, data_dir, "readings").filter((F.col("kind") == "actual") & (F.col("ingested_at") < ts_lit(as_of)))
    slot = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(DAY_SECONDS)) / quality.SLOT_SECONDS).cast("int").alias("slot")
    per_slot = stats.reading_dedup(known).groupBy("site_id", slot).agg(F.sum("intensity").alias("total"), F.count("intensity").alias("n"))
    # At most 48 rows for each site from here on.
    sites = per_slot.groupBy("site_id").agg((F.sum("total") / F.sum("n")).alias("level"))
    off = per_slot.join(sites, "site_id").select("site_id", "slot", "n", (F.col("total") - F.col("n") * F.col("level")).alias("off"))
    shared = off.groupBy("slot").agg((F.sum("off") / F.sum("n")).alias("usual"))
    half_hours = sites.select("site_id", "level", F.explode(F.sequence(F.lit(0), F.lit(95))).alias("k"))
    half_hours = half_hours.withColumn("ts", F.timestamp_seconds(F.unix_seconds(ts_lit(as_of)) + F.col("k") * quality.SLOT_SECONDS))
    found = half_hours.select("site_id", "level", "ts", slot).join(off, ["site_id", "slot"], "left").join(F.broadcast(shared), "slot", "left")
    none = F.lit(0.0)
    pattern = (F.coalesce("off", none) + PROFILE_WEIGHT * F.coalesce("usual", none)) / (F.coalesce("n", none) + PROFILE_WEIGHT)
    return found.select("site_id", "ts", F.greatest(none, F.col("level") + pattern).alias("predicted"))
