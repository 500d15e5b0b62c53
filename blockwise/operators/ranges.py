"""Run intervals, request windows and lookback ranges, generated per site on the executors."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.functions.timefmt import DAY_SECONDS, format_minute, snap_day_bounds, utc


def interval_table(sites: DataFrame, start, end, every_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every completed interval ``[start + k*every, start + (k+1)*every)`` with end <= ``end``, per site."""
    s, e = utc(start), utc(end)
    count = int((e - s).total_seconds() // every_seconds)
    if count <= 0:
        return sites.select("site_id").limit(0).select(
            "site_id", F.lit(None).cast("timestamp").alias("interval_start"), F.lit(None).cast("timestamp").alias("interval_end")
        )
    k = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_k")
    base = int(s.timestamp())
    return sites.select("site_id", k).select(
        "site_id",
        F.timestamp_seconds(F.lit(base) + F.col("_k").cast("long") * every_seconds).alias("interval_start"),
        F.timestamp_seconds(F.lit(base) + (F.col("_k").cast("long") + 1) * every_seconds).alias("interval_end"),
    )


def pending_intervals(intervals: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Intervals with no ``success`` attempt for their site and start (failed, running or never run)."""
    done = load_runs.filter(F.col("state") == F.lit("success")).select("site_id", "interval_start").distinct()
    return intervals.join(done, ["site_id", "interval_start"], "left_anti")


def lookback_range(sites: DataFrame, as_of, days=(1, 30, 180)) -> DataFrame:
    """Per site and lookback length: ``[as_of - days, as_of)`` in whole 24-hour steps."""
    a = int(utc(as_of).timestamp())
    d = F.explode(F.array(*[F.lit(int(x)) for x in days])).alias("days")
    return sites.select("site_id", d).select(
        "site_id", "days",
        F.timestamp_seconds(F.lit(a) - F.col("days").cast("long") * DAY_SECONDS).alias("range_start"),
        F.timestamp_seconds(F.lit(a)).alias("range_end"),
    )


def request_windows(ranges: DataFrame, span_days: int = 30, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Cut each row's range into windows of at most ``span_days`` days.

    The range's days run from the day of ``start`` to the day before ``end``. Window ``k`` covers
    days ``k*span`` through the earlier of ``k*span + span - 1`` and the last day; it runs from 00:00
    of its first day to 23:59 of its last. Windows tile the days; only the last may be shorter.
    """
    first = F.to_date(F.col(start))
    last = F.date_sub(F.to_date(F.col(end)), 1)
    n_days = F.datediff(last, first) + 1
    n_win = F.when(n_days > 0, F.ceil(n_days / F.lit(span_days)).cast("int")).otherwise(F.lit(0))
    w = ranges.withColumn("_first", first).withColumn("_last", last).withColumn("_n", n_win).filter(F.col("_n") > 0)
    w = w.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("window_no"))
    wfirst = F.date_add(F.col("_first"), F.col("window_no") * span_days)
    wlast = F.least(F.date_add(wfirst, span_days - 1), F.col("_last"))
    frm, to = snap_day_bounds(F.to_timestamp(wfirst), F.to_timestamp(wlast))
    return w.withColumn("window_from", frm).withColumn("window_to", to).drop("_first", "_last", "_n")


def request_url(base: str, endpoint: str, frm, to, block, site_code):
    """``base/endpoint/<from>/<to>/<block>?site=<code>`` with times in minute form."""
    return F.concat_ws(
        "",
        F.concat_ws("/", F.lit(base.rstrip("/")), F.lit(endpoint), format_minute(frm), format_minute(to), block.cast("string")),
        F.lit("?site="),
        site_code,
    )
