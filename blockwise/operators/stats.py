"""Readings to effective values and block statistics, band labels and alert flags.

Averages are computed from integer sums, so rounding half up is exact and independent of the order
in which partial sums are combined.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.functions.timefmt import floor_to_block
from blockwise.operators.merge import pick_max
from blockwise.session import checked_broadcast

# Default anchor of fixed-length blocks.
DEFAULT_ANCHOR = "2024-11-01T00:00Z"
# Valid intensity range of a reading (it must fit the table's SMALLINT).
INTENSITY_MIN, INTENSITY_MAX = 0, 32767

READING_COLUMNS = ["reading_id", "site_id", "region_id", "ts", "kind", "intensity", "ingested_at", "source"]


def reading_reason(intensity: Column) -> Column:
    """Why a reading is rejected: ``null``, ``negative`` or ``too_large``; NULL when valid."""
    return (
        F.when(intensity.isNull(), F.lit("null"))
        .when(intensity < INTENSITY_MIN, F.lit("negative"))
        .when(intensity > INTENSITY_MAX, F.lit("too_large"))
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("intensity").between(INTENSITY_MIN, INTENSITY_MAX))


def reading_dedup(readings: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Effective readings: one per ``(site_id, ts)`` among valid rows.

    ``actual`` beats ``forecast``; then the latest ``ingested_at``; then the greater ``reading_id``.
    ``dealt_by`` names columns that follow from site and time and that the rows are partitioned by already;
    they are kept, and the rows are not shuffled again.
    """
    v = valid_readings(readings).withColumn("_actual", F.col("kind") == F.lit("actual"))
    out = pick_max(
        v, [*dealt_by, "site_id", "ts"], ["_actual", "ingested_at", "reading_id"],
        ["region_id", "kind", "intensity", "reading_id", "ingested_at"],
    )
    return out.select("site_id", "ts", "region_id", "kind", "intensity", "reading_id", "ingested_at", *dealt_by)


def rounded_mean(total: str, n: str) -> Column:
    """Mean of non-negative integers rounded half up, in exact integer arithmetic (``div``)."""
    return F.expr(f"(2 * `{total}` + `{n}`) div (2 * `{n}`)").cast("int")


def block_stats(
    effective: DataFrame,
    block_hours: int | Column = 24,
    anchor: str | dt.datetime = DEFAULT_ANCHOR,
    series: tuple[str, ...] = ("site_id",),
    value: str = "intensity",
) -> DataFrame:
    """Max, rounded average, min and count per series and block ``[from_date, from_date + hours)``.

    Blocks are anchored at ``anchor``; empty blocks give no row. ``block_hours`` may be a column
    (one length per row, e.g. per site) so blocks of different lengths coexist.
    """
    return _summary(with_block(effective, block_hours, anchor), series, value)


def with_block(readings: DataFrame, block_hours: int | Column = 24, anchor: str | dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Readings with the bounds ``from_date`` and ``to_date`` of the block that holds their ``ts``."""
    hours = block_hours if isinstance(block_hours, Column) else F.lit(int(block_hours))
    return readings.withColumn("from_date", floor_to_block(F.col("ts"), anchor, hours)).withColumn(
        "to_date", F.timestamp_micros(F.unix_micros("from_date") + hours.cast("long") * F.lit(3_600_000_000))
    )


def reading_blocks(readings: DataFrame, block_hours: int | Column = 24, anchor: str | dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """``block_stats`` of the effective values of raw readings, with one shuffle.

    Readings are dealt by site and block, so a block's half hours are chosen and summarised where they
    lie. A site with very many readings still spreads over as many tasks as it has blocks.
    """
    dealt = with_block(valid_readings(readings), block_hours, anchor).repartition("site_id", "from_date")
    order = [F.col("kind") == F.lit("actual"), "ingested_at", "reading_id"]
    return _summary(pick_max(dealt, ["site_id", "from_date", "to_date", "ts"], order, ["intensity"]), ("site_id",), "intensity")


def _summary(readings: DataFrame, series: tuple[str, ...], value: str) -> DataFrame:
    agg = readings.groupBy(*series, "from_date", "to_date").agg(
        F.max(value).alias("intensity_max"),
        F.sum(F.col(value).cast("long")).alias("_sum"),
        F.min(value).alias("intensity_min"),
        F.count(value).alias("n_readings"),
    )
    return agg.select(
        *series, "from_date", "to_date",
        F.col("intensity_max").cast("int").alias("intensity_max"),
        rounded_mean("_sum", "n_readings").alias("intensity_average"),
        F.col("intensity_min").cast("int").alias("intensity_min"),
        "n_readings",
    )


def hourly_summaries(effective: DataFrame) -> DataFrame:
    """Greatest, least and summed intensity and the number of readings per site, region and hour (``from_date``)."""
    hours = effective.groupBy("site_id", "region_id", floor_to_block(F.col("ts"), DEFAULT_ANCHOR, F.lit(1)).alias("from_date"))
    return hours.agg(F.max("intensity").alias("high"), F.min("intensity").alias("low"), F.sum(F.col("intensity").cast("long")).alias("total"), F.count("*").alias("n_readings"))


def roll_up(hourly: DataFrame, block_hours: tuple[int, ...] = (1, 4, 24), anchor: str | dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Block statistics per site, per region and over all, from ``hourly_summaries`` alone.

    Each length must be a multiple of the one before. Longer blocks are summed from shorter ones, regions
    from sites and the whole from regions, so every step reads less than the last; sums and counts keep the
    averages exact.
    """

    def summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("high").alias("high"), F.min("low").alias("low"), F.sum("total").alias("total"), F.sum("n_readings").alias("n_readings"))

    parts, own = [], hourly
    for hours in block_hours:
        start = floor_to_block(F.col("from_date"), anchor, F.lit(hours)).alias("from_date")
        own = summed(own, "site_id", "region_id", start)
        regions = summed(own, F.col("region_id").cast("long").alias("area_id"), "from_date")
        levels = {"site": summed(own, F.col("site_id").alias("area_id"), "from_date"), "region": regions, "all": summed(regions, F.lit(0).cast("long").alias("area_id"), "from_date")}
        parts += [rows.withColumn("level", F.lit(level)).withColumn("block_hours", F.lit(hours)) for level, rows in levels.items()]
    return reduce(DataFrame.unionByName, parts).select(
        "level", "area_id", "block_hours", "from_date", F.timestamp_micros(F.unix_micros("from_date") + F.col("block_hours").cast("long") * 3_600_000_000).alias("to_date"),
        F.col("high").cast("int").alias("intensity_max"), rounded_mean("total", "n_readings").alias("intensity_average"), F.col("low").cast("int").alias("intensity_min"), "n_readings")


def band_classify(df: DataFrame, bands: DataFrame, value: str = "intensity_average", ts: str = "from_date", out: str = "band_label") -> DataFrame:
    """Label each row by the band of the UTC year of ``ts`` with ``lo <= value < hi`` (NULL bound open).

    Bands are a handful of rows per year; they are broadcast after a size check, so the labelled
    table is never shuffled. NULL when the value is NULL or the year has no bands.
    """
    b = bands.select(
        F.col("year").alias("_b_year"), F.col("label").alias(out), F.col("lo").alias("_b_lo"), F.col("hi").alias("_b_hi")
    )
    v = F.col(value)
    cond = (
        (F.year(F.col(ts)) == F.col("_b_year"))
        & (F.col("_b_lo").isNull() | (F.col("_b_lo") <= v))
        & (F.col("_b_hi").isNull() | (v < F.col("_b_hi")))
    )
    return df.join(checked_broadcast(b), cond, "left").drop("_b_year", "_b_lo", "_b_hi")
