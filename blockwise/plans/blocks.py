"""Queries over the stored block table: alerts, labels, checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.functions import alerts
from blockwise.functions.timefmt import format_minute
from blockwise.operators import bands as band_fit
from blockwise.operators import merge, quality, stats
from blockwise.plans.common import tables
from blockwise.schemas import BLOCK_COLUMNS


def threshold_alert(spark: SparkSession, data_dir: str, limit: int = alerts.DEFAULT_LIMIT, labels=alerts.DEFAULT_LABELS) -> DataFrame:
    """Every stored block with its alert flag (max above the limit or an alert label)."""
    b = tables(spark, data_dir, "intensity_blocks")
    return b.select(
        "site_id", "from_date", "to_date", "intensity_max", "intensity_index",
        alerts.threshold_alert(F.col("intensity_max"), F.col("intensity_index"), limit, labels).alias("alert"),
    )


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert or all-clear subject and body text for every stored block."""
    b = tables(spark, data_dir, "intensity_blocks")
    alert = alerts.threshold_alert(F.col("intensity_max"), F.col("intensity_index"))
    return b.select(
        "site_id", "from_date", "to_date", alert.alias("alert"),
        alerts.alert_subject(alert, F.col("from_date")).alias("subject"),
        alerts.alert_body(F.col("intensity_max"), F.col("intensity_index")).alias("body"),
    )


def band_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band label of every stored block from its average and its year's cut-offs."""
    b, bands = tables(spark, data_dir, "intensity_blocks", "bands")
    return stats.band_classify(b.select("site_id", "from_date", "to_date", "intensity_average"), bands)


def key_check(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("site_id", "from_date", "to_date")) -> DataFrame:
    """Key values of the block table held by several rows or with a NULL part."""
    return merge.key_check(tables(spark, data_dir, "intensity_blocks"), list(keys))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by end time, site, start and max (NULL first), ranked from 1.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per partition before one merge.
    """
    b = tables(spark, data_dir, "intensity_blocks")
    order = [F.col("to_date"), F.col("site_id"), F.col("from_date"), F.col("intensity_max").asc_nulls_first()]
    top = b.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # The window numbers at most n rows that the limit already selected.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *BLOCK_COLUMNS)


def format_minute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct block start rendered as minute text with a literal Z."""
    b = tables(spark, data_dir, "intensity_blocks")
    return b.select("from_date").distinct().select("from_date", format_minute(F.col("from_date")).alias("text"))


def missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from each site's stored daily blocks between its first and last day."""
    return quality.missing_blocks(tables(spark, data_dir, "intensity_blocks"))


def label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored blocks whose label differs from the band table's label for their average."""
    b, bands = tables(spark, data_dir, "intensity_blocks", "bands")
    return quality.label_mismatch(stats.band_classify(b, bands))


def block_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored blocks with impossible statistics or spans, one row per broken rule."""
    return quality.block_sanity_check(tables(spark, data_dir, "intensity_blocks"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting days per site with their length and peak."""
    return quality.alert_episodes(tables(spark, data_dir, "intensity_blocks"))


def _with_region(spark: SparkSession, data_dir: str, per_site: DataFrame) -> DataFrame:
    """Attach ``region_id`` to rows pre-aggregated per site, dropping unknown sites."""
    sites = tables(spark, data_dir, "sites").select("site_id", "region_id")
    return per_site.join(sites, "site_id")


def alert_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting and total daily blocks per region and month.

    Counts are first reduced per site and month, so the join with sites sees one row per site and
    month instead of one per block.
    """
    b = quality.daily_rows(tables(spark, data_dir, "intensity_blocks"))
    alert = alerts.threshold_alert(F.col("intensity_max"), F.col("intensity_index"))
    per_site = b.groupBy("site_id", F.date_format("from_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(alert).alias("_a")
    )
    return _with_region(spark, data_dir, per_site).groupBy("region_id", "month").agg(
        F.sum("_n").cast("long").alias("n_blocks"), F.sum("_a").cast("long").alias("n_alerts")
    )


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocks per region, month and label exactly as stored (NULL is its own label)."""
    b = tables(spark, data_dir, "intensity_blocks")
    per_site = b.groupBy(
        "site_id", F.date_format("from_date", "yyyy-MM").alias("month"), F.col("intensity_index").alias("label")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return _with_region(spark, data_dir, per_site).groupBy("region_id", "month", "label").agg(
        F.sum("_n").cast("long").alias("n")
    )


def top_intensity_blocks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` distinct blocks with the highest max per region.

    ``row_number() <= k`` is planned with a partial group limit before the shuffle, so each region
    sends at most ``k`` rows per partition however large it is.
    """
    b = tables(spark, data_dir, "intensity_blocks")
    rows = b.filter(F.col("intensity_max").isNotNull()).distinct()
    sites = tables(spark, data_dir, "sites").select("site_id", "region_id")
    j = rows.join(sites, "site_id")
    w = Window.partitionBy("region_id").orderBy(
        F.col("intensity_max").desc(), "from_date", "site_id", "to_date", F.col("intensity_average").asc_nulls_first(),
        F.col("intensity_min").asc_nulls_first(), F.col("intensity_index").asc_nulls_first(),
    )
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("region_id", "rank", "site_id", "from_date", "to_date", "intensity_max")


def band_cutoff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band cut-offs per year learned from the stored blocks' averages and labels."""
    return band_fit.fit_band_cutoffs(tables(spark, data_dir, "intensity_blocks"))


def region_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's monthly mix of band labels on its stored daily blocks, as counts and shares.

    Labels are normalised (trimmed, lower case) so that 'High' and 'high ' count as 'high'; a
    missing label is its own group. Counts are reduced per site and month before the join with
    sites, and the share's denominator is a window over the few labels of one region and month.
    """
    b = quality.daily_rows(tables(spark, data_dir, "intensity_blocks"))
    label = F.lower(F.trim(F.col("intensity_index")))
    per_site = b.groupBy("site_id", F.date_format("from_date", "yyyy-MM").alias("month"), label.alias("label")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_region = _with_region(spark, data_dir, per_site).groupBy("region_id", "month", "label").agg(
        F.sum("_n").cast("long").alias("n")
    )
    total = Window.partitionBy("region_id", "month")
    return per_region.withColumn("share", F.col("n") / F.sum("n").over(total))
