"""Data-quality reports over readings and the stored block table.

Per-site windows here run over effective readings or daily rows, whose count per site is bounded by
the time span (48 half hours or one block per day), not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.functions.alerts import threshold_alert
from blockwise.functions.timefmt import DAY_SECONDS
from blockwise.schemas import BLOCK_KEYS, BLOCK_VALUES

SLOT_SECONDS = 1800


def daily_rows(blocks: DataFrame) -> DataFrame:
    """Rows whose block is exactly one day long."""
    return blocks.filter(F.unix_micros("to_date") - F.unix_micros("from_date") == DAY_SECONDS * 1_000_000)


def reading_gaps(effective: DataFrame) -> DataFrame:
    """Runs of absent half hours between each site's first and last effective reading."""
    w = Window.partitionBy("site_id").orderBy("ts")
    prev = effective.select("site_id", "ts", F.lag("ts").over(w).alias("_prev"))
    diff = F.unix_seconds("ts") - F.unix_seconds("_prev")
    return prev.filter(diff > SLOT_SECONDS).select(
        "site_id",
        F.timestamp_seconds(F.unix_seconds("_prev") + SLOT_SECONDS).alias("gap_from"),
        F.col("ts").alias("gap_to"),
        ((diff / SLOT_SECONDS).cast("long") - 1).alias("n_slots"),
    )


def missing_blocks(blocks: DataFrame) -> DataFrame:
    """Days strictly between a site's first and last stored daily block that have no daily block."""
    days = daily_rows(blocks).select("site_id", F.col("from_date").alias("missing_from")).distinct()
    bounds = days.groupBy("site_id").agg(
        F.date_trunc("day", F.min("missing_from")).alias("_lo"), F.date_trunc("day", F.max("missing_from")).alias("_hi")
    )
    n = ((F.unix_seconds("_hi") - F.unix_seconds("_lo")) / DAY_SECONDS).cast("int")
    every = bounds.filter(n >= 2).select(
        "site_id", F.explode(F.sequence(F.lit(1), n - 1)).alias("_k"), "_lo"
    ).select(
        "site_id", F.timestamp_seconds(F.unix_seconds("_lo") + F.col("_k").cast("long") * DAY_SECONDS).alias("missing_from")
    )
    return every.join(days, ["site_id", "missing_from"], "left_anti").select(
        "site_id", "missing_from", F.timestamp_seconds(F.unix_seconds("missing_from") + DAY_SECONDS).alias("missing_to")
    )


def label_mismatch(labelled: DataFrame) -> DataFrame:
    """Distinct rows whose stored label differs from the band label (NULL-safe, exact text).

    Rows are compared first and only mismatching ones de-duplicated (as whole rows), so the
    shuffle carries the flagged rows rather than the table.
    """
    flagged = labelled.filter(~F.col("intensity_index").eqNullSafe(F.col("band_label"))).distinct()
    return flagged.select(
        "site_id", "from_date", "to_date", "intensity_average",
        F.col("intensity_index").alias("stored_label"), "band_label",
    )


def broken_rules() -> Column:
    """Rules that a block row breaks: ``order`` of its values, ``span`` or ``length`` of its time."""
    mx, av, mn = F.col("intensity_max"), F.col("intensity_average"), F.col("intensity_min")
    hour, length = 3_600_000_000, F.unix_micros("to_date") - F.unix_micros("from_date")
    order_bad = mx.isNotNull() & av.isNotNull() & mn.isNotNull() & ~((mn <= av) & (av <= mx))
    span_bad = F.col("to_date") <= F.col("from_date")
    length_bad = (F.col("to_date") > F.col("from_date")) & ~(
        (length % hour == 0) & (length >= hour) & (length <= 24 * hour)
    )
    return F.array_compact(F.array(
        F.when(order_bad, F.lit("order")), F.when(span_bad, F.lit("span")), F.when(length_bad, F.lit("length"))
    ))


def block_sanity_check(blocks: DataFrame) -> DataFrame:
    """One row per distinct stored row and broken rule (see ``broken_rules``)."""
    cols = ["site_id", "from_date", "to_date", "intensity_max", "intensity_average", "intensity_min"]
    # Rows are checked first and only broken ones de-duplicated; the label column is part of a
    # distinct row, so it is kept through the distinct and dropped after.
    broken = blocks.filter(F.size(broken_rules()) > 0).distinct()
    return broken.select(*cols, F.explode(broken_rules()).alias("reason"))


def repair_blocks(blocks: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per stored key: its values after repair, or ``reason`` why it can't be repaired.

    A key whose rows are all equal and break no rule keeps them as one row. Any other key takes the
    values ``delivered`` has for it (one row per key); without such, or if these break a rule too,
    ``reason`` says what is wrong with the stored rows.
    """
    row = F.struct(*BLOCK_VALUES)
    keys = blocks.groupBy(*BLOCK_KEYS).agg(F.min(row).alias("low"), F.max(row).alias("high"), F.bool_or(F.size(broken_rules()) > 0).alias("broken"))
    equal = F.col("low").eqNullSafe(F.col("high"))
    new = delivered.select(*BLOCK_KEYS, F.struct(*BLOCK_VALUES).alias("new"))
    chosen = keys.join(new, BLOCK_KEYS, "left").withColumn("kept", F.when(equal & ~F.col("broken"), F.col("low")).otherwise(F.col("new")))
    wrong = F.when(F.col("broken"), F.lit("impossible")).otherwise(F.lit("conflict")).alias("wrong")
    values = chosen.select(*BLOCK_KEYS, "kept.*", F.col("kept").isNull().alias("lost"), wrong)
    return values.select(*BLOCK_KEYS, *BLOCK_VALUES, F.when(F.col("lost") | (F.size(broken_rules()) > 0), F.col("wrong")).alias("reason"))


def revision_diff(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct stored rows whose key has a newer delivered value that differs (NULL-safe)."""
    new = latest.select(
        "site_id", "from_date", "to_date",
        *[F.col(c).alias(f"new_{n}") for c, n in
          (("intensity_max", "max"), ("intensity_average", "average"), ("intensity_min", "min"), ("intensity_index", "index"))],
    )
    old = stored.select(
        "site_id", "from_date", "to_date",
        *[F.col(c).alias(f"old_{n}") for c, n in
          (("intensity_max", "max"), ("intensity_average", "average"), ("intensity_min", "min"), ("intensity_index", "index"))],
    )
    j = old.join(new, ["site_id", "from_date", "to_date"])
    differs = None
    for n in ("max", "average", "min", "index"):
        d = ~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
        differs = d if differs is None else differs | d
    # Distinct after the filter: only revised rows are de-duplicated.
    return j.filter(differs).select(
        "site_id", "from_date", "to_date", "old_max", "new_max", "old_average", "new_average",
        "old_min", "new_min", "old_index", "new_index",
    ).distinct()


def alert_episodes(blocks: DataFrame, limit: int = 220, labels=("high",)) -> DataFrame:
    """Maximal runs of consecutive alerting days per site, with length and peak max."""
    days = daily_rows(blocks).groupBy("site_id", "from_date").agg(
        F.bool_or(threshold_alert(F.col("intensity_max"), F.col("intensity_index"), limit, labels)).alias("_alert"),
        F.max("intensity_max").alias("_peak"),
        F.max("to_date").alias("_to"),
    )
    hot = days.filter("_alert")
    w = Window.partitionBy("site_id").orderBy("from_date")
    grp = F.unix_seconds("from_date") - F.row_number().over(w).cast("long") * DAY_SECONDS
    runs = hot.withColumn("_grp", grp)
    return runs.groupBy("site_id", "_grp").agg(
        F.min("from_date").alias("episode_start"),
        F.max("_to").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("_peak").alias("peak_max"),
    ).drop("_grp")
