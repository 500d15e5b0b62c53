"""Learn band cut-offs from blocks whose averages carry upstream labels.

For each year and each boundary between adjacent labels, the cut-off is the average value ``t``
that misplaces the fewest labelled blocks (blocks of lower labels at or above ``t`` plus blocks of
higher labels below ``t``); ties go to the smallest ``t``. Counting is done per year, average and
label (partial aggregation), and the scan over candidate values runs over distinct averages per
year, a set bounded by the value range, not by the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The upstream labels in increasing order of intensity.
BAND_LABELS = ["very low", "low", "moderate", "high", "very high"]


def fit_band_cutoffs(blocks: DataFrame, value: str = "intensity_average", label: str = "intensity_index") -> DataFrame:
    """Fitted bands per year: ``year, label, lo, hi`` (NULL bound open) plus fit counts."""
    rank = F.array_position(F.array(*[F.lit(x) for x in BAND_LABELS]), F.col(label)).cast("int") - 1
    labelled = blocks.filter(F.col(value).isNotNull()).select(
        F.year("from_date").alias("year"), F.col(value).cast("int").alias("v"), rank.alias("r")
    ).filter(F.col("r") >= 0)
    counts = labelled.groupBy("year", "v", "r").agg(F.count(F.lit(1)).alias("n"))
    boundary = F.explode(F.sequence(F.lit(1), F.lit(len(BAND_LABELS) - 1))).alias("b")
    per_value = counts.select("*", boundary).groupBy("year", "b", "v").agg(
        F.sum(F.when(F.col("r") < F.col("b"), F.col("n")).otherwise(0)).alias("lower"),
        F.sum(F.when(F.col("r") >= F.col("b"), F.col("n")).otherwise(0)).alias("upper"),
    )
    # A boundary may also lie above every average: then no block has its label or a higher one.
    above = per_value.groupBy("year", "b").agg((F.max("v") + 1).alias("v"), F.lit(0).alias("lower"), F.lit(0).alias("upper"))
    per_value = per_value.unionByName(above)
    below = Window.partitionBy("year", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("year", "b")
    scored = per_value.select(
        "year", "b", "v",
        (F.sum("lower").over(whole) - F.coalesce(F.sum("lower").over(below), F.lit(0))
         + F.coalesce(F.sum("upper").over(below), F.lit(0))).alias("errors"),
    )
    best = scored.groupBy("year", "b").agg(F.min(F.struct("errors", "v")).alias("_best")).select(
        "year", "b", F.col("_best.v").alias("cut"), F.col("_best.errors").alias("errors")
    )
    labels = F.explode(F.array(*[F.struct(F.lit(i).alias("r"), F.lit(x).alias("label")) for i, x in enumerate(BAND_LABELS)]))
    years = labelled.groupBy("year").agg(F.count(F.lit(1)).alias("n_training"))
    grid = years.select("year", "n_training", labels.alias("_l")).select("year", "n_training", "_l.r", "_l.label")
    lo = best.select("year", F.col("b").alias("r"), F.col("cut").alias("lo"), F.col("errors").alias("_e"))
    hi = best.select("year", (F.col("b") - 1).alias("r"), F.col("cut").alias("hi"))
    out = grid.join(lo, ["year", "r"], "left").join(hi, ["year", "r"], "left")
    return out.select("year", "label", "lo", "hi", "n_training", F.col("_e").alias("boundary_errors"))
