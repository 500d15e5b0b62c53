"""Band cut-off fitting, checked by held-out accuracy on labelled blocks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from blockwise.operators.bands import BAND_LABELS, fit_band_cutoffs
from blockwise.operators.stats import band_classify
from blockwise.schemas import BLOCKS

# Made-up cut-offs for the test: lower bounds of low, moderate, high and very high.
TRUE_CUTS = {2024: [45, 125, 205, 285], 2025: [40, 115, 195, 275]}


def label_of(year, v):
    return BAND_LABELS[sum(v >= c for c in TRUE_CUTS[year])]


def make_blocks(spark, seed, n, noise):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        year = rnd.choice([2024, 2025])
        v = rnd.randint(0, 360)
        lab = label_of(year, v)
        if rnd.random() < noise:
            lab = rnd.choice(["High", "moderate ", BAND_LABELS[rnd.randrange(5)]])  # corrupted labels, made up for the test
        day = dt.datetime(year, 1, 1) + dt.timedelta(days=rnd.randrange(300))
        out.append((i % 9, day, day + dt.timedelta(days=1), v + 20, v, max(v - 20, 0), lab))
    return spark.createDataFrame(out, BLOCKS)


def test_fitted_bands_label_held_out_blocks(spark):
    train = make_blocks(spark, 1, 3000, 0.05)
    test = make_blocks(spark, 2, 1000, 0.0)
    fitted = fit_band_cutoffs(train).select("year", "label", "lo", "hi")
    labelled = band_classify(test, fitted)
    n = labelled.count()
    right = labelled.filter(F.col("band_label") == F.col("intensity_index")).count()
    assert n == 1000 and right / n >= 0.97
    cuts = {(r.year, r.label): r.lo for r in fitted.collect()}
    for year, cs in TRUE_CUTS.items():
        for label, c in zip(BAND_LABELS[1:], cs):
            assert abs(cuts[(year, label)] - c) <= 3


def test_fit_on_stored_blocks_labels_held_out_sites(spark):
    from tests.conftest import data_dir

    blocks = spark.read.parquet(f"{data_dir('sf0.01')}/intensity_blocks.parquet")
    train = blocks.filter(F.col("site_id") % 2 == 0)
    held_out = blocks.filter((F.col("site_id") % 2 == 1) & F.col("intensity_index").isin(BAND_LABELS) & (F.year("from_date") == 2024))
    fitted = fit_band_cutoffs(train).select("year", "label", "lo", "hi")
    labelled = band_classify(held_out, fitted)
    n = labelled.count()
    right = labelled.filter(F.col("band_label") == F.col("intensity_index")).count()
    assert n > 50 and right / n >= 0.9
