"""Explicit schemas of the stored and landed tables."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, ShortType, StringType, StructField,
    StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


REGIONS = _s(("region_id", IntegerType()), ("code", StringType()), ("name", StringType()))
BANDS = _s(("year", IntegerType()), ("label", StringType()), ("lo", IntegerType()), ("hi", IntegerType()))
SITES = _s(
    ("site_id", LongType()), ("region_id", IntegerType()), ("code", StringType()), ("name", StringType()),
    ("block_hours", IntegerType()), ("commissioned_at", TimestampType()), ("retired_at", TimestampType()),
)
READINGS = _s(
    ("reading_id", LongType()), ("site_id", LongType()), ("region_id", IntegerType()), ("ts", TimestampType()),
    ("kind", StringType()), ("intensity", IntegerType()), ("ingested_at", TimestampType()), ("source", StringType()),
)
RESPONSES = _s(
    ("response_id", LongType()), ("site_id", LongType()), ("job", StringType()), ("url", StringType()),
    ("run_start", TimestampType()), ("fetched_at", TimestampType()), ("block_hours", IntegerType()),
    ("status", IntegerType()), ("body", StringType()),
)
BLOCKS = _s(
    ("site_id", LongType()), ("from_date", TimestampType()), ("to_date", TimestampType()),
    ("intensity_max", ShortType()), ("intensity_average", ShortType()), ("intensity_min", ShortType()),
    ("intensity_index", StringType()),
)
LOAD_RUNS = _s(
    ("run_id", LongType()), ("site_id", LongType()), ("interval_start", TimestampType()),
    ("interval_end", TimestampType()), ("state", StringType()), ("try_number", IntegerType()),
    ("started_at", TimestampType()), ("finished_at", TimestampType()),
)
BEER_ATTRS = ["uid", "brand", "name", "style", "hop", "malts", "alcohol", "blg"]
BEER_FEED = _s(("id", LongType()), *[(c, StringType()) for c in BEER_ATTRS], ("fetched_at", TimestampType()))
BEER_DIM = _s(
    ("id", LongType()), *[(c, StringType()) for c in BEER_ATTRS],
    ("created_at", TimestampType()), ("updated_at", TimestampType()),
)
MODEL_SCORES = _s(
    ("score_id", LongType()), ("experiment_id", LongType()), ("run_day", DateType()), ("candidate", StringType()),
    ("accuracy", DoubleType()), ("recorded_at", TimestampType()),
)

TABLES = {
    "regions": REGIONS, "bands": BANDS, "sites": SITES, "readings": READINGS, "responses": RESPONSES,
    "intensity_blocks": BLOCKS, "load_runs": LOAD_RUNS, "beer_feed": BEER_FEED, "beer_dim": BEER_DIM,
    "model_scores": MODEL_SCORES,
}

# Column names of the block table, in declared order.
BLOCK_KEYS = ["site_id", "from_date", "to_date"]
BLOCK_VALUES = ["intensity_max", "intensity_average", "intensity_min", "intensity_index"]
BLOCK_COLUMNS = BLOCK_KEYS + BLOCK_VALUES

# The declared length of the label column.
INDEX_MAX_LENGTH = 50

# DDL of the block table and its staging table.
BLOCK_DDL = (
    "site_id BIGINT, from_date TIMESTAMP, to_date TIMESTAMP, intensity_max SMALLINT, "
    "intensity_average SMALLINT, intensity_min SMALLINT, intensity_index VARCHAR(50)"
)

