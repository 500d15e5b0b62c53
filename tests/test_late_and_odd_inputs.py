"""Inputs that arrive late, twice or in odd forms. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockwise.functions.timefmt import parse_timestamp
from blockwise.operators import bands
from blockwise.operators.records import classify_responses, raw_records
from blockwise.schemas import READINGS
from blockwise.streaming.ingest import stream_reading_ingest


def _readings(spark, first, n, day, intensity=100):
    at = dt.datetime(2024, 12, day)
    rows = [(first + i, 1, 1, at + dt.timedelta(minutes=30 * i), "actual", intensity, at + dt.timedelta(hours=30), "feed") for i in range(n)]
    return spark.createDataFrame(rows, READINGS)


def test_stream_keeps_late_readings_and_ignores_copies(spark, tmp_path):
    root = str(tmp_path)

    def run(checkpoint="checkpoint"):
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        stream_reading_ingest(stream, f"{root}/good", f"{root}/bad", f"{root}/{checkpoint}")
        return spark.read.parquet(f"{root}/good").count(), spark.read.parquet(f"{root}/bad").count()

    _readings(spark, 0, 40, 28).coalesce(1).write.mode("append").parquet(f"{root}/in")
    _readings(spark, 900, 3, 28, intensity=-1).coalesce(1).write.mode("append").parquet(f"{root}/in")
    assert run() == (40, 3)
    _readings(spark, 100, 40, 1).coalesce(1).write.mode("append").parquet(f"{root}/in")
    _readings(spark, 0, 40, 28).coalesce(1).write.mode("append").parquet(f"{root}/in")
    assert run() == (80, 3)
    assert run("checkpoint-of-a-replay") == (80, 3)


@pytest.mark.parametrize("body, reason", [
    ('{"data":[{"from":"a"}]}', None), ('{"data":[{"from":"a"}]}] garbage', "not_json"), ('{"data":[]},1', "not_json"),
    ('{"data":[]} x', "not_json"), (" [1] ", "no_envelope"), ("", "not_json"),
])
def test_bodies_must_be_one_json_value(spark, body, reason):
    row = classify_responses(spark.createDataFrame([(200, body)], "status int, body string")).first()
    assert row.reason == reason


def test_very_long_integers_reach_the_range_check(spark):
    body = '{"data":[{"from":"a","to":"b","intensity":{"max":99999999999999999999,"average":230,"min":null}}]}'
    row = (1, 1, "daily", dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1), 200, body)
    df = spark.createDataFrame([row], "response_id long, site_id long, job string, run_start timestamp, fetched_at timestamp, status int, body string")
    record = raw_records(df).first()
    assert record["max"] > 32767 and record["average"] == 230 and record["min"] is None


def test_times_end_with_the_text(spark):
    df = spark.createDataFrame([("2024-11-03T00:00Z",), ("2024-11-03T00:00Z\n",), ("2024-11-03T00:00:00+00:00\n",)], "t string")
    assert [r.x is None for r in df.select(parse_timestamp(F.col("t")).alias("x")).collect()] == [False, True, True]


def test_highest_label_may_be_missing(spark):
    rows = [(dt.datetime(2024, 1, 1), v, label) for v, label in [(10, "very low"), (50, "low"), (100, "moderate"), (200, "high"), (220, "high")]]
    fitted = {r.label: r.lo for r in bands.fit_band_cutoffs(spark.createDataFrame(rows, "from_date timestamp, intensity_average int, intensity_index string")).collect()}
    assert fitted["high"] == 200 and fitted["very high"] == 221
