"""Physical plans: no Python in the relational queries, filters reach the scan, skew-safe aggregation."""

import pytest

from blockwise.plans import blocks, readings, responses
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    readings.block_stats, readings.site_block_stats, responses.daily_alerts, responses.merge_upsert,
    blocks.top_intensity_blocks, responses.unwrap_envelope,
])
def test_no_python_evaluation(spark, query):
    p = plan(query(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in p and "EvalPython" not in p and "MapInPandas" not in p


def test_time_range_filter_is_pushed_to_the_scan(spark):
    df = readings.time_range_filter(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text


def test_dedup_aggregates_partially_before_the_shuffle(spark):
    p = plan(readings.effective_readings(spark, data_dir("sf0.001")))
    assert "partial_max" in p


def test_column_pruning_on_readings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = readings.hourly_profile(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,site_id:bigint,region_id:int,ts:timestamp,kind:string,intensity:int,ingested_at:timestamp>" in text
    assert "source:string" not in text


def test_top_k_limits_groups_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(blocks.top_intensity_blocks(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_month_merge_reads_only_touched_months(spark, tmp_path):
    import datetime as dt

    from blockwise.schemas import BLOCKS
    from blockwise.sinks import partitioned

    days = [dt.datetime(2024, 11, 1) + dt.timedelta(days=k) for k in range(0, 90, 5)]
    path = str(tmp_path / "blocks")
    partitioned.write_months(spark.createDataFrame([(1, d, d + dt.timedelta(days=1), 1, 1, 1, "low") for d in days], BLOCKS), path)
    batch = partitioned.with_month(spark.createDataFrame([(1, days[0], days[1], 2, 2, 2, "low")], BLOCKS))
    target = partitioned.read_partitions(spark, path, partitioned.MONTH, partitioned.partitions_of(batch, partitioned.MONTH))
    text = plan(target)
    assert "PartitionFilters: [isnotnull(from_month" in text and "2024-11" in text.split("PartitionFilters")[1].split("]")[0]
    assert {r.from_date.month for r in target.collect()} == {11}
    executed = target._jdf.queryExecution().executedPlan()
    scans = [executed]
    while scans and "FileScan" not in scans[-1].nodeName() and "Scan" not in scans[-1].nodeName():
        scans.append(scans[-1].children().head())
    files_read = scans[-1].metrics().apply("numFiles").value()
    stored = sum(1 for _ in (tmp_path / "blocks").rglob("*.parquet"))
    assert 0 < files_read < stored


@pytest.mark.parametrize("query", [
    readings.reading_gaps, readings.rolling_average_7d, blocks.alert_episodes, blocks.top_intensity_blocks,
    responses.first_block_per_run, readings.block_stats,
])
def test_windows_are_partitioned(spark, query):
    import re

    p = plan(query(spark, data_dir("sf0.001")))
    for line in p.split("\n"):
        if re.search(r"\bWindowGroupLimit \[", line):
            # WindowGroupLimit [partition keys], [order], function, limit
            assert re.search(r"WindowGroupLimit \[[^\]]+\], \[", line), line
        elif re.search(r"\bWindow \[", line):
            # Window [window expressions], [partition keys], [order]
            assert re.search(r"\], \[[^\]]+\], \[", line), line
