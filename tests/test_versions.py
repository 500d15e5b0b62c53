"""Tables that change all at once, and deliveries taken back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockwise.operators import merge, records
from blockwise.plans import jobs
from blockwise.plans.common import tables
from blockwise.schemas import BEER_DIM, BLOCK_COLUMNS, BLOCKS
from blockwise.sinks import versions

D = [dt.datetime(2024, 11, 28) + dt.timedelta(days=k) for k in range(70)]


def as_set(df):
    return sorted(map(str, df.collect()))


def broken(kind):
    return F.raise_error(F.lit("made up for the test")).cast(kind)


def test_a_merge_that_fails_halfway_leaves_every_old_row(spark, tmp_path):
    table = versions.MonthTable(spark, f"{tmp_path}/blocks")
    table.replace(spark.createDataFrame([(1, D[k], D[k + 1], 100, 90, 80, "low") for k in range(0, 60, 3)], BLOCKS))
    before, folders = as_set(table.read()), table.folders()
    batch = spark.createDataFrame([(1, D[6], D[7], 200, 150, 100, "high"), (1, D[7], D[8], 10, 9, 8, "low")], BLOCKS)
    months = list(folders)
    with pytest.raises(Exception, match="made up"):
        table.replace(table.read().withColumn("intensity_max", F.when(F.col("from_date") > D[40], broken("smallint")).otherwise(1)), months)
    assert as_set(table.read()) == before and table.folders() == folders
    table.merge(batch)
    assert table.read().count() == len(before) + 1
    assert {m for m in folders if table.folders()[m] != folders[m]} == {"2024-12"}
    assert as_set(table.read(version=1)) == before


def test_a_dimension_keeps_its_rows_when_the_next_write_fails(spark, tmp_path):
    dim = versions.VersionedTable(spark, f"{tmp_path}/dim", BEER_DIM)
    assert dim.read().isEmpty()
    row = spark.createDataFrame([(1, *"abcdefgh", D[0], D[0])], BEER_DIM)
    dim.replace(row)
    with pytest.raises(Exception, match="made up"):
        dim.replace(dim.read().withColumn("id", broken("long")))
    assert as_set(dim.read()) == as_set(row)
    assert dim.replace(dim.read().unionByName(row)).count() == 2


def test_taking_back_equals_never_having_loaded(spark, odd):
    stored, responses = tables(spark, odd, "intensity_blocks", "responses")
    store = jobs.BlockStore.copy_of(stored, "back")
    valid = store.parse(responses.filter("job = 'daily'"))
    valid.write.parquet(f"{store.path}/delivered")
    store.stage_and_merge(merge.latest_per_key(valid))
    loaded = as_set(store.table())
    jobs.take_back(store, "2024-12-01T00:00Z", "2024-12-01T00:00Z")
    assert as_set(store.table()) == loaded
    since, until = "2024-12-23T00:00Z", "2024-12-27T00:00Z"
    jobs.take_back(store, since, until)
    left = responses.filter("job = 'daily' and not (fetched_at >= '2024-12-23' and fetched_at < '2024-12-27')")
    expected = merge.merge_upsert(stored, merge.latest_per_key(records.valid_records(left))).select(*BLOCK_COLUMNS)
    assert as_set(store.table()) == as_set(expected) != loaded
    jobs.take_back(store, since, until)
    assert as_set(store.table()) == as_set(expected)
    assert as_set(spark.table(store.target).select(*BLOCK_COLUMNS)) == as_set(expected)
