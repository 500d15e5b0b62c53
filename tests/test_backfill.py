"""Backfill windows that narrow around failing days."""

import datetime as dt

from pyspark.sql import functions as F

from blockwise.plans import jobs
from blockwise.schemas import SITES

D = dt.datetime(2024, 11, 1)


def test_one_bad_day_costs_only_that_day(spark, tmp_path):
    """The answers are made up for the test: requests of site 1 over 6 November fail, and site 2 never answers."""
    sites = spark.createDataFrame([(i, 1, f"s{i}", "x", 24, D, None) for i in (1, 2)], SITES)
    asked = []

    def ask(requests):
        asked.extend((r.site_id, r.first.day, r.days) for r in requests.collect())
        day = F.explode(F.expr("sequence(first, date_add(first, days - 1))")).alias("day")
        text = F.format_string('{"from":"%sT00:00Z","to":"%sT00:00Z","intensity":{"max":9,"average":5,"min":1,"index":"low"}}', F.col("day").cast("string"), F.date_add("day", 1).cast("string"))
        data = requests.select("url", day).groupBy("url").agg(F.concat(F.lit('{"data":['), F.array_join(F.collect_list(text), ","), F.lit("]}")).alias("body"))
        bad = F.lit("2024-11-06").cast("date").between(F.col("first"), F.expr("date_add(first, days - 1)"))
        status = F.when(F.col("site_id") == 2, F.lit(None)).when(bad, 503).otherwise(200).alias("status")
        return requests.join(data, "url").select(*requests.columns, status, "body", F.current_timestamp().alias("fetched_at"))

    store = jobs.BlockStore(spark, f"file:{tmp_path}/store", f"backfill_{tmp_path.name}".replace("-", "_"))
    load = lambda: sorted(tuple(r) for r in jobs.backfill_from_api(store, sites, ask, "2024-11-01T00:00Z", "2024-11-11T00:00Z", span_days=7).collect())
    found = load()
    assert [r[1].day for r in found] == [1, 2, 3, 4, 5, 7, 8, 9, 10] and {r[0] for r in found} == {1}
    own = [a for a in asked if a[0] == 1]
    assert sorted(own) == [(1, 1, 3), (1, 1, 7), (1, 4, 2), (1, 4, 4), (1, 6, 1), (1, 6, 2), (1, 7, 1), (1, 8, 3)]
    days = {(r.site_id, r.day.day, r.reason) for r in spark.read.parquet(f"{store.path}/failed_days").collect()}
    assert days == {(1, 6, "status 503")} | {(2, k, "no answer") for k in range(1, 11)}
    assert load() == found
