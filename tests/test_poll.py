"""Polling with a stand-in for the API that answers every request (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from blockwise.streaming.poll import poll_api, read_answers


def test_restart_asks_for_no_day_twice(spark, tmp_path):
    sites = spark.createDataFrame([(1, "A"), (2, "B")], "site_id long, code string")
    ask = lambda requests: requests.select("*", F.lit(200).alias("status"), F.lit('{"data":[]}').alias("body"), F.current_timestamp().alias("fetched_at"))
    answers = str(tmp_path / "answers")

    def run(until):
        poll_api(sites, ask, "https://api.example", "stats", answers, str(tmp_path / "offsets"), "2024-11-01T00:00Z", until, span_days=2)
        days = [(r.site_id, r.window_from.date() + dt.timedelta(days=i)) for r in read_answers(spark, answers).collect() for i in range((r.window_to - r.window_from).days + 1)]
        assert len(days) == len(set(days))
        return {site: sorted(day.day for own, day in days if own == site) for site in (1, 2)}

    assert run("2024-11-04T11:00Z") == {1: [1, 2, 3], 2: [1, 2, 3]}
    assert run("2024-11-04T23:00Z") == {1: [1, 2, 3], 2: [1, 2, 3]}
    assert run("2024-11-07T00:00Z") == {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 5, 6]}
