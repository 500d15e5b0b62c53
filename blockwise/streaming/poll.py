"""Poll the API as time passes: a stream of completed intervals, each asked for once.

The stream's offsets are the ends of intervals, so its checkpoint knows what has been asked for and a
restarted stream goes on from there. Only a batch that was cut off is asked again, and replaces its answers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from blockwise.functions.timefmt import DAY_SECONDS, utc
from blockwise.operators import ranges
from blockwise.session import ship_package


class CompletedIntervals(DataSource):
    """``spark.readStream.format("completed_intervals")``: the time that has passed since the last batch.

    Options: ``start`` (minute form), ``every_seconds`` (default one day) and ``until`` (minute form, default
    now). Each batch is one row from the end of the last interval seen to the end of the newest complete one.
    """

    @classmethod
    def name(cls) -> str:
        return "completed_intervals"

    def schema(self) -> str:
        return "range_start timestamp, range_end timestamp"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _IntervalReader(self.options)


class _IntervalReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.first = int(utc(options["start"]).timestamp())
        self.every = int(options.get("every_seconds", DAY_SECONDS))
        self.until = options.get("until")

    def initialOffset(self) -> dict:
        return {"end": self.first}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        now = utc(self.until) if self.until else dt.datetime.now(dt.timezone.utc)
        complete = (int(now.timestamp()) - self.first) // self.every * self.every + self.first
        end = {"end": max(start["end"], complete)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        at = lambda offset: dt.datetime.fromtimestamp(offset["end"], dt.timezone.utc)
        return iter([(at(start), at(end))] if start["end"] < end["end"] else [])


def poll_api(
    sites: DataFrame, ask: Callable[[DataFrame], DataFrame], base: str, endpoint: str, answers_path: str, checkpoint: str,
    start: str, until: str | None = None, span_days: int = 30, block_hours: int = 24,
) -> None:
    """Ask for every day completed since the last run and store the answers under ``answers_path``.

    ``sites`` has site_id and code. ``ask`` takes requests (site_id, window_from, window_to, url) and adds
    status, body and fetched_at, as ``sources.http.fetch`` does. Requests span at most ``span_days`` days.
    """
    spark = sites.sparkSession
    ship_package(spark)
    spark.dataSource.register(CompletedIntervals)
    stream = spark.readStream.format("completed_intervals").option("start", start)
    stream = (stream.option("until", until) if until else stream).load()

    def apply(batch: DataFrame, batch_id: int) -> None:
        for passed in batch.collect():  # one row at most
            asked = sites.select("site_id", "code", F.lit(passed.range_start).alias("range_start"), F.lit(passed.range_end).alias("range_end"))
            url = ranges.request_url(base, endpoint, F.col("window_from"), F.col("window_to"), F.lit(block_hours), F.col("code"))
            requests = ranges.request_windows(asked, span_days).select("site_id", "window_from", "window_to", url.alias("url"))
            ask(requests).write.mode("overwrite").parquet(f"{answers_path}/batch={batch_id}")

    stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    return spark.read.parquet(answers_path).drop("batch")
