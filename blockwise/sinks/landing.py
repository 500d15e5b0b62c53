"""Land raw inputs once into day-partitioned tables so later steps never refetch or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators.stats import READING_COLUMNS, reading_reason
from blockwise.sinks.partitioned import clustered, existing_table, partitions_of, tasks_for

#: Responses that one task sorts and writes, about; their bodies are long.
TASK_RESPONSES = 100_000


def _new_only(spark: SparkSession, batch: DataFrame, path: str, key: str, day: str) -> DataFrame:
    """Drop batch rows whose key is already stored; only the batch's day partitions are read."""
    stored = existing_table(spark, path)
    if stored is None:
        return batch
    seen = stored.filter(F.col(day).isin(partitions_of(batch, day))).select(key)
    return batch.join(seen, key, "left_anti")


def land_responses(responses: DataFrame, path: str) -> None:
    """Append each response once, as received, partitioned by ``fetch_day``; reruns add nothing."""
    spark = responses.sparkSession
    tasks = tasks_for(responses, TASK_RESPONSES)
    batch = responses.repartition(tasks, "response_id").dropDuplicates(["response_id"]).withColumn("fetch_day", F.to_date("fetched_at"))
    new = _new_only(spark, batch, path, "response_id", "fetch_day")
    clustered(new, "fetch_day", "site_id", tasks=tasks).write.mode("append").partitionBy("fetch_day").parquet(path)


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good readings (one per ``reading_id``, with ``day``) and quarantined ones with a reason."""
    reason = reading_reason(F.col("intensity"))
    good = readings.filter(reason.isNull()).dropDuplicates(["reading_id"]).select(
        *READING_COLUMNS, F.to_date("ts").alias("day")
    )
    bad = readings.filter(reason.isNotNull()).select(
        "reading_id", "site_id", "ts", "kind", "intensity", reason.alias("reason")
    ).dropDuplicates(["reading_id"])
    return good, bad


def ingest_readings(readings: DataFrame, path: str, quarantine_path: str) -> None:
    """Write good readings partitioned by measurement day and bad ones to quarantine; reruns add nothing."""
    spark = readings.sparkSession
    tasks = tasks_for(readings)
    # Dealt by id before copies collapse, so that a task sorts a bounded number of rows however many there
    # are. The range clustering then gives each task a contiguous slice of days, so a day gets a few files.
    good, bad = split_readings(readings.repartition(tasks, "reading_id"))
    new = _new_only(spark, good, path, "reading_id", "day")
    clustered(new, "day", "site_id", tasks=tasks).write.mode("append").partitionBy("day").parquet(path)
    stored = existing_table(spark, quarantine_path)
    if stored is not None:
        bad = bad.join(stored.select("reading_id"), "reading_id", "left_anti")
    bad.write.mode("append").parquet(quarantine_path)
