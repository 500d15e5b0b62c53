"""Continuously merge landed daily responses into the block table and keep one alert row per run.

Both streams read the landing folder as files arrive and apply each micro-batch with
``foreachBatch``: the batch code is the batch jobs' code. Applying a batch twice leaves the same
table, so replaying the last batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators import merge, records
from blockwise.plans.responses import alerts_for_runs
from blockwise.session import materialize
from blockwise.schemas import BLOCK_COLUMNS, BLOCK_KEYS, BLOCK_VALUES
from blockwise.sinks import partitioned

ALERT_COLUMNS = ["site_id", "run_start", "from_date", "intensity_max", "intensity_index", "alert", "subject", "body"]


def _daily(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("job") == F.lit("daily"))


WINNER = ["_fetched_at", "_response_id", "_pos"]
DAY = "from_day"


def _with_day(df: DataFrame) -> DataFrame:
    """Partition column: the UTC day of ``from_date``, so that a micro-batch rewrites only the days it brings."""
    return df.withColumn(DAY, F.to_date("from_date"))


def seed_stream_target(blocks: DataFrame, target_path: str) -> None:
    """Store the block table for a stream: day partitions plus the delivery that set each row.

    Rows not yet set by a delivery carry NULL delivery columns, which any delivery beats.
    """
    rows = blocks.select(*BLOCK_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in zip(WINNER, ("timestamp", "bigint", "int"))])
    ordered = partitioned.clustered(_with_day(rows), DAY, "site_id", "from_date")
    ordered.write.mode("overwrite").partitionBy(DAY).parquet(target_path)


def merge_newer(spark: SparkSession, target_path: str, latest: DataFrame) -> None:
    """Upsert the batch's latest record per key where it is newer than the delivery already stored.

    Keeping the winning delivery with each row makes the result independent of the order in which
    files arrive and of replays: an older or repeated delivery never overwrites a newer one.
    """
    cand = _with_day(latest.select(
        *BLOCK_COLUMNS, F.col("fetched_at").alias("_fetched_at"), F.col("response_id").alias("_response_id"),
        F.col("pos").alias("_pos"),
    ))
    cand = materialize(cand)
    if cand.isEmpty():
        return
    target = partitioned.read_partitions(spark, target_path, DAY, partitioned.partitions_of(cand, DAY))
    stored = target.groupBy(*BLOCK_KEYS).agg(F.max(F.struct(*WINNER)).alias("_stored"))
    newer = cand.join(stored, BLOCK_KEYS, "left").filter(
        F.col("_stored").isNull() | F.col("_stored._fetched_at").isNull() | (F.struct(*WINNER) > F.col("_stored"))
    ).drop("_stored")
    newer = materialize(newer)
    if newer.isEmpty():
        return
    target = target.filter(F.col(DAY).isin(partitioned.partitions_of(newer, DAY)))
    merged = merge.merge_upsert(target, newer, BLOCK_KEYS, BLOCK_VALUES + WINNER)
    partitioned.replace_partitions(merged, target_path, DAY, "site_id", "from_date")


def read_stream_target(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).select(*BLOCK_COLUMNS)


def stream_upsert(stream: DataFrame, target_path: str, checkpoint: str, rejects_path: str) -> None:
    """Merge every micro-batch of landed responses into the table at ``target_path``.

    ``target_path`` must first be written with ``seed_stream_target``. Runs until everything
    available has been consumed (``availableNow``); a restart resumes from the checkpoint, and a
    replayed batch changes nothing. Rejects are written per batch id, so a replay rewrites them.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = materialize(records.parse_once(_daily(batch)))
        valid, rejects = records.split_classified(classified, store_valid=False)
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        latest = merge.pick_max(
            valid, BLOCK_KEYS, ["fetched_at", "response_id", "pos"], BLOCK_VALUES + ["fetched_at", "response_id", "pos"]
        )
        merge_newer(spark, target_path, latest)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_alerts(stream: DataFrame, alerts_path: str, checkpoint: str) -> None:
    """Keep one alert or all-clear row per ``(site_id, run_start)`` as responses land.

    A run's row is replaced only by a later usable response of the same run (greater fetch time,
    then response id), so retries update it and replays leave it as it is.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = records.valid_records(_daily(batch), dedupe=False)
        first = merge.pick_max(
            valid, ["site_id", "run_start"],
            [F.col("fetched_at"), F.col("response_id"), -F.unix_micros("from_date"), -F.col("pos")],
            ["response_id", "fetched_at", "from_date", "to_date", "intensity_max", "intensity_index"],
        )
        tagged = first.withColumnsRenamed({"fetched_at": "_fetched_at", "response_id": "_response_id"})
        rows = alerts_for_runs(tagged, carry=("_fetched_at", "_response_id")).withColumn(
            "run_month", F.date_format("run_start", "yyyy-MM")
        )
        rows = materialize(rows)
        if rows.isEmpty():
            return
        stored = partitioned.existing_table(spark, alerts_path)
        if stored is not None:
            months = partitioned.partitions_of(rows, "run_month")
            old = stored.filter(F.col("run_month").isin(months)).select(*rows.columns)
            rows = merge.pick_max(
                old.unionByName(rows), ["site_id", "run_start"], ["_fetched_at", "_response_id"],
                [c for c in rows.columns if c not in ("site_id", "run_start")],
            ).select(*rows.columns)
        rows = materialize(partitioned.clustered(rows, "run_month", "site_id", "run_start"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(alerts_path)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path).select(*ALERT_COLUMNS)
