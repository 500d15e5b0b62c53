"""Keep block statistics current while readings, however late, keep arriving.

The effective reading of every half hour is stored by day of its block. Each micro-batch is merged into
the days it touches, and these days' blocks are computed anew, so no reading comes too late, and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.operators import stats
from blockwise.session import materialize
from blockwise.sinks import partitioned

DAY = "from_day"
EFFECTIVE = ["site_id", "ts", "region_id", "kind", "intensity", "reading_id", "ingested_at", DAY]
#: Readings of a day that are compared in one task, about.
SHARE_ROWS = 250_000


def _with_day(df: DataFrame, block_hours: int, anchor: str) -> DataFrame:
    """The day that a reading's block starts on, so that a block never spreads over two partitions."""
    return stats.with_block(df, block_hours, anchor).withColumn(DAY, F.to_date("from_date")).drop("from_date", "to_date")


def stream_block_stats(
    readings: DataFrame, stats_path: str, effective_path: str, checkpoint: str,
    block_hours: int = 24, anchor: str = stats.DEFAULT_ANCHOR,
) -> None:
    """Take in all available readings: effective ones to ``effective_path``, their blocks to ``stats_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _with_day(stats.valid_readings(batch), block_hours, anchor).select(*EFFECTIVE)
        days = partitioned.partitions_of(new, DAY)
        if not days:
            return
        stored = partitioned.existing_table(batch.sparkSession, effective_path)
        rows = new if stored is None else new.unionByName(stored.filter(F.col(DAY).isin(days)).select(*EFFECTIVE))
        # A day's sites are dealt over as many tasks as its readings need; winners, files and blocks follow that.
        shares = -(-rows.count() // (len(days) * SHARE_ROWS))
        dealt = lambda df: df.withColumn("_share", F.pmod(F.xxhash64("site_id"), F.lit(shares))).repartition(len(days) * shares, DAY, "_share")
        effective = materialize(stats.reading_dedup(dealt(rows), (DAY, "_share")))
        partitioned.overwrite_partitions(effective.select(*EFFECTIVE), effective_path, DAY)
        blocks = stats.block_stats(effective, block_hours, anchor).withColumn(DAY, F.to_date("from_date"))
        partitioned.overwrite_partitions(dealt(blocks).drop("_share"), stats_path, DAY)

    q = readings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_block_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    return spark.read.parquet(stats_path).select(
        "site_id", "from_date", "to_date", "intensity_max", "intensity_average", "intensity_min", "n_readings"
    )
