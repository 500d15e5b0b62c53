"""Month-partitioned block storage with upserts that rewrite only the months a batch touches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blockwise.operators.merge import merge_upsert
from blockwise.schemas import BLOCK_COLUMNS
from blockwise.session import materialize, parallelism

MONTH = "from_month"
#: Narrow rows that one task sorts and writes, about.
TASK_ROWS = 1_000_000


def with_month(df: DataFrame) -> DataFrame:
    """Partition column: the UTC month of ``from_date``; a key never changes month, so rows never move."""
    return df.withColumn(MONTH, F.date_format("from_date", "yyyy-MM"))


def tasks_for(df: DataFrame, task_rows: int | None = None) -> int:
    """Tasks for a shuffle of ``df``: more than the session's where each would get over ``task_rows`` (``TASK_ROWS``).

    Counts ``df``, so pass stored rows.
    """
    return max(parallelism(df), -(-df.count() // (task_rows or TASK_ROWS)))


def clustered(df: DataFrame, partition: str, *within: str, tasks: int | None = None) -> DataFrame:
    """Range-partition rows on the partition column and then ``within`` columns.

    Each task receives a contiguous slice, so it writes few partition folders, and a large month
    is split over many tasks instead of landing in one.
    """
    return df.repartitionByRange(tasks or parallelism(df), partition, *within)


def partitions_of(batch: DataFrame, partition: str) -> list:
    """Distinct partition values of a batch (months or days: a list bounded by the calendar)."""
    return [r[0] for r in batch.select(partition).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, partition: str, values: list) -> DataFrame:
    """The stored rows of the given partitions only; the filter prunes folders at planning time."""
    return spark.read.parquet(path).filter(F.col(partition).isin(values))


def write_months(df: DataFrame, path: str) -> None:
    """Write block rows as a table partitioned by month, replacing whatever is at ``path``."""
    rows = clustered(with_month(df.select(*BLOCK_COLUMNS)), MONTH, "site_id", "from_date")
    rows.write.mode("overwrite").partitionBy(MONTH).parquet(path)


def merge_months(spark: SparkSession, path: str, batch: DataFrame, batch_is_stored: bool = False) -> DataFrame:
    """Upsert ``batch`` (one row per key) into the month-partitioned table at ``path``.

    Only months present in the batch are read (their values filter the scan, so other month
    folders are never listed or opened) and rewritten (dynamic partition overwrite); other months
    keep their files.
    The batch is checkpointed once, since the merge reads it several times (unless
    ``batch_is_stored`` says it already is a stored table, such as a staging table); the merged months are
    checkpointed too, so the write never reads the files it replaces. A failed write leaves the
    earlier files in place.
    """
    b = with_month(batch.select(*BLOCK_COLUMNS))
    if not batch_is_stored:
        b = materialize(b)
    empty = existing_table(spark, path) is None
    target = b.limit(0) if empty else read_partitions(spark, path, MONTH, partitions_of(b, MONTH))
    replace_partitions(merge_upsert(target, b), path, MONTH, "site_id", "from_date")
    return spark.read.schema(b.schema).parquet(path).select(*BLOCK_COLUMNS)


def replace_partitions(rows: DataFrame, path: str, partition: str, *within: str) -> DataFrame:
    """Replace the partitions that ``rows`` hold and keep the others; returns the stored rows.

    The rows are checkpointed first, so they may be computed from the files that they replace.
    """
    rows = materialize(clustered(rows, partition, *within))
    overwrite_partitions(rows, path, partition)
    return rows


def overwrite_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Write ``rows``, which must not be computed from the table, in place of the partitions that they hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def months_on_disk(path: str) -> dict[str, list[str]]:
    """Files of each month partition of a local table, for checking which months were rewritten."""
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith(MONTH + "="):
            out[d.split("=", 1)[1]] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def sorted_write(df: DataFrame, path: str, sort_key: str = "to_date", partitions: int | None = None) -> DataFrame:
    """Store rows range-partitioned and sorted by ``sort_key``.

    Every file holds one contiguous key range in order, so Parquet min/max statistics let a time
    range read skip most files and row groups. ``site_id`` is a secondary range key so that the
    many blocks sharing one end time can spread over several files.
    """
    n = partitions or parallelism(df)
    df.repartitionByRange(n, sort_key, "site_id").sortWithinPartitions(sort_key, "site_id").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition: str) -> None:
    """Replace rows of the table at ``path`` whose key is in ``batch`` and add the new keys.

    ``batch`` holds one row per key and the full row, including the ``partition`` column; only the
    partitions present in the batch are read and rewritten. The first call creates the table.
    The batch is read several times: pass stored or checkpointed rows.
    """
    stored = existing_table(spark, path)
    values = [c for c in batch.columns if c not in keys and c != partition]
    if stored is None:
        merged = batch
    else:
        target = read_partitions(spark, path, partition, partitions_of(batch, partition)).select(*batch.columns)
        merged = merge_upsert(target, batch, keys, values)
    replace_partitions(merged, path, partition, *keys)
