"""Storage queries: each writes to a fresh folder under the shared folder and reads the result back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions.timefmt import format_minute, parse_timestamp
from blockwise.operators import merge, records
from blockwise.operators.ordinal import with_ordinal
from blockwise.plans.common import tables
from blockwise.schemas import BLOCK_COLUMNS, BLOCK_KEYS, BLOCK_VALUES
from blockwise.session import materialize, parallelism, run_dir
from blockwise.sinks import catalog, jdbc, landing, partitioned, snapshot, versions



def snapshot_order() -> list:
    """Snapshot rows are numbered in full column order, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in BLOCK_COLUMNS]


def workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh folder and catalog namespace for one run of one job."""
    return run_dir(spark, name), f"blockwise_{uuid.uuid4().hex[:12]}"


def blocks_snapshot(blocks: DataFrame, path: str) -> DataFrame:
    """Write ``blocks`` as a CSV snapshot in the export form and return it read back."""
    numbered = with_ordinal(blocks.select(*BLOCK_COLUMNS), snapshot_order())
    export = numbered.select(
        "ordinal", "site_id", format_minute(F.col("from_date")).alias("from"), format_minute(F.col("to_date")).alias("to"),
        *[F.col(c).cast("int").alias(c) for c in BLOCK_VALUES[:3]], "intensity_index",
    )
    snapshot.write_snapshot(export, path)
    return snapshot.read_snapshot(blocks.sparkSession, path)


def csv_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored blocks as a CSV snapshot and return it read back."""
    path, _ = workspace(spark, "csv-snapshot")
    return blocks_snapshot(tables(spark, data_dir, "intensity_blocks"), path)


def scan_snapshot(snap: DataFrame) -> DataFrame:
    """A snapshot read back into the typed block table form (ordinal dropped)."""
    return snap.select(
        "site_id", parse_timestamp(F.col("from")).alias("from_date"), parse_timestamp(F.col("to")).alias("to_date"),
        *[F.col(c).cast("smallint").alias(c) for c in BLOCK_VALUES[:3]], "intensity_index",
    )


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the stored blocks, then read the snapshot back as typed block rows."""
    path, _ = workspace(spark, "csv-scan")
    blocks_snapshot(tables(spark, data_dir, "intensity_blocks"), path)
    return scan_snapshot(snapshot.read_snapshot(spark, path))


def create_table(spark: SparkSession, data_dir: str, table: str = "intensity_blocks") -> DataFrame:
    """Create the block table and its staging table if absent; describe their columns."""
    tables(spark, data_dir, "intensity_blocks")
    path, ns = workspace(spark, "create-table")
    names = catalog.create_block_tables(spark, ns, path, table)
    catalog.create_block_tables(spark, ns, path, table)
    return catalog.describe_columns(spark, names)


def open_target(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """Create the job's tables and load the stored block table as it stands before the run."""
    path, ns = workspace(spark, name)
    target, stage = catalog.create_block_tables(spark, ns, path)
    catalog.seed_table(tables(spark, data_dir, "intensity_blocks"), target)
    return path, target, stage


def daily_batch_records(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    r = tables(spark, data_dir, "responses").filter(F.col("job") == F.lit("daily"))
    return records.valid_records(r, dedupe)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block table after appending every valid daily record (no duplicate check)."""
    _, target, _ = open_target(spark, data_dir, "append-load")
    catalog.append_load(daily_batch_records(spark, data_dir).select(*BLOCK_COLUMNS), target)
    return spark.table(target)


def stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after reloading it with the latest daily value of each block."""
    _, _, stage = open_target(spark, data_dir, "stage-reload")
    batch = merge.latest_per_key(daily_batch_records(spark, data_dir, dedupe=False))
    catalog.stage_reload(batch, stage)
    return spark.table(stage)


def jdbc_sink(spark: SparkSession, data_dir: str, mode: str = "overwrite", batch_size: int = 1000) -> DataFrame:
    """Write the stored blocks to a database table in batches and read the table back.

    Uses an embedded Derby database in the run's folder, which only this JVM can open; a cluster
    passes the URL of a shared database instead.
    """
    path, _ = workspace(spark, "jdbc")
    url = f"jdbc:derby:{path}/derby;create=true"
    blocks = tables(spark, data_dir, "intensity_blocks")
    jdbc.jdbc_sink(blocks, url, "INTENSITY_BLOCKS", mode=mode, batch_size=batch_size)
    back = jdbc.read_table(spark, url, "INTENSITY_BLOCKS", "site_id", parallelism(blocks))
    return back.select(
        F.col("site_id").cast("bigint"), "from_date", "to_date",
        *[F.col(c).cast("smallint").alias(c) for c in BLOCK_VALUES[:3]], "intensity_index",
    )


def jdbc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily runs' latest block values into a database table with one ``MERGE``.

    The stored blocks are first written to the database table; the batch is staged there and
    merged by the database. Uses an embedded Derby database in the run's folder, like ``jdbc_sink``.
    """
    path, _ = workspace(spark, "jdbc-merge")
    url = f"jdbc:derby:{path}/derby;create=true"
    jdbc.jdbc_sink(tables(spark, data_dir, "intensity_blocks"), url, "INTENSITY_BLOCKS", mode="overwrite")
    batch = merge.latest_per_key(daily_batch_records(spark, data_dir, dedupe=False))
    jdbc.jdbc_merge(batch, url, "INTENSITY_BLOCKS", BLOCK_KEYS, BLOCK_VALUES)
    back = jdbc.read_table(spark, url, "INTENSITY_BLOCKS", "site_id", parallelism(batch))
    return back.select(
        F.col("site_id").cast("bigint"), "from_date", "to_date",
        *[F.col(c).cast("smallint").alias(c) for c in BLOCK_VALUES[:3]], "intensity_index",
    )


def merge_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-partitioned block table after merging the latest daily values, touched months only."""
    path, _ = workspace(spark, "merge-sink")
    table = versions.MonthTable(spark, f"{path}/intensity_blocks")
    table.replace(tables(spark, data_dir, "intensity_blocks"))
    table.merge(materialize(merge.latest_per_key(daily_batch_records(spark, data_dir, dedupe=False)).select(*BLOCK_COLUMNS)))
    return table.read()


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block table stored in files sorted by block end, read back."""
    path, _ = workspace(spark, "sorted")
    out = partitioned.sorted_write(tables(spark, data_dir, "intensity_blocks"), path)
    return out.select(*BLOCK_COLUMNS)


def response_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses landed once each into a table partitioned by fetch day."""
    path, _ = workspace(spark, "landing")
    landing.land_responses(tables(spark, data_dir, "responses"), path)
    return spark.read.parquet(path).select(
        "response_id", "site_id", "job", "url", "run_start", "fetched_at", "block_hours", "status", "body", "fetch_day"
    )


def reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good readings once each, partitioned by measurement day; bad ones quarantined."""
    path, _ = workspace(spark, "readings")
    landing.ingest_readings(tables(spark, data_dir, "readings"), f"{path}/readings", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/readings").select(
        "reading_id", "site_id", "region_id", "ts", "kind", "intensity", "ingested_at", "source", "day"
    )
