"""Queries over landed API responses: parsing, validation, rejects and latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions import alerts
from blockwise.functions.timefmt import parse_timestamp
from blockwise.operators import merge, quality, records, stats
from blockwise.operators.ordinal import with_ordinal
from blockwise.plans.common import tables
from blockwise.schemas import BLOCK_COLUMNS, BLOCK_KEYS, BLOCK_VALUES
from blockwise.session import materialize


def _responses(spark: SparkSession, data_dir: str, jobs: tuple[str, ...] | None = None) -> DataFrame:
    r = tables(spark, data_dir, "responses")
    return r if jobs is None else r.filter(F.col("job").isin(list(jobs)))


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block record of each successful response, each response once."""
    return records.unwrap_envelope(_responses(spark, data_dir))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested block records flattened to path-named columns (dots written as underscores)."""
    nested = records.nest_records(records.raw_records(_responses(spark, data_dir)))
    return records.dots_to_underscores(records.flatten_records(nested))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records with the API names mapped to the table's column names."""
    nested = records.nest_records(records.raw_records(_responses(spark, data_dir)))
    return records.rename_columns(records.flatten_records(nested))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records in the declared types; rejected ones are in ``response_quarantine``."""
    v = records.valid_records(_responses(spark, data_dir))
    return v.select(
        "response_id", "pos", "site_id", "fetched_at", "from_date", "to_date",
        "intensity_max", "intensity_average", "intensity_min", "intensity_index",
    )


def split_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response once, with whether it succeeded and the error text if not."""
    return records.split_responses(_responses(spark, data_dir))


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses whose body is not JSON or has no data array."""
    return records.reject_malformed(_responses(spark, data_dir))


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected response and record with one reason each."""
    return records.response_quarantine(_responses(spark, data_dir))


def parse_timestamp_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text of the records with its UTC instant (NULL if not an API form)."""
    r = records.raw_records(_responses(spark, data_dir), dedupe=False)
    texts = r.select(F.explode(F.array("from", "to")).alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_timestamp(F.col("text")).alias("ts"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records of every backfill and extract fetch as landed, concatenated by name."""
    batches = []
    for job in ("backfill", "extract"):
        raw = records.raw_records(_responses(spark, data_dir, (job,)), dedupe=False)
        flat = records.flatten_records(records.nest_records(raw))
        batches.append(records.dots_to_underscores(flat))
    return records.union_batches(batches)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers all records from 0 in fetch order: responses by fetch time and id, records by position."""
    r = records.raw_records(_responses(spark, data_dir)).select("response_id", "pos", "fetched_at")
    return with_ordinal(r, ["fetched_at", "response_id", "pos"]).select("response_id", "pos", "ordinal")


def daily_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_records(_responses(spark, data_dir, ("daily",)), dedupe=False)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent delivery of each block among the daily runs' valid records."""
    latest = merge.latest_per_key(daily_valid(spark, data_dir))
    return latest.select(*BLOCK_COLUMNS, "response_id", "fetched_at")


def first_block_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first block of each daily run, from its latest usable response."""
    f = merge.first_block_per_run(daily_valid(spark, data_dir))
    return f.select("site_id", "run_start", "response_id", "from_date", "to_date", "intensity_max", "intensity_index")


def alerts_for_runs(
    first: DataFrame, limit: int = alerts.DEFAULT_LIMIT, labels=alerts.DEFAULT_LABELS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Alert flag, subject and body of each run's first block (plus any ``carry`` columns)."""
    alert = alerts.threshold_alert(F.col("intensity_max"), F.col("intensity_index"), limit, labels)
    return first.select(
        "site_id", "run_start", "from_date", "intensity_max", "intensity_index", alert.alias("alert"),
        alerts.alert_subject(alert, F.col("from_date")).alias("subject"),
        alerts.alert_body(F.col("intensity_max"), F.col("intensity_index")).alias("body"),
        *carry,
    )


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert or all-clear message for each daily run from its first block."""
    return alerts_for_runs(merge.first_block_per_run(daily_valid(spark, data_dir)))


def latest_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered value of every block over all jobs."""
    return merge.latest_per_key(records.valid_records(_responses(spark, data_dir), dedupe=False))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored block table after upserting the latest delivered value of every block."""
    target = tables(spark, data_dir, "intensity_blocks")
    # The batch feeds the size check, the update join and the insert check: parse the bodies once.
    return merge.merge_upsert(target, materialize(latest_all_jobs(spark, data_dir)))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocks whose latest delivered values differ, old and new side by side."""
    stored = tables(spark, data_dir, "intensity_blocks")
    return quality.revision_diff(stored, latest_all_jobs(spark, data_dir))


def reconcile_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our daily statistics from readings against the upstream service's latest daily values."""
    ours = stats.reading_blocks(tables(spark, data_dir, "readings"))
    up = quality.daily_rows(latest_all_jobs(spark, data_dir))
    o = ours.select(
        "site_id", "from_date", F.col("intensity_max").alias("our_max"),
        F.col("intensity_average").alias("our_average"), F.col("intensity_min").alias("our_min"),
    )
    u = up.select(
        "site_id", "from_date", F.col("intensity_max").alias("upstream_max"),
        F.col("intensity_average").alias("upstream_average"), F.col("intensity_min").alias("upstream_min"),
    )
    j = o.join(u, ["site_id", "from_date"], "full_outer")
    return j.select(
        "site_id", "from_date", "our_max", "our_average", "our_min", "upstream_max", "upstream_average", "upstream_min",
        (F.col("upstream_average").cast("int") - F.col("our_average")).alias("diff_average"),
    )


def block_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each block's delivered values, with the time from and until which it was the latest."""
    return merge.versions(records.valid_records(_responses(spark, data_dir), dedupe=False))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each daily load marked successful.

    ``no_response``, ``no_record`` (no valid record of the interval), ``not_stored``, ``differs`` (no
    stored row has the delivered values) or ``stored``.
    """
    runs, stored = tables(spark, data_dir, "load_runs", "intensity_blocks")
    interval = ["site_id", "interval_start", "interval_end"]
    loads = runs.filter(F.col("state") == "success").select(*interval).distinct()
    daily = _responses(spark, data_dir, ("daily",))
    answered = daily.select("site_id", F.col("run_start").alias("interval_start"), F.lit(True).alias("answered")).distinct()
    own = daily_valid(spark, data_dir).filter(F.col("run_start") == F.col("from_date"))
    names = {"from_date": "interval_start", "to_date": "interval_end"}
    delivered = merge.latest_per_key(own).select(*BLOCK_KEYS, F.struct(*BLOCK_VALUES).alias("delivered")).withColumnsRenamed(names)
    kept = stored.groupBy(*BLOCK_KEYS).agg(F.collect_set(F.struct(*BLOCK_VALUES)).alias("kept")).withColumnsRenamed(names)
    found = loads.join(answered, ["site_id", "interval_start"], "left").join(delivered, interval, "left").join(kept, interval, "left")
    same = F.exists("kept", lambda row: row.eqNullSafe(F.col("delivered")))
    return found.select(
        *interval,
        F.when(F.col("answered").isNull(), "no_response").when(F.col("delivered").isNull(), "no_record")
        .when(F.col("kept").isNull(), "not_stored").when(~same, "differs").otherwise("stored").alias("outcome"),
    )
