"""End-to-end jobs: daily load, standalone upsert, backfills, extract, dimension load, catch-up.

Each job runs all of its intervals in one plan instead of one interval at a time: the latest
delivery of each key wins, which is what applying the runs in order would leave behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions.timefmt import snap_day_bounds, ts_lit, utc
from blockwise.operators import merge, quality, ranges, records, stats
from blockwise.operators.dimension import pages_to_feed
from blockwise.operators.ordinal import with_ordinal
from blockwise.plans import storage
from blockwise.plans.common import tables
from blockwise.plans.responses import alerts_for_runs, latest_all_jobs
from blockwise.plans.runs import API_BASE, API_ENDPOINT, DEFAULT_END, DEFAULT_START
from blockwise.schemas import BEER_ATTRS, BEER_DIM, BLOCK_COLUMNS, BLOCK_KEYS, BLOCK_VALUES, BLOCKS, LOAD_RUNS
from blockwise.session import materialize, use_utc
from blockwise.sinks import catalog, landing, partitioned, snapshot, versions


class BlockStore:
    """A lasting block table stored by month, and what its loads keep beside it.

    Opens ``database.table`` and its staging table under ``path``, or creates them. The folder also
    holds rejected input, alerts, landed answers and the history of loaded intervals.
    """

    def __init__(self, spark: SparkSession, path: str, database: str, table: str = "intensity_blocks"):
        use_utc(spark)
        self.spark, self.path = spark, path
        self.target, self.stage = catalog.create_block_tables(spark, database, path, table, month_partitioned=True)
        self.months = versions.MonthTable(spark, f"{path}/{table}")

    @classmethod
    def copy_of(cls, blocks: DataFrame, name: str) -> BlockStore:
        """A new store that starts with the rows of ``blocks``, for loads that must leave these alone."""
        store = cls(blocks.sparkSession, *storage.workspace(blocks.sparkSession, name))
        store.months.replace(blocks)
        store.register()
        return store

    def register(self) -> None:
        """Point the catalog's partitions to the folders that count, for users who read the table by name."""
        months = self.months.folders()
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.target}").collect()}
        for month, folder in months.items():
            part = f"PARTITION ({partitioned.MONTH} = '{month}')"
            change = f"{part} SET LOCATION" if month in known else f"ADD {part} LOCATION"
            self.spark.sql(f"ALTER TABLE {self.target} {change} '{folder}'")
        for month in known - set(months):
            self.spark.sql(f"ALTER TABLE {self.target} DROP PARTITION ({partitioned.MONTH} = '{month}')")
        self.spark.catalog.refreshTable(self.target)

    def history(self) -> DataFrame:
        """Attempts to load each interval, in the form of the run history; none for a new store."""
        return self.spark.read.schema(LOAD_RUNS).parquet(self._history())

    def _history(self) -> str:
        path = f"{self.path}/load_runs"
        if partitioned.existing_table(self.spark, path) is None:
            self.spark.createDataFrame([], LOAD_RUNS).write.mode("append").parquet(path)
        return path

    def record(self, loaded: DataFrame) -> None:
        """Add a successful attempt for each interval (site_id, interval_start, interval_end) of ``loaded``."""
        before = self.history()
        last = before.agg(F.max("run_id")).first()[0] or 0
        tries = before.groupBy("site_id", "interval_start").agg(F.max("try_number").alias("tries"))
        done = loaded.join(tries, ["site_id", "interval_start"], "left").select(
            (F.lit(last + 1) + F.monotonically_increasing_id()).alias("run_id"), "site_id", "interval_start", "interval_end",
            F.lit("success").alias("state"), (F.coalesce("tries", F.lit(0)) + 1).alias("try_number"),
            F.current_timestamp().alias("started_at"), F.current_timestamp().alias("finished_at"),
        )
        materialize(done).write.mode("append").parquet(self._history())

    def parse(self, responses: DataFrame, snapshot_path: str | None = None) -> DataFrame:
        """Parse bodies once, write every reject with its reason, return the valid records.

        The classified responses (parsed record arrays, no body text) are checkpointed; rejects,
        records and the optional raw-record snapshot are read from them without parsing again.
        """
        classified = materialize(records.parse_once(responses))
        if snapshot_path:
            record_snapshot(records.records_of(classified), snapshot_path)
        valid, rejects = records.split_classified(classified)
        rejects.write.mode("append").parquet(f"{self.path}/rejects")
        return valid

    def stage_and_merge(self, batch: DataFrame) -> DataFrame:
        """Reload the staging table with ``batch`` and merge it into the target in one commit.

        A batch with a repeated or NULL key is refused before anything is merged, and a write that fails
        leaves all rows as they were.
        """
        catalog.stage_reload(batch, self.stage)
        staged = self.spark.table(self.stage)
        if wrong := merge.require_unique(staged, BLOCK_KEYS).take(3):
            raise ValueError(f"The batch has repeated or NULL keys, such as {[tuple(r) for r in wrong]}")
        self.months.merge(staged)
        self.register()
        return self.table()

    def table(self) -> DataFrame:
        return self.months.read()


def _jobs(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return tables(spark, data_dir, "responses").filter(F.col("job") == F.lit(job))


def load_responses(
    store: BlockStore, responses: DataFrame, alerts_path: str | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Rejects out, latest valid value per key staged and merged, one alert row per run."""
    valid = store.parse(responses, snapshot_path)
    if alerts_path:
        alerts_for_runs(merge.first_block_per_run(valid)).write.mode("overwrite").parquet(alerts_path)
    return store.stage_and_merge(merge.latest_per_key(valid))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every daily run's blocks into the block table by keyed upsert and record its alert."""
    store = BlockStore.copy_of(tables(spark, data_dir, "intensity_blocks"), "daily-load")
    load_responses(store, _jobs(spark, data_dir, "daily"), f"{store.path}/alerts")
    return store.table()


def retract_load(spark: SparkSession, data_dir: str, since: str = "2024-12-23T00:00Z", until: str = "2024-12-27T00:00Z") -> DataFrame:
    """The block table after the daily load, without what the responses fetched from ``since`` to ``until`` brought."""
    store = BlockStore.copy_of(tables(spark, data_dir, "intensity_blocks"), "retract")
    valid = store.parse(_jobs(spark, data_dir, "daily"))
    valid.write.parquet(f"{store.path}/delivered")
    store.stage_and_merge(merge.latest_per_key(valid))
    take_back(store, since, until)
    return store.table()


def take_back(store: BlockStore, since: str, until: str, before: int = 1) -> None:
    """Undo what the store's deliveries fetched from ``since`` to ``until`` did; doing so twice changes nothing.

    Reads the valid records kept beside the table (``delivered``); ``before`` is the table's version before
    the first of them was merged.
    """
    delivered = store.spark.read.parquet(f"{store.path}/delivered")
    taken = F.col("fetched_at").between(ts_lit(since), ts_lit(until)) & (F.col("fetched_at") < ts_lit(until))
    versions.retract(store.months, delivered.filter(taken), merge.latest_per_key(delivered.filter(~taken)), before)
    store.register()


def last_day_upsert(spark: SparkSession, data_dir: str, as_of: str = "2025-01-15T12:00Z") -> DataFrame:
    """Upsert yesterday's and today's blocks for one as-of time (the run starting yesterday 00:00)."""
    a = utc(as_of)
    run_start = int(a.timestamp()) // 86_400 * 86_400 - 86_400
    store = BlockStore.copy_of(tables(spark, data_dir, "intensity_blocks"), "last-day")
    run = _jobs(spark, data_dir, "daily").filter(F.col("run_start") == F.timestamp_seconds(F.lit(run_start)))
    load_responses(store, run)
    return store.table()


def record_snapshot(raw: DataFrame, path: str) -> DataFrame:
    """Write fetched records as received to a CSV snapshot numbered in fetch order; read it back."""
    numbered = with_ordinal(raw, ["fetched_at", "response_id", "pos"])
    export = numbered.select(
        "ordinal", "site_id", "from", "to",
        *[F.col(c).try_cast("int").alias(f"intensity_{c}") for c in ("max", "average", "min")],
        F.col("index").alias("intensity_index"),
    )
    snapshot.write_snapshot(export, path)
    return snapshot.read_snapshot(raw.sparkSession, path)


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all 4-hour block records of the extract runs as one CSV snapshot, read back."""
    path, _ = storage.workspace(spark, "extract")
    return record_snapshot(records.raw_records(_jobs(spark, data_dir, "extract")), f"{path}/snapshot")


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the block table by appending every valid backfill record; save the raw snapshot."""
    path, ns = storage.workspace(spark, "backfill")
    classified = materialize(records.parse_once(_jobs(spark, data_dir, "backfill")))
    raw = records.records_of(classified)
    record_snapshot(raw, f"{path}/snapshot")
    checked = records.check_records(raw)
    records.response_rejects(classified).unionByName(
        checked.filter(F.col("reason").isNotNull()).select("response_id", "pos", "site_id", "reason")
    ).write.mode("append").parquet(f"{path}/rejects")
    target, _ = catalog.create_block_tables(spark, ns, path)
    catalog.seed_table(tables(spark, data_dir, "intensity_blocks"), target)
    catalog.append_load(records.conform_checked(checked).select(*BLOCK_COLUMNS), target)
    return spark.table(target)


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerunnable backfill: merge the latest backfill value of each key instead of appending."""
    store = BlockStore.copy_of(tables(spark, data_dir, "intensity_blocks"), "backfill-merge")
    load_responses(store, _jobs(spark, data_dir, "backfill"), snapshot_path=f"{store.path}/snapshot")
    return store.table()


def reading_block_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily block statistics and band labels from readings, upserted into the block table."""
    readings, bands = tables(spark, data_dir, "readings", "bands")
    blocks = stats.band_classify(stats.reading_blocks(readings), bands)
    batch = blocks.select(
        "site_id", "from_date", "to_date",
        *[F.col(c).cast("smallint").alias(c) for c in ("intensity_max", "intensity_average", "intensity_min")],
        F.col("band_label").alias("intensity_index"),
    )
    store = BlockStore.copy_of(tables(spark, data_dir, "intensity_blocks"), "reading-blocks")
    store.stage_and_merge(batch)
    return store.table()


def catchup_load(spark: SparkSession, data_dir: str, end: str = DEFAULT_END, start: str = DEFAULT_START) -> DataFrame:
    """Load every interval without a successful run into a copy of the block table."""
    sites, runs, blocks = tables(spark, data_dir, "sites", "load_runs", "intensity_blocks")
    store = BlockStore.copy_of(blocks, "catchup")
    runs.write.parquet(f"{store.path}/load_runs")
    catch_up(store, sites, _jobs(spark, data_dir, "daily"), start, end)
    return store.table()


def catch_up(store: BlockStore, sites: DataFrame, responses: DataFrame, start: str, end: str) -> None:
    """Load every interval that the store has not loaded, later intervals winning, and record them.

    Intervals that delivered no valid record stay pending; a second call finds nothing new to load.
    The table's months are merged one after another, and an interval is recorded once the last month
    it has blocks in is stored, so a failed write keeps what was loaded before it.
    """
    pending = materialize(ranges.pending_intervals(ranges.interval_table(sites, start, end), store.history()))
    resp = responses.join(
        pending.select("site_id", F.col("interval_start").alias("run_start")), ["site_id", "run_start"], "left_semi"
    )
    valid = partitioned.with_month(store.parse(resp))
    latest = materialize(partitioned.with_month(merge.latest_per_key(valid)))
    loaded = valid.groupBy("site_id", F.col("run_start").alias("interval_start")).agg(F.max(partitioned.MONTH).alias("last_month"))
    loaded = materialize(loaded.join(pending, ["site_id", "interval_start"]))
    for month in sorted(partitioned.partitions_of(latest, partitioned.MONTH)):
        store.stage_and_merge(latest.filter(F.col(partitioned.MONTH) == month))
        store.record(loaded.filter(F.col("last_month") == month))


def load_from_api(
    store: BlockStore, sites: DataFrame, ask: Callable[[DataFrame, int], DataFrame],
    start: str = DEFAULT_START, end: str = DEFAULT_END, attempts: int = 4, block: int = 24,
) -> DataFrame:
    """The whole daily job: request, land, check, merge, alert and record what is not loaded yet.

    ``ask(requests, attempt)`` adds ``status``, ``body`` and ``fetched_at`` to requests with a ``url``,
    as ``lambda requests, _: http.fetch(requests, transport)`` does. An interval whose answer holds no
    valid record is asked for again; after ``attempts`` it stays pending for the next run. Where
    intervals overlap, the later one's values count.
    """
    frm, to = snap_day_bounds(F.col("interval_start"), F.col("interval_end"))
    url = ranges.request_url(API_BASE, API_ENDPOINT, frm, to, F.lit(block), F.col("code")).alias("url")
    pending = ranges.pending_intervals(ranges.interval_table(sites, start, end), store.history())
    pending = materialize(pending.join(sites.select("site_id", "code"), "site_id").select("site_id", "interval_start", "interval_end", url))
    run, found = uuid.uuid4().hex, []
    left = pending.select("site_id", F.col("interval_start").alias("run_start"), "url")
    for attempt in range(1, attempts + 1):
        answers = materialize(ask(left, attempt).select(
            F.xxhash64(F.lit(run), F.lit(attempt), "site_id", "run_start").alias("response_id"), "site_id", F.lit("daily").alias("job"),
            "url", "run_start", "fetched_at", F.lit(block).alias("block_hours"), "status", "body"))
        landing.land_responses(answers, f"{store.path}/landed")
        found.append(store.parse(answers))
        left = materialize(left.join(found[-1].select("site_id", "run_start").distinct(), ["site_id", "run_start"], "left_anti"))
        if left.isEmpty():
            break
    valid = records.union_batches(found)
    store.stage_and_merge(merge.pick_max(valid, BLOCK_KEYS, ["run_start", "pos"], BLOCK_VALUES))
    alerts_for_runs(merge.first_block_per_run(valid)).write.mode("append").parquet(f"{store.path}/alerts")
    loaded = valid.select("site_id", F.col("run_start").alias("interval_start")).distinct()
    store.record(loaded.join(pending.drop("url"), ["site_id", "interval_start"]))
    return store.table()


def backfill_from_api(
    store: BlockStore, sites: DataFrame, ask: Callable[[DataFrame], DataFrame], start: str = DEFAULT_START, end: str = DEFAULT_END,
    span_days: int = 30, block: int = 24,
) -> DataFrame:
    """Backfill the table although some days make requests fail: such days cost only themselves.

    ``ask(requests)`` adds ``status``, ``body`` and ``fetched_at`` to requests with a ``url``. A window of
    days that fails is halved and its halves are asked for, until single days fail; those are written beside
    the table (``failed_days``) with a reason. Answered days are not asked for again. The fetched records are
    also saved as a CSV snapshot, and all are merged in one commit.
    """
    ranges_of = sites.select("site_id", "code", ts_lit(start).alias("range_start"), ts_lit(end).alias("range_end"))
    windows = ranges.request_windows(ranges_of, span_days)
    first, last = F.to_date("window_from"), F.to_date("window_to")
    left = materialize(windows.select("site_id", "code", first.alias("first"), (F.datediff(last, first) + 1).alias("days")))
    answered, failed, run = [], [], uuid.uuid4().hex
    while not left.isEmpty():
        frm, to = snap_day_bounds(F.to_timestamp("first"), F.to_timestamp(F.date_add("first", F.col("days") - 1)))
        answers = materialize(ask(left.withColumn("url", ranges.request_url(API_BASE, API_ENDPOINT, frm, to, F.lit(block), F.col("code")))))
        good = F.coalesce(F.col("status") == 200, F.lit(False))
        answered.append(answers.filter(good))
        bad = answers.filter(~good)
        reason = F.coalesce(F.concat(F.lit("status "), F.col("status").cast("string")), F.lit("no answer"))
        failed.append(bad.filter("days = 1").select("site_id", F.col("first").alias("day"), reason.alias("reason")))
        half = F.floor(F.col("days") / 2).cast("int")
        halves = F.array(F.struct("first", half.alias("days")), F.struct(F.date_add("first", half).alias("first"), (F.col("days") - half).alias("days")))
        left = materialize(bad.filter("days > 1").select("site_id", "code", F.inline(halves)))
    if not answered:
        return store.table()
    records.union_batches(failed).write.mode("append").parquet(f"{store.path}/failed_days")
    responses = records.union_batches(answered).select(
        F.xxhash64(F.lit(run), "site_id", "first").alias("response_id"), "site_id", F.lit("backfill").alias("job"), "url",
        F.to_timestamp("first").alias("run_start"), "fetched_at", F.lit(block).alias("block_hours"), "status", "body")
    store.stage_and_merge(merge.latest_per_key(store.parse(responses, f"{store.path}/snapshot-{run[:12]}")))
    return store.table()


def block_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored block table with one possible row per key; what can't be repaired goes to quarantine."""
    blocks = tables(spark, data_dir, "intensity_blocks")
    path, _ = storage.workspace(spark, "repair")
    repaired = materialize(quality.repair_blocks(blocks, latest_all_jobs(spark, data_dir)))
    lost = repaired.filter(F.col("reason").isNotNull()).select(*BLOCK_KEYS, "reason")
    blocks.join(lost, BLOCK_KEYS).write.parquet(f"{path}/quarantine")
    partitioned.write_months(repaired.filter(F.col("reason").isNull()), f"{path}/intensity_blocks")
    return spark.read.schema(BLOCKS).parquet(f"{path}/intensity_blocks").select(*BLOCK_COLUMNS)


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetched pages into the dimension, each merged with the clock at its fetch time.

    Replaying pages in order leaves, for each fetched id: name, style and brand of its last page
    and ``updated_at`` = that page's time; for an id new to the dimension, the other attributes and
    ``created_at`` of its first page. Both pages are found by one partial aggregation per id, so the
    replay is one set-based merge instead of one merge per page. The staged pages and the new
    dimension are written in one commit each.
    """
    feed, dim = tables(spark, data_dir, "beer_feed", "beer_dim")
    path, _ = storage.workspace(spark, "dimension")
    feed.write.mode("overwrite").parquet(f"{path}/staged_pages")
    staged = spark.read.parquet(f"{path}/staged_pages")
    replay_pages(dim, staged, F.xxhash64(*BEER_ATTRS)).write.mode("overwrite").parquet(f"{path}/beer_dim")
    return spark.read.parquet(f"{path}/beer_dim")


def load_dimension(pages: DataFrame, path: str) -> DataFrame:
    """Upsert fetched pages (``status``, ``body``, ``fetched_at``) into the lasting dimension under ``path``.

    The dimension and its staging table are created if absent. Within a page an id's last record counts.
    """
    spark = pages.sparkSession
    pages_to_feed(pages).write.mode("overwrite").parquet(f"{path}/staged_pages")
    dim = versions.VersionedTable(spark, f"{path}/beer_dim", BEER_DIM)
    return dim.replace(replay_pages(dim.read(), spark.read.parquet(f"{path}/staged_pages"), F.col("pos")))


def replay_pages(dim: DataFrame, staged: DataFrame, tie: Column) -> DataFrame:
    """The dimension after merging each page in order of its fetch time; ``tie`` orders an id's records in one page."""
    pages = staged.groupBy("id").agg(
        F.min(F.struct(F.col("fetched_at").alias("_f"), (-tie).alias("_t"), *[F.col(c) for c in BEER_ATTRS])).alias("_first"),
        F.max(F.struct(F.col("fetched_at").alias("_f"), tie.alias("_t"), *[F.col(c) for c in BEER_ATTRS])).alias("_last"),
    )
    updates = ("name", "style", "brand")
    d = dim.select("id", *[F.col(c).alias(f"_d_{c}") for c in (*BEER_ATTRS, "created_at", "updated_at")], F.lit(True).alias("_in_d"))
    j = d.join(pages, "id", "full_outer")
    in_d = F.coalesce(F.col("_in_d"), F.lit(False))
    fetched = F.col("_last").isNotNull()

    def attr(c: str):
        if c in updates:
            return F.when(fetched, F.col(f"_last.{c}")).otherwise(F.col(f"_d_{c}")).alias(c)
        return F.when(in_d, F.col(f"_d_{c}")).otherwise(F.col(f"_first.{c}")).alias(c)

    return j.select(
        "id", *[attr(c) for c in BEER_ATTRS],
        F.when(in_d, F.col("_d_created_at")).otherwise(F.col("_first._f")).alias("created_at"),
        F.when(fetched, F.col("_last._f")).otherwise(F.col("_d_updated_at")).alias("updated_at"),
    )
