"""Keyed upserts, latest-wins collapsing and key checks.

Winners are picked with ``max(struct(order..., payload...))`` grouped by key rather than a window:
the aggregate is computed partially on the map side, so a key that holds a large share of the rows
is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.schemas import BLOCK_KEYS, BLOCK_VALUES
from blockwise.session import BROADCAST_ROW_LIMIT, fits


def pick_max(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str], name: str = "_w") -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest, with its ``payload`` columns.

    ``order`` entries must make the winner unique (end with a unique id) so ties never compare payload.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(p).alias(p) for p in payload]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(name))
    return agg.select(*keys, *[F.col(f"{name}.{p}").alias(p) for p in payload])


def latest_per_key(records: DataFrame, keys: list[str] | None = None, values: list[str] | None = None) -> DataFrame:
    """Collapse records delivered by overlapping runs: the latest ``fetched_at`` wins, ties by the
    greater ``response_id``, then the greater ``pos``. Values, NULLs included, are the winner's."""
    keys = BLOCK_KEYS if keys is None else keys
    values = BLOCK_VALUES if values is None else values
    return pick_max(
        records, keys, ["fetched_at", "response_id", "pos"], values + ["response_id", "fetched_at"]
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] | None = None,
    values: list[str] | None = None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target``.

    Every target row whose key matches takes the source values, NULLs included; source keys absent
    from the target are added once; nothing is deleted and repeated target rows stay repeated.
    Other target columns are kept. When the batch is proven small it is broadcast, so the target is
    never shuffled; otherwise one full outer join gives both updates and inserts. ``source`` is read
    several times, so pass a stored or checkpointed batch when it is expensive to compute.
    """
    keys = BLOCK_KEYS if keys is None else keys
    values = BLOCK_VALUES if values is None else values
    types = dict(target.dtypes)
    others = [c for c in target.columns if c in source.columns and c not in (*keys, *values)]
    src = source.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in (*values, *others)], F.lit(True).alias("_hit"))
    small = fits(source, broadcast_rows)
    if not small:
        both = target.withColumn("_old", F.lit(True)).join(src, keys, "full_outer")
        takes = {c: F.col("_hit").isNotNull() for c in values} | {c: F.col("_old").isNull() for c in others}
        return both.select(
            *[F.when(takes[c], F.col(f"_new_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c) if c in takes else F.col(c) for c in target.columns]
        )
    joined = target.join(F.broadcast(src), keys, "left")
    updated = joined.select(
        *[
            (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c) if c in values else F.col(c))
            for c in target.columns
        ]
    )
    src_keys = source.select(*keys)
    matched = target.select(*keys).join(F.broadcast(src_keys), keys, "left_semi").distinct()
    inserts = source.join(F.broadcast(matched), keys, "left_anti")
    inserts = inserts.select(
        *[(F.col(c).cast(types[c]) if c in source.columns else F.lit(None).cast(types[c])).alias(c) for c in target.columns]
    )
    return updated.unionByName(inserts)


def versions(records: DataFrame) -> DataFrame:
    """The versions that deliveries of each block went through, numbered from 1.

    A version starts when the delivered values change (back to earlier ones too) and is valid until
    the next one starts. Of deliveries with one ``fetched_at`` the greatest ``response_id`` and then
    ``pos`` counts, so copies change nothing.
    """
    times = pick_max(records, [*BLOCK_KEYS, "fetched_at"], ["response_id", "pos"], BLOCK_VALUES)
    order = Window.partitionBy(*BLOCK_KEYS).orderBy("fetched_at")
    row = times.withColumn("_row", F.struct(*BLOCK_VALUES))
    starts = row.withColumn("_before", F.lag("_row").over(order)).filter(~F.col("_before").eqNullSafe(F.col("_row")))
    return starts.select(
        *BLOCK_KEYS, F.row_number().over(order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"), *BLOCK_VALUES,
    )


def require_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is NULL or repeated; a staged batch must have none of them."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    nulls = df.filter(cond).select(*keys)
    repeats = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return nulls.unionByName(repeats)


def key_check(blocks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row or with a NULL part.

    ``n`` counts rows (exact repeats included) and ``distinct_rows`` the different rows. Two
    aggregation levels, both partial on the map side: rows first, then keys.
    """
    keys = BLOCK_KEYS if keys is None else keys
    per_row = blocks.groupBy(*blocks.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    null_part = None
    for k in keys:
        c = F.col(k).isNull()
        null_part = c if null_part is None else null_part | c
    out = per_key.filter((F.col("n") > 1) | null_part)
    if "to_date" not in keys:
        out = out.withColumn("to_date", F.lit(None).cast("timestamp"))
    return out.select("site_id", "from_date", "to_date", "n", "distinct_rows")


def first_block_per_run(valid: DataFrame) -> DataFrame:
    """The first block of each run ``(site_id, run_start)``.

    The run's latest-fetched response with at least one valid record is used (ties: greater
    ``response_id``); its first block is the earliest ``from_date``, ties by the lowest ``pos``.
    """
    order = [
        F.col("fetched_at"),
        F.col("response_id"),
        -F.unix_micros("from_date"),
        -F.col("pos"),
    ]
    return pick_max(
        valid, ["site_id", "run_start"], order, ["response_id", "from_date", "to_date", "intensity_max", "intensity_index"]
    )


def merge_dimension(
    target: DataFrame,
    source: DataFrame,
    now: Column,
    key: str = "id",
    update_cols: tuple[str, ...] = ("name", "style", "brand"),
    insert_cols: tuple[str, ...] = ("uid", "brand", "name", "style", "hop", "malts", "alcohol", "blg"),
) -> DataFrame:
    """Type 1 dimension upsert with audit times.

    A matched id takes ``update_cols`` from the source (NULLs included) and ``updated_at = now``
    even if nothing changed; other attributes and ``created_at`` stay. A new id is inserted with
    its attributes and ``created_at = updated_at = now``. Ids only in the target are unchanged.
    """
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in (*insert_cols, "created_at", "updated_at")], F.lit(True).alias("_in_t"))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in insert_cols], F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    in_t, in_s = F.coalesce(F.col("_in_t"), F.lit(False)), F.coalesce(F.col("_in_s"), F.lit(False))

    def attr(c: str) -> Column:
        if c in update_cols:
            return F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
        return F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)

    return j.select(
        key,
        *[attr(c) for c in insert_cols],
        F.when(in_t, F.col("_t_created_at")).otherwise(now).alias("created_at"),
        F.when(in_s, now).otherwise(F.col("_t_updated_at")).alias("updated_at"),
    )
