"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint is the bitwise majority of the hashes of its word shingles, so texts that share
most shingles differ in few bits. Fingerprints are split into blocks: two that differ in at most
``max_bits`` bits agree on at least two of ``max_bits + 2`` blocks, so only fingerprints that share a
pair of blocks are compared. Linked fingerprints then form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read, text_bytes, whole_runs
from blockwise.session import checked_broadcast, materialize, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TEXT_BLOCK = 1 << 20
#: Fingerprints of one bucket that are compared in one task; larger buckets are dealt out in pairs of cells.
CELL = 4096


def _word_blocks(text: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The words of a text in blocks that overlap by one word less than a shingle has."""
    words: list[bytes] = []
    at, whole = 0, True
    while at < len(text):
        end = min(at + TEXT_BLOCK, len(text))
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words += text[at:end].split()
        at = end
        if len(words) >= shingle:
            yield words
            words, whole = words[len(words) - shingle + 1 :], False
    if whole and words:
        yield words


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the shingles' hashes, as a signed 64-bit integer; 0 for a text without words."""
    ones, n = np.zeros(64, np.int64), 0
    for words in _word_blocks(text.lower(), shingle):
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)].tolist()
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[min(shingle, len(words)) - 1 :] - 1).tolist(), strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(starts)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and 64-bit ``fp`` of every row; 0 for texts without words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["id"], batch["version"], pa.array([fingerprint(x, shingle) for x in batch["text"].to_pylist()], pa.int64())], ["id", "version", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), text_bytes(text_col).alias("text"))
    return map_batches(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, version long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """A mask for each pair of blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for nodes 0 to n - 1 and links a-b."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def _linked(group: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` bits inside each run of equal ``group`` values."""
    n = len(fp)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    size = np.diff(np.concatenate((first, [n])))
    after = np.repeat(first + size, size) - np.arange(n) - 1  # members of the run behind each one
    root, rows, step = np.arange(n), np.flatnonzero(after > 0), 1
    while len(rows):
        near = rows[np.bitwise_count((fp[rows] ^ fp[rows + step]).view(np.uint64)) <= max_bits]
        near = near[root[near] != root[near + step]]
        if len(near):
            root = _roots(n, np.concatenate((np.arange(n), near)), np.concatenate((root, near + step)))
        step += 1
        rows = rows[after[rows] >= step]
    away = np.flatnonzero(root != np.arange(n))
    return fp[away], fp[root[away]]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``fp`` within ``max_bits`` bits.

    Every bucket yields at most one link for each of its members, not all its pairs.
    """
    masks = [F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))]
    keyed = distinct.select("fp", F.explode(F.array(*masks)).alias("m")).select("fp", "m.*")
    crowded = keyed.groupBy("blocks", "bits").count().filter(F.col("count") > CELL)
    crowded = materialize(crowded.select("blocks", "bits", F.ceil(F.col("count") / CELL).cast("int").alias("cells")))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("cells", F.lit(1))).cast("int")
    dealt = keyed.join(checked_broadcast(crowded), ["blocks", "bits"], "left").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("cells", F.lit(1)) - 1)))
    dealt = dealt.select(F.xxhash64("blocks", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fp")
    ship_package(distinct.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "bucket"):
            a, b = _linked(batch["bucket"].to_numpy(), batch["fp"].to_numpy(), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    buckets = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the component's smallest node.

    Alternates two contractions until nothing changes: a node's larger neighbours move to its
    smallest neighbour, then its smaller neighbours do. The links never grow in number.
    """
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.filter("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _members(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """(id, version, fp, root, component_id) of every row; ``root`` is a fingerprint that names the component."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    firsts = materialize(prints.groupBy("fp").agg(F.min("id").alias("first")))
    found = components(links(firsts.select("fp"), max_bits))
    member = firsts.join(found, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows link when their fingerprints differ in at most ``max_bits`` bits; the component id is the
    smallest id reachable over links. Texts without words share fingerprint 0 and link like others.
    Repeated rows share a component, null ids count as larger than any id, and an empty table gives
    no rows. Other columns of ``docs`` are not read.
    """
    return _members(docs, id_col, text_col, shingle, max_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: its smallest id, any of equal rows."""
    members = _members(docs, id_col, text_col, shingle, max_bits)
    smallest = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "version")).alias("m")).select("m.id", "m.version")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own"), F.xxhash64(text_col).alias("v"))
    kept = rows.join(smallest, F.col("own").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version")), "left_semi")
    order = Window.partitionBy("own", "v").orderBy("own", "v")
    return kept.withColumn("copy", F.row_number().over(order)).filter("copy = 1").select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
