"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Similar sets differ in few shingles. All shingles are dealt by hash into more segments than two similar
sets of a size band can differ in, so two such sets have the same shingles in at least one segment. Sets
are indexed by what they hold in each segment. Segments with next to nothing in them are alike in many
sets: their keys would cost most and are left out. For each one, two other segments are indexed by
one-deletion neighbourhoods instead, which also find segments that differ in one shingle. Candidates are
verified on their texts, and linked sets form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read, text_bytes, whole_runs
from blockwise.llm.simhash import components
from blockwise.session import checked_broadcast, materialize, run_dir, ship_package

SHINGLE_WORDS = 4
#: Least similarity, in hundredths.
PERCENT = 85
#: Largest size of a band against its smallest.
BAND = 1.4
#: Segments with at most so many shingles are not indexed by what they hold.
FEW = 1
#: Least bits of a sketch; those of larger sets have at least one for every two shingles.
SKETCH_BITS = 2048
#: Sets of one key that are compared in one task; those of more frequent keys are dealt out in pairs of cells.
CELL = 4096
SEEN_SETS = 1_000_000
TEXT_BLOCK = 1 << 20
_MIX = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the 256 bytes, powers of an odd base and their inverses (all modulo 2^64)."""
    values = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
    return values, *(np.cumprod(np.array([1] + [base] * (2 * TEXT_BLOCK), np.uint64)) for base in (int(_MIX[1]), pow(int(_MIX[1]), -1, 1 << 64)))


def _hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hashes of the shingles of some words, from running sums over their bytes."""
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    values, powers, inverses = _tables()
    if len(line) > len(powers):  # a word as long as a whole block
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words[i : i + length])) for i in range(max(1, len(words) - length + 1))], np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[line] * powers[: len(line)])))
    ends = np.flatnonzero(line == 0x20)
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - length + 1)]
    return (sums[ends[min(length, len(words)) - 1 :]] - sums[starts]) * inverses[starts]


def shingles(text: bytes, length: int) -> np.ndarray:
    """Hashes of the different shingles of a text, in order; one for all words if there are fewer."""
    text, at, parts, words = text.lower(), 0, [], []
    while at < len(text):
        end = min(at + TEXT_BLOCK, len(text))
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words += text[at:end].split()
        at = end
        if len(words) >= length or (at == len(text) and words and not parts):
            parts.append(_hashes(words, length))
            words = words[len(words) - length + 1 :]
    return np.unique(_mix(np.concatenate(parts))) if parts else np.zeros(0, np.uint64)


def sets(docs: DataFrame, length: int) -> DataFrame:
    """(id, version, set, n, sketch) of the documents (id, version, text).

    ``set`` identifies the set of shingles (null if it is empty), ``n`` is its size. Each shingle turns one
    bit of the sketch, so two sets differ in at least as many shingles as their sketches in bits.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch["text"]:
            own = shingles(text.as_py(), length)
            rows.append((_name(own), len(own), _sketch(own, max(SKETCH_BITS, 1 << (len(own) // 2).bit_length()))))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([batch["id"], batch["version"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True))], ["id", "version", "set", "n", "sketch"])

    return map_batches(docs, run, f"id {docs.schema['id'].dataType.simpleString()}, version long, set long, n long, sketch binary")


def _sketch(own: np.ndarray, bits: int) -> bytes:
    return np.packbits(np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _folded(sketch: bytes, size: int) -> bytes:
    """The sketch of ``size`` bytes of the same set."""
    while len(sketch) > size:
        sketch = np.bitwise_xor(*np.split(np.frombuffer(sketch, np.uint8), 2)).tobytes()
    return sketch


def _name(own: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype(np.int64)) if len(own) else None


@cache
def _bands(percent: int, size: int) -> list[tuple[int, int]]:
    """The size bands that a set of ``size`` is indexed in, with their numbers of segments.

    Sets differ in at most (100 - percent) / percent of the smaller one's size, and meet in its band.
    """
    out, band, low = [], 0, 1
    while low <= size:
        high = max(low, int(low * BAND) - 1)
        if size * percent <= high * 100:
            out.append((band, (100 - percent) * high // percent + 1))
        band, low = band + 1, high + 1
    return out


def _keys(own: np.ndarray, band: int, segments: int) -> np.ndarray:
    """Index keys of a set in a band.

    A set with h nearly empty segments also indexes the neighbourhoods of its first 2h segments. If two
    similar sets agree only in nearly empty ones, in z of them, the other segments differ once each but for
    z - 1 more shingles, so one of the first 2z differs in one shingle. Sets in which most segments are
    nearly empty index everything, among themselves.
    """
    mark = _mix(own ^ np.uint64(band * 0x51ED270B))
    segment = ((mark >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    count = np.bincount(segment, minlength=segments)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mark[order])))
    ends = np.cumsum(count)
    held = total[ends] - total[ends - count]
    place = np.arange(segments, dtype=np.uint64) * _MIX[1] + np.uint64(band)
    key = lambda held, count, place, kind: _mix(_mix(held + np.uint64(kind)) + _mix(place) + count.astype(np.uint64))
    few = count <= FEW
    keys, skipped = [key(held, count, place, 0)[~few]], int(few.sum())
    if skipped:
        near = min(2 * skipped, segments)
        inside = segment < near
        at = segment[inside]
        keys += [key(held[:near], count[:near], place[:near], 1), key(held[at] - mark[inside], count[at] - 1, place[at], 1)]
        if 2 * skipped > segments:
            keys.append(key(held, count, place, 2)[few])
    return np.concatenate(keys)


def index(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Index entries (key, set) of the documents (id, text); sets that are similar share a key."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch["text"]:
                own = shingles(text.as_py(), length)
                name = _name(own)
                if name is None or name in seen:
                    continue
                seen.add(name)
                for band, segments in _bands(percent, len(own)):
                    if segments > 1:  # sets that can't differ are equal, and have one name
                        keys.append(_keys(own, band, segments))
                        names.append(np.full(len(keys[-1]), name))
            if len(seen) > SEEN_SETS:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names))], ["key", "set"])

    return docs.select("text").mapInArrow(run, "key long, set long")


def _shared(entries: DataFrame) -> DataFrame:
    """Index entries whose key several sets have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry waits for the next batch, to see whether it shares its key.
        keys, names, led = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:
            keys, names = np.concatenate((keys, batch["key"].to_numpy())), np.concatenate((names, batch["set"].to_numpy()))
            new = np.concatenate(([True], (np.diff(keys) != 0) | (np.diff(names) != 0)))[: len(keys)]
            keys, names = keys[new], names[new]
            same = np.diff(keys) == 0
            shared = np.concatenate(([led], same)) | np.concatenate((same, [False]))
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][shared[:-1]]) for x in (keys, names)], ["key", "set"])
            keys, names, led = keys[-1:], names[-1:], bool(shared[-1])
        if led:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names)], ["key", "set"])

    return entries.repartition("key").sortWithinPartitions("key", "set").mapInArrow(run, "key long, set long")


def _differ_at_most(n: Column | np.ndarray, m: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """A bound of the shingles in which similar sets of sizes ``n`` and ``m`` differ."""
    return (n + m) * (100 - percent) / (100 + percent)


class _Sketches:
    """Sketches of sets, which are compared at the shorter one's length."""

    def __init__(self, sketches: list[bytes]):
        self.size, self.tables = np.array([len(x) for x in sketches], np.int64), []
        for size in np.unique(self.size).tolist():
            rows = np.flatnonzero(self.size >= size)
            place = np.zeros(len(sketches), np.int64)
            place[rows] = np.arange(len(rows))
            self.tables.append((size, place, np.frombuffer(b"".join([_folded(sketches[i], size) for i in rows.tolist()]), np.uint64).reshape(len(rows), -1)))

    def gaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many bits the sketches ``a`` differ from the sketches ``b``."""
        out, shorter = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        for size, place, table in self.tables:
            at = np.flatnonzero(shorter == size)
            out[at] = np.bitwise_count(table[place[a[at]]] ^ table[place[b[at]]]).sum(axis=1)
        return out


def _close(entries: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of sets that share a key, lie in different components and may be similar by size and sketch.

    ``entries`` are (key, set, root, n, sketch). With ``nearest``, each component gets only its closest pair.
    Keys of more than ``CELL`` sets are dealt out in pairs of cells.
    """
    crowded = materialize(entries.groupBy("key").count().filter(F.col("count") > CELL).select("key", F.ceil(F.col("count") / CELL).alias("cells")))
    cells = F.coalesce("cells", F.lit(1).cast("long"))
    dealt = entries.join(checked_broadcast(crowded), "key", "left").withColumn("own", F.pmod(F.xxhash64("set"), cells))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)))
    dealt = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "set", "root", "n", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "bucket"):
            bucket, name, root, n = (batch[c].to_numpy() for c in ("bucket", "set", "root", "n"))
            sketches = _Sketches(batch["sketch"].to_pylist())
            first = np.flatnonzero(np.concatenate(([True], np.diff(bucket) != 0)))
            after = np.repeat(np.append(first[1:], len(batch)), np.diff(first, append=len(batch))) - np.arange(len(batch)) - 1
            a, b, gap, rows, step = [], [], [], np.flatnonzero(after > 0), 1
            while len(rows):
                left = rows[root[rows] != root[rows + step]]
                left = left[np.minimum(n[left], n[left + step]) * 100 >= np.maximum(n[left], n[left + step]) * percent]
                bits = sketches.gaps(left, left + step)
                may = bits <= _differ_at_most(n[left], n[left + step], percent)
                a.append(left[may])
                b.append(left[may] + step)
                gap.append(bits[may])
                step += 1
                rows = rows[after[rows] >= step]
            a, b, gap = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b, gap))
            if nearest:
                ends, pair, order = np.concatenate((root[a], root[b])), np.tile(np.arange(len(a)), 2), np.argsort(np.tile(gap, 2), kind="stable")
                pair = np.unique(pair[order][np.unique(ends[order], return_index=True)[1]])
                a, b, gap = a[pair], b[pair], gap[pair]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (name[a], name[b], root[a], root[b], gap.astype(np.int64))], ["a", "b", "root_a", "root_b", "gap"])

    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long, root_a long, root_b long, gap long")
    if nearest:
        pair = F.struct("gap", "a", "b")
        found = found.select(F.explode(F.array("root_a", "root_b")).alias("root"), pair.alias("pair")).groupBy("root").agg(F.min("pair").alias("pair")).select("pair.*")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _texts(names: DataFrame, docs: DataFrame, reps: DataFrame, length: int) -> DataFrame:
    """(set, n, fine, text) of the named sets, one text for each, stored for all comparisons.

    ``fine`` is a sketch with at least two bits for each shingle, a power of two.
    """

    @F.arrow_udf("binary")
    def fine(text: pa.Array) -> pa.Array:
        found = (shingles(x.as_py(), length) for x in text)
        return pa.array([_sketch(own, max(SKETCH_BITS, 1 << (2 * len(own) - 1).bit_length())) for own in found], pa.binary())

    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    texts = docs.join(checked_broadcast(names.join(reps, "set")), same).dropDuplicates(["set"]).select("set", "n", fine("text").alias("fine"), "text")
    path = run_dir(docs.sparkSession, "candidates")
    texts.write.parquet(path)
    return docs.sparkSession.read.schema(texts.schema).parquet(path)


def _sides(pairs: DataFrame, texts: DataFrame, *cols: str) -> DataFrame:
    """The pairs (a, b) of sets with ``cols`` of both, as structs ``left`` and ``right``."""
    side = lambda name, value: texts.select(F.col("set").alias(name), F.struct(*cols).alias(value))
    right = side("b", "right").join(checked_broadcast(pairs.select("b").distinct()), "b", "left_semi")
    return side("a", "left").join(checked_broadcast(pairs), "a").join(right, "b")


def _near(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that may be similar by their fine sketches.

    Large sets fill the sketches that the index is searched with, which then tell nothing apart.
    """

    @F.arrow_udf("boolean")
    def may(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True):
            gap = _Sketches([x["fine"], y["fine"]]).gaps(np.array([0]), np.array([1]))[0]
            found.append(bool(gap <= _differ_at_most(x["n"], y["n"], percent)))
        return pa.array(found, pa.bool_())

    return materialize(_sides(pairs, texts, "n", "fine").filter(may("left", "right")).select("a", "b"))


def _similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose similarity, taken from their texts, is high enough."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right, strict=True):
            x, y = shingles(x["text"].as_py(), length), shingles(y["text"].as_py(), length)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    return materialize(_sides(_near(pairs, texts, percent), texts, "text").filter(alike("left", "right")).select("a", "b"))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Rows link when their sets of ``length``-word shingles have a Jaccard similarity of ``percent`` hundredths
    or more; the component id is the smallest id reachable over links. A text with fewer words is one
    shingle. Null texts and texts without words link with nothing. Repeated rows share a component, a null
    id counts as larger than any, and an empty table gives no rows. Other columns are not read. Shingles are
    told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    own = materialize(sets(rows, length))
    known = own.filter("set is not null").groupBy("set").agg(F.min(F.struct(F.col("id").isNull(), "id", "version")).alias("first"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))
    known = materialize(known)
    # Near copies share many keys; of keys that the same sets have, one is enough.
    shared = materialize(_shared(index(rows, length, percent)))
    members = [F.bit_xor(F.xxhash64("set", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    alike = shared.groupBy("key").agg(F.count("*").alias("size"), *members).groupBy("size", "members_0", "members_1").agg(F.min("key").alias("key"))
    shared = materialize(shared.join(alike.select("key"), "key", "left_semi"))

    texts = _texts(shared.select("set").distinct(), rows, known, length)

    # Components are joined to the closest one as long as that succeeds, so a large group does not yield
    # all its pairs. What lies apart then is compared in full.
    sized, links, nearest, compared = known.select("set", "n", "sketch"), None, True, False
    while not compared:
        root = F.coalesce("root", "set").alias("root")
        rooted = shared.withColumn("root", F.col("set")) if links is None else shared.join(components(links), F.col("set") == F.col("node"), "left").select("key", "set", root)
        apart = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("key")
        pairs = materialize(_close(rooted.join(apart, "key").join(sized, "set"), percent, nearest))
        found = _similar(pairs, texts, length, percent)
        links = found if links is None else links.unionByName(found)
        nearest, compared = nearest and not found.isEmpty(), not nearest

    member = known.select("set", "first.id").join(components(links), F.col("set") == F.col("node"), "left").select("set", "id", F.coalesce("root", "set").alias("root"))
    smallest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    found = own.join(member.select("set", "root").join(smallest, "root").drop("root"), "set", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shingles and component of near copies of every document."""
    return similar_documents(read(spark, data_dir, "documents"))
