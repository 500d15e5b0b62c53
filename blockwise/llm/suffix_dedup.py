"""Exact removal of long passages that occur more than once in a corpus.

The index is a family of hash tables of suffixes. Suffixes are sampled at positions that only the bytes
around them decide, so equal passages are sampled alike, and they are found by fingerprints of their
leading bytes; nothing is sorted. A new batch gets its own table, is joined with the tables there are,
and tables of equal size are merged, so there are at most logarithmically many.

Lengths and positions count symbols of a fixed width: the bytes of a text, or its words as 8-byte hashes.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read, text_bytes, whole_runs
from blockwise.session import checked_broadcast, materialize, run_dir

MATCH_BYTES = 400
LEAD_BYTES = 96
#: Leading words of a sampled suffix where passages are counted in words.
LEAD_WORDS = 10
WORD_BYTES = 8
BATCHES = 2
#: Different suffixes with equal beginnings that are compared in one task.
CROWDED = 1000
#: Places of one suffix that are joined with its counts in one task.
CELL = 4096
#: Symbols of a text that are scanned at a time; positions within take the low 20 bits of a sampling key.
SCAN_BYTES = 1 << 19
_POSITION_BITS = 20
_WORD = re.compile(rb"\S+")
_BASE = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the 256 bytes, powers of the rolling hash's base and their inverses (all modulo 2^64)."""
    n = SCAN_BYTES + 2 * MATCH_BYTES
    values = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), np.uint64)
    steps = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    steps[0][0] = steps[1][0] = 1
    return values, np.cumprod(steps[0]), np.cumprod(steps[1])


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def _lead_hashes(part: bytes, lead: int, width: int) -> np.ndarray:
    """Hashes of the ``lead`` symbols from every position on."""
    values, powers, inverses = _tables()
    symbols = values[np.frombuffer(part, np.uint8)] if width == 1 else np.frombuffer(part, np.uint64)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    leads = (sums[lead:] - sums[:-lead]) * inverses[: len(symbols) - lead + 1]
    leads ^= leads >> np.uint64(31)
    leads *= np.uint64(0xD6E8FEB86659FD93)
    leads ^= leads >> np.uint64(32)
    return leads


def sample(data: bytes, length: int, lead: int, scan: int = SCAN_BYTES, width: int = 1) -> list[tuple[int, int, int, int]]:
    """Sampled suffixes of a text that between them stand for every passage of ``length`` symbols.

    Each is (first passage, number of passages, fingerprint of the suffix's leading symbols,
    fingerprint of all symbols of its passages). A passage's suffix is the one in it whose leading symbols
    hash lowest, the first of several, so equal passages have equal suffixes at equal places.
    """
    out = []
    for at in range(0, max(0, len(data) // width - length + 1), scan):
        part = data[at * width : (at + scan + length - 1) * width]
        leads = _lead_hashes(part, lead, width)
        keyed = (leads >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(leads), dtype=np.uint64)
        chosen = (_window_minimum(keyed, length - lead + 1) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
        count = np.diff(np.concatenate((first, [len(chosen)])))
        for a, n, s, key in zip(first.tolist(), count.tolist(), chosen[first].tolist(), leads[chosen[first]].view(np.int64).tolist(), strict=True):
            out.append((at + a, n, key, _signed(xxhash.xxh3_64_intdigest(part[a * width : (a + n - 1 + length) * width], s - a))))
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _word_hashes(batch: pa.Array) -> pa.Array:
    """The words of texts, as separated by white space, as hashes of 8 bytes one after the other."""
    hashes = ([xxhash.xxh3_64_intdigest(w) for w in x.as_py().split()] for x in batch)
    return pa.array([np.array(h, np.uint64).tobytes() for h in hashes], pa.binary())


def suffixes(docs: DataFrame, length: int, lead: int, width: int = 1) -> DataFrame:
    """Sampled suffixes of the documents (id, version, data)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sample(x, length, lead, width=width) for x in batch["data"].to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        table = np.array([s for x in found for s in x], np.int64).reshape(-1, 4)
        columns = [batch["id"].take(pa.array(rows)), batch["version"].take(pa.array(rows)), *(pa.array(c) for c in table.T)]
        return pa.RecordBatch.from_arrays(columns, ["id", "version", "start", "n", "key", "body"])

    return map_batches(docs, run, f"id {docs.schema['id'].dataType.simpleString()}, version long, start long, n long, key long, body long")


class SuffixIndex:
    """Tables of distinct suffixes under ``folder``; level i holds what 2**i batches brought."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.levels, self.batches = spark, folder, {}, 0

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in sampled suffixes and return those that share their leading bytes with others.

        Rows are (key, body, copies, bodies), of this batch or an earlier one: how often the suffix has
        occurred so far, and how many different suffixes have begun like it.
        """
        own = self._write(batch.groupBy("key", "body").agg(F.count("*").alias("copies")), f"batch-{self.batches}")
        merged = _merge([own, *(level.join(own.select("key"), "key", "left_semi") for level in self.levels.values())])
        shared = merged.groupBy("key").agg(F.count("*").alias("bodies"), F.sum("copies").alias("all")).filter("all > 1")
        found = self._write(merged.join(shared, "key").select("key", "body", "copies", "bodies"), f"shared-{self.batches}")

        level, equal = 0, [own]
        while level in self.levels:
            equal.append(self.levels.pop(level))
            level += 1
        self.levels[level] = own if level == 0 else self._write(_merge(equal), f"level-{level}-{self.batches}")
        self.batches += 1
        return found

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return _stored(df, f"{self.folder}/{name}")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merge(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables).groupBy("key", "body").agg(F.sum("copies").alias("copies"))


def _signatures(batch: pa.RecordBatch, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every passage in the suffixes' data: its row of the batch, its place there, its fingerprint."""
    data = batch["data"].to_pylist()
    counts = np.array([len(x) // width - length + 1 for x in data], np.int64)
    rows = np.repeat(np.arange(len(data)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = [xxhash.xxh3_64_intdigest(x[i * width : (i + length) * width]) for x, n in zip(data, counts.tolist(), strict=True) for i in range(n)]
    return rows, at, np.array(hashes, np.uint64).view(np.int64)


def passage_groups(data: bytes, key: int, length: int, lead: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Groups of neighbouring passages in the data of a suffix with the fingerprint ``key``.

    Each is (number, first passage, number of passages, fingerprint of what all passages with that number
    have in common, fingerprint of all the group's data). Groups are counted from the suffix to the left, so
    equal passages of different suffixes are in groups of equal number.
    """
    size = math.isqrt(length - lead) + 1
    count = len(data) // width - length + 1
    suffix = int(np.argmax(_lead_hashes(data, lead, width).view(np.int64) == key))
    out = []
    for number in range((suffix - count + 1) // size, suffix // size + 1):
        start, end = suffix - number * size, suffix - (number + 1) * size + 1 + length
        first, last = max(0, end - length), min(count - 1, start)
        core, whole = data[start * width : end * width], data[first * width : (last + length) * width]
        out.append((number, first, last - first + 1, _signed(xxhash.xxh3_64_intdigest(core)), _signed(xxhash.xxh3_64_intdigest(whole))))
    return out


def _repeated_passages(docs: DataFrame, places: DataFrame, length: int, lead: int, width: int) -> DataFrame:
    """Which passages repeat among suffixes that begin alike and go on differently: (key, body, at).

    Passages between two that ``at`` names can be left out, as those two cover them.

    ``places`` has one place to read each suffix at. Suffixes that begin alike are compared in one task
    while they are few; where they are many, they are dealt out by fingerprints of groups of passages, and
    by those of single passages only where a group may repeat in part.
    """

    def with_bytes(chosen: DataFrame) -> DataFrame:
        texts = docs.select(F.col("id").alias("own"), F.col("version").alias("v"), "data")
        found = texts.join(checked_broadcast(chosen.drop("bodies")), F.col("own").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version")))
        part = F.expr(f"substring(data, int(start) * {width} + 1, (int(n) + {length - 1}) * {width})")
        return found.select("key", "body", part.alias("data")).dropDuplicates(["key", "body"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "key"):
            rows, at, prints = _signatures(batch, length, width)
            keys = batch["key"].to_numpy()[rows]
            order = np.lexsort((prints, keys))
            same = (np.diff(keys[order]) == 0) & (np.diff(prints[order]) == 0)
            again = np.sort(order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]) if len(order) else order
            # The first and last of neighbouring passages cover all between them.
            joined = (np.diff(again) == 1) & (np.diff(rows[again]) == 0)
            again = again[~(np.concatenate(([False], joined)) & np.concatenate((joined, [False])))] if len(again) else again
            owners, sizes = np.unique(rows[again], return_counts=True)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(at[again]))
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(owners)), batch["body"].take(pa.array(owners)), lists], ["key", "body", "at"])

    def groups(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(k, b, *g) for k, b, x in zip(*(batch[c].to_pylist() for c in ("key", "body", "data")), strict=True) for g in passage_groups(x, k, length, lead, width)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 7).T], ["key", "body", "part", "first", "n", "core", "whole"])

    def passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, at, prints = _signatures(batch, length, width)
        at = at + batch["first"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(rows)), batch["body"].take(pa.array(rows)), pa.array(at), pa.array(prints)], ["key", "body", "at", "print"])

    def repeated(rows: DataFrame, *cols: str) -> DataFrame:
        return rows.groupBy(*cols).agg(F.count("*").alias("times")).filter("times > 1").drop("times")

    few = with_bytes(places.filter(F.col("bodies") <= CROWDED)).repartition("key").sortWithinPartitions("key")
    many = materialize(with_bytes(places.filter(F.col("bodies") > CROWDED)))
    grouped = materialize(map_batches(many, groups, "key long, body long, part long, first long, n long, core long, whole long"))
    kinds = materialize(grouped.groupBy("key", "part", "core", "whole").agg(F.count("*").alias("times"), F.first(F.struct("body", "first", "n")).alias("place")))
    whole = grouped.join(kinds.filter("times > 1").select("key", "part", "whole"), ["key", "part", "whole"], "left_semi")
    whole = whole.select("key", "body", F.expr("array(first, first + n - 1)").alias("at"))
    # Groups that differ can still share passages if they share the bytes that all their passages have.
    partly = kinds.join(repeated(kinds, "key", "part", "core"), ["key", "part", "core"], "left_semi").select("key", "place.*")
    data = F.expr(f"substring(data, int(first) * {width} + 1, (int(n) + {length - 1}) * {width})")
    dealt = map_batches(many.join(partly, ["key", "body"]).select("key", "body", "first", data.alias("data")), passages, "key long, body long, at long, print long")
    single = dealt.join(repeated(dealt, "key", "print"), ["key", "print"]).groupBy("key", "body").agg(F.collect_list("at").alias("at"))
    return few.mapInArrow(compare, "key long, body long, at array<long>").unionByName(whole).unionByName(single)


def _with_counts(sampled: DataFrame, shared: DataFrame, cell: int = CELL) -> DataFrame:
    """The suffixes that ``shared`` names, with their greatest ``copies`` and ``bodies``.

    Places of a suffix with more than ``cell`` copies are dealt out over several tasks.
    """
    cells = F.ceil(F.col("copies") / cell).cast("int")
    counts = lambda rows: rows.groupBy("key", "body").agg(F.max("copies").alias("copies"), F.max("bodies").alias("bodies"))
    common = materialize(counts(shared.filter(F.col("copies") > cell)).select("key", "body", cells.alias("cells")))
    own = F.pmod(F.xxhash64("id", "version", "start"), F.coalesce("cells", F.lit(1))).cast("int")
    dealt = sampled.join(checked_broadcast(common), ["key", "body"], "left").withColumn("cell", own).drop("cells")
    spread = counts(shared).withColumn("cell", F.explode(F.sequence(F.lit(0), cells - 1)))
    return dealt.join(spread, ["key", "body", "cell"]).drop("cell")


def repeated_spans(docs: DataFrame, length: int = MATCH_BYTES, lead: int = LEAD_BYTES, batches: int = BATCHES, width: int = 1) -> DataFrame:
    """Spans of the documents (id, version, data) covered by passages that occur elsewhere too.

    They count symbols, each of which takes ``width`` bytes of the data: 1 or 8.
    One row (id, version, spans) for each document that has any; spans may touch or overlap.
    """
    folder = run_dir(docs.sparkSession, "suffixes")
    sampled = _stored(suffixes(docs, length, lead, width), f"{folder}/sampled")
    index = SuffixIndex(docs.sparkSession, folder)
    shared = [index.add(sampled.filter(F.pmod("version", F.lit(batches)) == i)) for i in range(batches)]
    found = _stored(_with_counts(sampled, reduce(DataFrame.unionByName, shared)), f"{folder}/found")

    whole = found.filter("copies > 1").select("id", "version", F.struct("start", (F.col("start") + F.col("n") - 1 + length).alias("end")).alias("span"))
    places = found.filter("bodies > 1").dropDuplicates(["key", "body"]).drop("copies")
    partly = _repeated_passages(docs, places, length, lead, width)
    single = found.filter("copies = 1").join(partly, ["key", "body"]).withColumn("first", F.explode("at"))
    single = single.select("id", "version", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("first") + length).alias("end")).alias("span"))
    spans = whole.unionByName(single).groupBy("id", "version").agg(F.collect_list("span").alias("spans"))
    # Stored, so that what was broadcast and shuffled for them is free before the texts are cut.
    return _stored(spans, f"{folder}/spans")


def _cut(data: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all spans (start, end), and how many separate stretches were taken out."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > ends[:-1]))
    first, last = spans[new, 0].tolist(), ends[np.concatenate((new[1:], [True]))].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)], strict=True)), len(first)


def _pairs(spans: pa.ListScalar) -> np.ndarray:
    """Rows (start, end) of a list of spans, which may be null."""
    flat = spans.values
    return np.empty((0, 2), np.int64) if flat is None else np.column_stack((flat.field("start").to_numpy(), flat.field("end").to_numpy()))


def _word_spans(data: bytes, spans: np.ndarray) -> np.ndarray:
    """Byte spans of spans that count words. White space goes with the word before it, at the start with the first."""
    if not len(spans):
        return spans
    starts = np.array([m.start() for m in _WORD.finditer(data)] + [len(data)], np.int64)
    starts[0] = 0
    return starts[spans]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MATCH_BYTES, lead: int = LEAD_BYTES, batches: int = BATCHES,
    as_text: bool = False, words: int | None = None,
) -> DataFrame:
    """All columns of ``docs`` plus ``repeats``: n_bytes, n_removed, n_spans and the bytes ``kept``.

    A byte goes when a string of ``length`` bytes over it also starts anywhere else in the corpus, the
    same document included. With ``words``, passages of so many words that occur elsewhere go too, however
    few bytes they have, whatever white space is between the words. Matches never cross documents. With ``as_text``, ``kept`` is text, and a
    character that lost some of its bytes goes whole. Null texts count as empty; repeated rows
    are copies of each other; texts shorter than both lengths stay whole; an empty table gives no rows.
    An existing column ``repeats`` is replaced.
    """
    data = text_bytes(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(data).alias("version"), data.alias("data"))
    spans = repeated_spans(keyed, length, lead, batches)
    none = F.lit(None).cast(spans.schema["spans"].dataType)
    spans = spans.withColumn("by_word", none)
    if words:
        hashed = keyed.withColumn("data", F.arrow_udf(lambda x: _word_hashes(x), "binary")("data"))
        by_word = repeated_spans(hashed, words, min(LEAD_WORDS, words), batches, WORD_BYTES)
        both = spans.unionByName(by_word.select("id", "version", none.alias("spans"), F.col("spans").alias("by_word")))
        spans = both.groupBy("id", "version").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("spans", "by_word")])
    kept_type = "string" if as_text else "binary"

    def cut(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for x, by_byte, by_word in zip(*batch.flatten(), strict=True):
            text = x.as_py()
            found = [r for r in (_pairs(by_byte), _word_spans(text, _pairs(by_word))) if len(r)]
            kept, n = _cut(text, np.concatenate(found)) if found else (text, 0)
            out.append((len(text), len(text) - len(kept), n, kept.decode("utf-8", "ignore") if as_text else kept))
        n_bytes, removed, count, kept = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])

    # Spark would cut once more for each filter on the result if it took the function for deterministic.
    cut_udf = F.arrow_udf(lambda r: cut(r), f"n_bytes long, n_removed long, n_spans long, kept {kept_type}").asNondeterministic()
    rows = docs.drop("repeats").select(F.struct("*").alias("row"), F.col(id_col).alias("own"), F.xxhash64(data).alias("v"))
    same = F.col("own").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version"))
    joined = rows.join(spans, same, "left")
    return joined.select("row", cut_udf(F.struct(text_bytes(f"row.{text_col}").alias("data"), "spans", "by_word")).alias("repeats")).select("row.*", "repeats")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat elsewhere in passages of 400 bytes, and a digest of the rest."""
    found = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
