"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pre-tokens by a pattern and each pre-token is encoded by merge ranks. The split
depends only on what follows a boundary, so two scans of the same text agree from the first boundary
they share. Long texts use this: they are cut into overlapping chunks that are scanned in parallel,
neighbouring scans are stitched at their first common boundary, and the stitched pieces are encoded.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read
from blockwise.session import ship_package

# The split pattern the rank files were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
CACHED_PIECES = 50_000
CACHED_PIECE_CHARS = 64


class _Pieces(dict):
    """Token ids of pre-tokens as little-endian 32-bit integers; short ones are remembered."""

    def __init__(self, ranks: bytes, split: str):
        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens={})
        self.find = regex.compile(split).findall
        self.tokens = {rank: token for token, rank in merges.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding._encode_single_piece(piece), dtype="<u4").tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def _pieces(ranks: bytes, split: str) -> _Pieces:
    """One encoder per Python worker."""
    return _Pieces(ranks, split)


def _scan(text: str, start: int, split: str, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Boundaries of a scan of the chunk at ``start``: those in its head, and those in its tail.

    A pre-token near the chunk's end may be cut off, and a contraction has up to three characters,
    so the tail leaves out boundaries that close to the end.
    """
    ends = start + np.cumsum([0, *map(len, regex.findall(split, text))])
    head = ends[ends <= start + overlap]
    tail = ends[(ends >= start + chunk) & (ends < start + len(text) - 3)]
    return head.tolist(), tail.tolist()


def _stitched(long_texts: DataFrame, split: str, chunk: int, overlap: int) -> DataFrame:
    """Pieces (key, part, text) of the texts (key, text); every piece starts and ends at true boundaries.

    A chunk that shares no boundary with the one before it (an unbroken run longer than the overlap)
    is joined to it, so the result is exact for any text.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, texts = batch["key"].to_pylist(), batch["text"].to_pylist()
        rows = [(key, at, text[at : at + chunk + overlap]) for key, text in zip(keys, texts, strict=True) for at in range(0, len(text), chunk)]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()), strict=True)], ["key", "start", "chunk"])

    chunks = map_batches(long_texts, cut, "key string, start long, chunk string").repartition("key", "start")

    def boundaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_scan(text, start, split, chunk, overlap) for text, start in zip(batch["chunk"].to_pylist(), batch["start"].to_pylist(), strict=True)]
        columns = [*batch.columns, pa.array([h for h, _ in found], pa.list_(pa.int64())), pa.array([t for _, t in found], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["key", "start", "chunk", "head", "tail"])

    scanned = map_batches(chunks, boundaries, "key string, start long, chunk string, head array<long>, tail array<long>")
    order = Window.partitionBy("key").orderBy("start")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    synced = scanned.withColumn("sync", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(common))
    first = F.coalesce("sync", "start")
    last = F.coalesce(F.lead("sync").over(order), F.lead("start").over(order), F.col("start") + F.length("chunk"))
    owned = synced.select(
        "key", "start", F.count("sync").over(order).alias("part"),
        F.substring("chunk", first - F.col("start") + 1, last - first).alias("text"),
    )
    return owned.groupBy("key", "part").agg(_joined("start", "text").alias("text"))


def _joined(order: str, col: str) -> Column:
    """The group's texts, or byte strings read as texts, one after another."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, F.col(col).cast("string").alias("x")))), lambda r: r["x"]), "")


def encode(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", split: str = SPLIT,
    chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every text: ``id_col``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Special tokens are ordinary text. A null or empty text has no tokens; repeated rows give repeated
    results; an empty table gives none. Texts over ``chunk`` characters are cut into chunks that reach
    ``overlap`` characters into the next. Other columns of ``docs`` are not read. ``ranks_path`` is read
    on the driver and sent to the executors.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array(map(_pieces(ranks.value, split).encode, batch["text"].to_pylist()), pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    id_type = rows.schema["id"].dataType.simpleString()
    short = map_batches(rows.filter(~is_long), encoded, f"id {id_type}, ids binary")

    long_rows = rows.filter(is_long).withColumn("key", F.sha2("text", 256))
    parts = map_batches(_stitched(long_rows.select("key", "text").dropDuplicates(["key"]), split, chunk, overlap), encoded, "key string, part long, ids binary")
    whole = parts.groupBy("key").agg(_joined("part", "ids").cast("binary").alias("ids"))
    both = short.unionByName(long_rows.select("id", "key").join(whole, "key").select("id", "ids"))
    return both.select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the raw bytes that ``ids_col`` stands for; null ids give null."""
    ship_package(tokens.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def raw(ids: pa.Array) -> pa.Array:
        decoder = _pieces(ranks.value, SPLIT)
        return pa.array([None if x is None else decoder.decode(x) for x in ids.to_pylist()], pa.binary())

    return tokens.withColumn(out_col, raw(ids_col))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count and digests of its token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = decode(encode(read(spark, data_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
