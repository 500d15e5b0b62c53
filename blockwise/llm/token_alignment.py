"""How the tokens of two tokenizers overlap in a corpus.

Both tokenise every whole text. Where a token of each begins with a space at the same byte, all tokens
before end there too; these anchors split a document into windows, mostly words. A window's alignment
depends only on its token ids, so those with the same ids in a block of documents are worked out once. Links are the overlaps of
two tokens; how often a pair of ids is linked is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockwise.llm.byte_bpe import SPLIT
from blockwise.llm.common import read
from blockwise.session import materialize, run_dir, ship_package

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
#: Bytes of documents whose windows are aligned together, each different one once.
BLOCK_BYTES = 1 << 20
#: Different linked pairs, counted by document, of the documents that are priced together.
CHUNK_PAIRS = 2_000_000
#: Texts are handed to the piece tokenizer in parts of about so many characters.
PART_CHARS = 1 << 20
#: Columns of documents and of linked pairs, which are stored together.
ROWS = pa.schema([
    *((name, pa.int64()) for name in ("chunk", "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("used", pa.binary()),
    ("pair", pa.int64()), ("place", pa.int32()), ("times", pa.int64()),
])


class _Vocabulary:
    """Bytes of each token id, their number, and whether the first one is a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _BytePairs:
    """Token ids by a byte-level tokenizer."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        special = {i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.vocabulary = _Vocabulary([t.encode() if i in special else bytes(value[c] for c in t) for i, t in enumerate(names)])
        # Where ids follow the order of merges, they are ranks for a faster encoder of the same kind.
        model = json.loads(definition)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        self.fast = None
        if merged == sorted(merged):
            ranks = {t: i for i, t in enumerate(self.vocabulary.tokens) if i not in special}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text) if self.fast else self.tokenizer.encode(text, add_special_tokens=False).ids


class _Pieces:
    """Token ids by a sentencepiece model, which puts a space before the text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        ids = range(p.get_piece_size())
        self.vocabulary = _Vocabulary([bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        #: No token goes on behind a space, so a text can be cut before one that follows another character.
        self.cuts = not any(b" " in t.lstrip(b" ") for t in self.vocabulary.tokens)

    def encode(self, text: str) -> list[int]:
        parts, at = [], 0
        while self.cuts and len(text) - at > PART_CHARS and (cut := regex.compile(r"[^\s▁] (?=\S)").search(text, at + PART_CHARS)):
            parts.append(text[at : cut.start() + 1])
            at = cut.end()
        return list(chain.from_iterable(map(self.processor.encode, parts))) + self.processor.encode(text[at:])


def _same(ids: np.ndarray, window: np.ndarray, first: np.ndarray, like: np.ndarray) -> bool:
    """Whether every window has the ids of the window that ``like`` names for it."""
    place = np.arange(len(ids)) - first[window]
    return bool((ids == ids[np.minimum(first[like[window]] + place, len(ids) - 1)]).all())


class _Aligner:
    """Alignments of whole documents by way of their different windows."""

    def __init__(self, a: _Vocabulary, b: _Vocabulary):
        self.a, self.b = a, b
        # Ids as they stand within a group and at the end of its A or B ids.
        self.texts = [f"{i}{end}" for v, ends in ((a, ",|"), (b, ",;")) for i in range(len(v.tokens)) for end in ends]
        self.marks = [np.random.default_rng(seed).integers(1, 1 << 63, len(v.tokens), np.uint64) for seed, v in enumerate((a, b))]

    def align(self, docs: list[tuple[list[int], list[int]]]) -> Iterator[tuple[int, str, np.ndarray]]:
        """Number of groups, text of the groups and linked id pairs of each document (its A ids, its B ids).

        The documents are laid end to end. Each begins with a space, so anchors part them too.
        """
        a, b = (np.array(list(chain.from_iterable(x)), np.int64) for x in zip(*docs, strict=True))
        starts_a, starts_b = (np.cumsum(v.length[x]) - v.length[x] for x, v in ((a, self.a), (b, self.b)))
        anchors = np.intersect1d(starts_a[self.a.spaced[a]], starts_b[self.b.spaced[b]], assume_unique=True)
        first_a, first_b = np.searchsorted(starts_a, anchors), np.searchsorted(starts_b, anchors)
        window_a, window_b = (np.repeat(np.arange(len(anchors)), np.diff(x, append=len(y))) for x, y in ((first_a, a), (first_b, b)))

        # Windows with the same ids have the same mark, and the first of them is aligned.
        mark = np.zeros(len(anchors), np.uint64)
        for ids, first, window, marks in ((a, first_a, window_a, self.marks[0]), (b, first_b, window_b, self.marks[1])):
            place = np.arange(len(ids)) - first[window]
            powers = np.cumprod(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
            mark += np.add.reduceat(marks[ids] * powers[place], first)
        _, first, like = np.unique(mark, return_index=True, return_inverse=True)
        if not (_same(a, window_a, first_a, first[like]) and _same(b, window_b, first_b, first[like])):
            first = like = np.arange(len(anchors))
        own = np.zeros(len(anchors), bool)
        own[first] = True
        texts, groups, links, linked = self._windows(a[own[window_a]], b[own[window_b]], own[window_a[first_a]].nonzero()[0], np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b)))
        like = (np.cumsum(own) - 1)[first[like]]

        ends = np.cumsum([len(x) for x, _ in docs])
        bounds = [0, *np.searchsorted(first_a, ends).tolist()]
        sizes = np.diff(linked)[like]
        flat = links[np.repeat(linked[like] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        for s, e in zip(bounds, bounds[1:], strict=False):
            yield int(groups[like[s:e]].sum()), "".join(map(texts.__getitem__, like[s:e].tolist())), flat[upto[s] : upto[e]]

    def _windows(self, a: np.ndarray, b: np.ndarray, own: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Texts, numbers of groups, links and bounds of the links of the windows ``own``, laid end to end.

        Each byte where a token ends is the last of one overlap.
        """
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        ends = np.union1d(ends_a, ends_b)
        i, j = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = ends[ends_a[i] == ends_b[j]]
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        texts = np.concatenate((2 * a + (shared[group_a] == ends_a), 2 * (len(self.a.tokens) + b) + (shared[group_b] == ends_b)))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        parts = list(map(self.texts.__getitem__, texts[order].tolist()))

        last = np.cumsum(n_a[own])
        tokens = [0, *(last + np.cumsum(n_b[own])).tolist()]
        last = ends_a[last - 1]
        groups = np.diff(np.searchsorted(shared, last) + 1, prepend=0)
        linked = np.concatenate(([0], np.searchsorted(ends, last) + 1))
        return ["".join(parts[s:e]) for s, e in zip(tokens, tokens[1:], strict=False)], groups, a[i] << 32 | b[j], linked


class _Chunk:
    """Documents whose linked pairs are looked up together."""

    def __init__(self, number: int):
        self.number, self.docs, self.pairs, self.times, self.size = number, [], [], [], 0

    def add(self, doc: tuple, links: np.ndarray) -> None:
        pairs, times = np.unique(links, return_counts=True)
        self.docs.append(doc)
        self.pairs.append(pairs)
        self.times.append(times)
        self.size += len(pairs)

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row for each document, with the places of its pairs in the chunk's list packed, and one for each pair."""
        pairs, places = np.unique(np.concatenate(self.pairs), return_inverse=True)
        used, at = [], 0
        for times in self.times:
            own = places[at : at + len(times)]
            packed = np.concatenate((np.diff(own, prepend=0), times)).astype("<u4").tobytes()
            used.append(len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True))
            at += len(own)
        names = ("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
        yield _rows(schema, chunk=[self.number] * len(used), used=used, **dict(zip(names, zip(*self.docs, strict=True), strict=True)))
        times = np.bincount(places, np.concatenate(self.times), len(pairs)).astype(np.int64)
        yield _rows(schema, chunk=[self.number] * len(pairs), pair=pairs, place=np.arange(len(pairs), dtype=np.int32), times=times)


def _aligned(docs: DataFrame, byte_bpe: bytes, pieces: bytes) -> DataFrame:
    """Alignments of the documents (id, text), and how often each chunk of documents links which id pairs."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((byte_bpe, pieces))
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, model = _BytePairs(shared.value[0]), _Pieces(shared.value[1])
        aligner = _Aligner(bpe.vocabulary, model.vocabulary)
        chunk, schema, nothing = _Chunk(TaskContext.get().partitionId() << 32), None, np.zeros(0, np.int64)
        held: list[tuple] = []

        def align() -> None:
            for (key, a, b), (groups, text, links) in zip(held, aligner.align([x[1:] for x in held]) if held else (), strict=True):
                chunk.add((key, len(a), len(b), groups, len(links), hashlib.sha256(text[:-1].encode()).hexdigest()), links)
            held.clear()

        for batch in batches:
            schema, size = ROWS.insert(0, pa.field("id", batch["id"].type)), 0
            for key, value in zip(batch["id"], batch["text"], strict=True):
                text, key = value.as_py(), key.as_py()
                data = b" " + text.encode() if text else b""
                a, b = (bpe.encode(" " + text), model.encode(text)) if text else ([], [])
                if not text or bpe.vocabulary.text(a) != data or model.vocabulary.text(b) != data:
                    chunk.add((key, 0, 0, 0, 0, ""), nothing)
                    continue
                held.append((key, a, b))
                size += len(data)
                if size > BLOCK_BYTES:
                    align()
                    size = 0
                if chunk.size > CHUNK_PAIRS:
                    align()
                    yield from chunk.rows(schema)
                    chunk = _Chunk(chunk.number + 1)
            align()
        if chunk.docs:
            yield from chunk.rows(schema)

    return docs.mapInArrow(run, f"id {id_type}, chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, used binary, pair long, place int, times long")


def _rows(schema: pa.Schema, **columns: pa.Array | list) -> pa.RecordBatch:
    """A batch with the given columns; the schema's others are null."""
    n = len(next(iter(columns.values())))
    given = {name: c if isinstance(c, pa.Array) else pa.array(c, schema.field(name).type) for name, c in columns.items()}
    return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _priced(docs: pa.Table, prices: pa.Table) -> pa.Table:
    """The documents of a chunk with ``n_best`` and ``count_sum``, from the corpus counts of its pairs."""
    prices = prices.sort_by("place")
    worth = np.column_stack([prices[c].to_numpy() for c in ("best", "count")]).astype(np.int64).reshape(-1, 2)
    sums = []
    for used in docs["used"].to_pylist():
        steps, count = np.frombuffer(pa.decompress(used[8:], int.from_bytes(used[:8], "little"), "zstd", asbytes=True), "<u4").reshape(2, -1).astype(np.int64)
        sums.append(tuple(count @ worth[np.cumsum(steps)]))
    best, total = zip(*sums, strict=True) if sums else ((), ())
    return docs.drop_columns(["chunk", "used"]).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))


def alignment(docs: DataFrame, byte_bpe_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text by a byte-level tokenizer (A) and a sentencepiece model (B) overlap.

    Both encode the text with a space before it, without special tokens. Returns ``id_col``, the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups`` between bytes where tokens of both end, ``n_links`` of
    overlapping tokens, ``n_best`` of those whose id pair is linked more often in the corpus than any other
    of its B id (or as often), ``count_sum`` of the links' corpus counts, and ``groups_sha256``, a digest of
    the ids by group.

    Null and empty texts, and texts that either tokenizer does not keep byte for byte, have no tokens: zeros
    and an empty digest. Repeated rows each count; an empty table gives no rows. Other columns are not read.
    The files are read on the driver and sent to the executors.
    """
    with open(byte_bpe_path, "rb") as a, open(pieces_path, "rb") as b:
        found = _aligned(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), a.read(), b.read())
    path = run_dir(docs.sparkSession, "alignment")
    found.write.parquet(path)
    found = docs.sparkSession.read.schema(found.schema).parquet(path)

    pairs = found.filter("pair is not null").select(F.col("chunk").alias("part"), "pair", "place", "times")
    counts = materialize(pairs.groupBy("pair").agg(F.sum("times").alias("count")))
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("most"))
    worth = counts.withColumn("piece", piece).join(most, "piece").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    prices = pairs.join(worth, "pair").select("part", "place", "best", "count")

    rows = found.filter("pair is null").drop("pair", "place", "times")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("chunk", "used").schema)
    priced = rows.groupBy("chunk").cogroup(prices.groupBy("part")).applyInArrow(_priced, f"{kept}, n_best long, count_sum long")
    return priced.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment(read(spark, data_dir, "documents"), os.path.join(folder, BYTE_BPE_FILE), os.path.join(folder, PIECES_FILE))
