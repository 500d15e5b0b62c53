"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic regression is trained
on them by follow-the-regularised-leader with an elastic net, which leaves most weights at zero, and
its probabilities are calibrated by one temperature fitted on rows kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import read
from blockwise.session import ship_package

BUCKETS = 1 << 15
LONGEST_GRAM = 3
#: Bounds of the training sample: rows of each language, and of all as long as each keeps the least number.
ROWS_PER_LANGUAGE = 600
SAMPLE_ROWS = 60_000
LEAST_ROWS = 50
EPOCHS = 3
SLICE_CHARS = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram of letters occurs; anything else counts as a gap. None without letters."""
    counts, seen = np.zeros(BUCKETS, np.int64), False
    for at in range(0, len(text), SLICE_CHARS):
        points = np.frombuffer(text[at : at + SLICE_CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        is_letter = _letters()[points]
        seen = seen or bool(is_letter.any())
        points = np.where(is_letter, points, np.uint32(32))
        gram = np.zeros(len(points), np.uint32)
        for n in range(LONGEST_GRAM):
            gram = gram[: len(points) - n] * np.uint32(0x01000193) + points[n:] + np.uint32(n)
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return counts if seen else None


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero places and values of a text's TF-IDF vector of length 1."""
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(float(np.sqrt(x @ x)), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int,
    rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = EPOCHS,
) -> np.ndarray:
    """Weights (buckets, classes) of a softmax regression by FTRL-proximal with L1 and L2 penalties."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(n)) / rate + l2))

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[classes[i]] -= 1
            g = np.outer(x, error)
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    for i in range(0, BUCKETS, 1024):
        z[i : i + 1024] = weights(z[i : i + 1024], n[i : i + 1024])
    return z


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature that makes the true classes of held-back rows most likely; 1 without rows."""
    if not len(classes):
        return 1.0
    options = np.geomspace(0.02, 20, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


class SparseWeights:
    """The non-zero weights, bucket by bucket."""

    def __init__(self, weights: np.ndarray):
        bucket, self.language = np.nonzero(weights)
        self.value, self.n_languages = weights[bucket, self.language], weights.shape[1]
        self.language = self.language.astype(np.int32)
        self.first = np.searchsorted(bucket, np.arange(BUCKETS + 1))

    def logits(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Sums over a vector's non-zero places ``at`` with values ``x``, for each language."""
        first, size = self.first[at], self.first[at + 1] - self.first[at]
        places = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
        return np.bincount(self.language[places], self.value[places] * np.repeat(x, size), self.n_languages)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = gram_counts(text or "")
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        at, x = _vector(counts, self.idf)
        p = _softmax(self.weights.logits(at, x) / self.temperature)
        return self.languages[int(p.argmax())], float(min(1.0, p.max()))


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each bucket occurs, and how many texts have letters."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if (counts := gram_counts(text)) is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS + 1, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total[:-1], int(total[-1])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    Bucket frequencies come from all rows. Weights and temperature come from at most
    ``rows_per_language`` rows of each language, fewer if there are very many languages, drawn by a
    hash of the text; copies of a text count as one. Every language is learned. Without any such row the model answers ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    hashed = rows.withColumn("draw", F.xxhash64(F.lit("sample"), "text"))
    sizes = {r["lang"]: r["count"] for r in hashed.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(BUCKETS), SparseWeights(np.zeros((BUCKETS, 0))), 1.0)
    frequency, n = _document_frequencies(rows.select("text"))
    idf = np.log((1 + n) / (1 + frequency)) + 1

    # Twice the rows wanted pass the hash, then exactly the lowest hashes stay.
    rows_per_language = min(rows_per_language, max(LEAST_ROWS, SAMPLE_ROWS // len(sizes)))
    shares = labelled.sparkSession.createDataFrame([(lang, min(1.0, 2 * rows_per_language / size)) for lang, size in sizes.items()], "lang string, share double")
    drawn = hashed.join(F.broadcast(shares), "lang").filter((F.pmod("draw", F.lit(1 << 30)) / (1 << 30)) < F.col("share")).dropDuplicates(["lang", "draw"])
    drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).filter(F.col("place") <= rows_per_language)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, draw, *_vector(counts, idf)) for text, lang, draw in zip(*(c.to_pylist() for c in batch.columns), strict=True) if (counts := gram_counts(text)) is not None]
            if found:
                lang, draw, at, x = zip(*found, strict=True)
                columns = [pa.array(lang), pa.array(draw), pa.array([a.astype(np.int32) for a in at]), pa.array([v.astype(np.float32) for v in x])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "draw", "at", "x"])

    sample = drawn.select("text", "lang", "draw").mapInArrow(vectors, "lang string, draw long, at array<int>, x array<float>")
    sample = sample.toPandas().sort_values(["lang", "draw"])
    languages = sorted(set(sample["lang"]))
    classes = np.searchsorted(np.array(languages, object), sample["lang"].to_numpy(object)) if languages else np.empty(0, int)
    inputs = [(np.asarray(a), np.asarray(x, float)) for a, x in zip(sample["at"], sample["x"], strict=True)]
    # Each fifth row of a language, so that rare ones are trained on too.
    kept_back = sample.groupby("lang").cumcount().to_numpy() % 5 == 4 if len(classes) >= 50 else np.zeros(len(classes), bool)
    weights = train_ftrl([v for v, k in zip(inputs, kept_back, strict=True) if not k], classes[~kept_back], len(languages))
    logits = np.array([x @ weights[a] for (a, x), k in zip(inputs, kept_back, strict=True) if k]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, SparseWeights(weights), fit_temperature(logits, classes[kept_back]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``language``: lang_pred and score (its calibrated probability).

    Null texts and texts without a letter are ``und`` with score 0. A column ``language`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> pa.Array:
        found = [shared.value.predict(x) for x in text.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    predicted = F.arrow_udf(lambda text: predict(text), "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("language", predicted(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and its probability for every document, by a model trained on four fifths of them."""
    docs = read(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
