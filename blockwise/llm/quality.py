"""Document quality without labels: heuristics that vote, and a linear scorer that learns from them.

Each heuristic calls a text good, bad or neither. Expectation-maximisation over all documents' votes
estimates how far each heuristic can be trusted and how likely a text is good given its votes. These
likelihoods are the labels from which a linear model on hashed byte n-grams is trained.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import read
from blockwise.session import materialize, ship_package

BUCKETS = 1 << 12
#: Rows for each pattern of votes that the scorer is trained on.
ROWS_PER_PATTERN = 100
MAX_PATTERNS = 50
SLICE_BYTES = 1 << 20
SYMBOLS = regex.compile(r"[^\w\s、。，！？：；「」]")
SYMBOL_RUNS = regex.compile(r"[^\w\s]{3}")
#: Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
HAS_UNSPACED = regex.compile(f"[{UNSPACED}]")
WORDS = regex.compile(rf"[{UNSPACED}]\p{{M}}*|[^\s{UNSPACED}]+")
HEURISTICS = ("repeated words", "shouting", "symbol runs", "symbols", "variety", "word length")


def _vote(value: float, good: float, bad: float) -> str:
    """+ up to ``good``, - from ``bad``, 0 between."""
    return "+" if value <= good else "-" if value >= bad else "0"


def votes(text: str) -> str:
    """One sign for each heuristic; a text without words is bad to all.

    The first three look for a defect: not finding it is no vote.
    """
    words = WORDS.findall(text) if HAS_UNSPACED.search(text) else text.split()
    if not words:
        return "-" * len(HEURISTICS)
    n, lowered = len(words), [w.lower() for w in words]
    repeated = sum(a == b for a, b in zip(lowered, lowered[1:], strict=False))
    mean = sum(map(len, words)) / n
    return "".join((
        _vote(repeated / n, -1, 0.15),
        _vote(sum(len(w) > 1 and w.isupper() for w in words) / n, -1, 0.3),
        _vote(len(SYMBOL_RUNS.findall(text)) / n, -1, 0.15),
        _vote(len(SYMBOLS.findall(text)) / len(text), 0.05, 0.1),
        "0" if n < 50 else _vote(-len(set(lowered)) / min(n, 1000), -0.2, -0.05),
        _vote(abs(mean - 6), 4, 9),
    ))


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """How likely a text is good for each pattern of votes, and the heuristics' accuracies.

    Accuracies have a row for good texts and one for bad ones. Heuristics are taken as independent
    given the quality, and an abstention counts as a vote of its own kind. The estimate starts from
    calling a text bad if votes against it, counted three times, outweigh those for it.
    """
    signs = np.array([["+0-".index(v) for v in p] for p in patterns]).reshape(len(patterns), -1)
    cast = signs[:, :, None] == np.arange(3)
    sizes = np.array(list(patterns.values()), float)
    good = np.where(3 * (signs == 2).sum(axis=1) >= np.maximum(1, (signs == 0).sum(axis=1)), 0.1, 0.9)
    table = np.zeros((2, signs.shape[1], 3))
    for _ in range(rounds):
        for i, weight in enumerate((good * sizes, (1 - good) * sizes)):
            table[i] = (0.1 + np.tensordot(weight, cast, 1)) / (0.3 + weight.sum())
        share = (1 + good @ sizes) / (2 + sizes.sum())
        like = [np.log(p) + np.where(cast, np.log(t), 0).sum(axis=(1, 2)) for p, t in zip((share, 1 - share), table, strict=True)]
        good = 1 / (1 + np.exp(np.clip(like[1] - like[0], -500, 500)))
    right = np.stack((table[0, :, 0] / (table[0, :, 0] + table[0, :, 2]), table[1, :, 2] / (table[1, :, 0] + table[1, :, 2])))
    return dict(zip(patterns, good.tolist(), strict=True)), right


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte n-grams, one to four bytes long."""
    data, counts = text.encode("utf-8", "replace"), np.zeros(BUCKETS)
    for at in range(0, len(data), SLICE_BYTES):
        x = np.frombuffer(data[at : at + SLICE_BYTES], np.uint8).astype(np.uint32)
        gram = np.zeros(len(x), np.uint32)
        for n in range(4):
            gram = gram[: len(x) - n] * np.uint32(0x01000193) + x[n:] + np.uint32(n + 1)
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) // np.uint32((1 << 32) // BUCKETS), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def fit(x: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 300, l2: float = 1e-4) -> np.ndarray:
    """Logistic regression on uncertain labels by accelerated gradient descent; the last weight is the bias."""
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    weight = (weight / max(weight.sum(), 1e-12)).astype(np.float32)
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-(x @ ahead[:-1] + ahead[-1]))) - good).astype(np.float32)
        new = ahead - 2 * (np.append(error @ x, error.sum()) + l2 * ahead)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w


@dataclass
class QualityModel:
    weights: np.ndarray
    patterns: dict[str, float]
    accuracies: np.ndarray

    def score(self, text: str | None) -> float:
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-(features(text) @ self.weights[:-1] + self.weights[-1]))))


def train(docs: DataFrame, text_col: str = "text") -> QualityModel:
    """Votes of all rows fix the labels; the scorer sees at most ``ROWS_PER_PATTERN`` rows of each of the most frequent patterns."""
    ship_package(docs.sparkSession)
    vote = F.arrow_udf(lambda text: pa.array([votes(x or "") for x in text.to_pylist()], pa.string()), "string")
    voted = materialize(docs.select(F.xxhash64(text_col).alias("draw"), vote(text_col).alias("votes")))
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().orderBy("votes").collect()}
    if not patterns:
        return QualityModel(np.zeros(BUCKETS + 1), {}, np.zeros((2, len(HEURISTICS))))
    likely, right = estimate(patterns)
    frequent = sorted(patterns, key=lambda p: (-patterns[p], p))[:MAX_PATTERNS]

    order = Window.partitionBy("votes").orderBy("draw")
    drawn = voted.filter(F.col("votes").isin(frequent)).distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= ROWS_PER_PATTERN)
    vector = F.arrow_udf(lambda text: pa.array([features(x or "").astype(np.float32).tobytes() for x in text.to_pylist()], pa.binary()), "binary")
    texts = docs.select(F.xxhash64(text_col).alias("own"), F.col(text_col).alias("text")).join(F.broadcast(drawn), F.col("own") == F.col("draw"))
    sample = texts.select("draw", "votes", vector("text").alias("x")).dropDuplicates(["draw"]).toPandas().sort_values("draw")
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, BUCKETS)
    good = sample["votes"].map(likely).to_numpy(float)
    # Both qualities weigh the same, whatever their shares.
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    return QualityModel(fit(x, good, weight), likely, right)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``quality`` from 0 to 1; 0 for null texts and texts without words. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = F.arrow_udf(lambda text: pa.array([shared.value.score(x) for x in text.to_pylist()], pa.float64()), "double")
    return docs.withColumn("quality", scored(text_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, train(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))
