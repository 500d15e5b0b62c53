"""How many tokens a unigram tokenizer makes of each text, without making them.

Aho-Corasick finds every vocabulary piece that ends at a character, and dynamic programming carries
the best score and its number of pieces. No piece reaches back over the start of a word, so words are
counted one by one and remembered.
"""

from __future__ import annotations

import math
import os
import re
from functools import cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.common import read
from blockwise.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: What an unknown character scores below the least likely piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
CACHED_WORD_CHARS = 64
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def unigram_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law from their order.

    Scores are multiples of 1/1024, so sums are exact and ties are real ties.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    return [(pieces.id_to_piece(i), -round(1024 * math.log(rank + 10)) / 1024) for rank, i in enumerate(usable)]


class Counter(dict):
    """Token counts of words. Equal scores go to the piece that starts first, as in tokenizer libraries."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in vocabulary if len(p) == 1}
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        n = self.viterbi(word)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def viterbi(self, text: str) -> int:
        """Pieces on the best path. An unknown character counts as its UTF-8 bytes."""
        best, count, top, pieces = [0.0], [0], -math.inf, 0
        single, unknown, at = self.single, self.unknown, 0
        # Matches come by their last character, the longest first; the last one only closes the text.
        for end, (size, score) in chain(self.automaton.iter(text), [(len(text), (1, 0.0))]):
            while at < end:
                char = text[at]
                if char not in single and best[at] + unknown > top:
                    top, pieces = best[at] + unknown, count[at] + len(char.encode("utf-8", "replace"))
                best.append(top)
                count.append(pieces)
                top, at = -math.inf, at + 1
            start = end + 1 - size
            if best[start] + score > top:
                top, pieces = best[start] + score, count[start] + 1
        return count[len(text)]

    def tokens(self, text: str) -> int:
        text = SPACE + text.replace(" ", SPACE) if text else ""
        return sum(map(self.__getitem__, WORDS.findall(text))) if self.by_word else self.viterbi(text)


@cache
def _counter(model: bytes) -> Counter:
    return Counter(unigram_vocabulary(model))


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``n_tokens``; a null or empty text has none. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    count = F.arrow_udf(lambda text: pa.array([_counter(model.value).tokens(x or "") for x in text.to_pylist()], pa.int64()), "long")
    return docs.withColumn("n_tokens", count(text_col))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).select("doc_id", "n_tokens")
