"""From raw documents to training tokens: each stage works on what the one before it kept.

Documents may have further columns of any name, which all stages but the last keep. Every stage takes an
empty table and then gives one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm import byte_bpe, decontamination, language_id, simhash, suffix_dedup
from blockwise.llm.common import read
from blockwise.session import run_dir

#: Documents whose language is less likely than this are taken for noise.
LEAST_LANGUAGE_SCORE = 0.3
#: Repeated passages of so many words are cut out, and of 400 bytes where words are long or not separated.
PASSAGE_WORDS = 50


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text and one column ``others`` with the rest, whose names then can't clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order."""
    return packed.select("doc_id", "text", "others.*").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Null texts and texts without letters go."""
    found = language_id.identify(_packed(docs), language_id.train(docs.filter(~language_id.held_out())))
    known = (F.col("language.lang_pred") != language_id.UNDETERMINED) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return _unpacked(found.filter(known), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link; repeated rows are such a group."""
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that other places repeat; documents that consist of such go.

    ``n_chars`` follows the text. Null and empty texts stay as they are.
    """
    kept = suffix_dedup.remove_repeats(_packed(docs), batches=1, as_text=True, words=PASSAGE_WORDS)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    kept = kept.filter("repeats.n_removed = 0 or repeats.n_removed < repeats.n_bytes").withColumn("text", text)
    return _unpacked(kept, docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item; null and empty texts hold none."""
    found = decontamination.contamination(_packed(docs), read(spark, sf_dir, "benchmark"))
    return _unpacked(found.filter("leaks.n_hit = 0"), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
