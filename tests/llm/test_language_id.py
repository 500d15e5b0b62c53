"""Held-out accuracy, calibration and odd texts of the language model."""

import os

import numpy as np
from pyspark.sql import functions as F

from blockwise.llm import language_id
from tests.conftest import DATA_ROOT


def test_held_out_accuracy_on_documents(spark):
    data = os.path.join(DATA_ROOT, "sf0.01")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, data).filter("held_out").join(truth, "doc_id").collect()
    right = np.array([r.lang_pred == r.lang for r in rows])
    assert len(rows) > 150 and right.mean() > 0.97
    assert abs(np.mean([r.score for r in rows]) - right.mean()) < 0.1


def test_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)] * 20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 !?", 1), (4, "THE DOG", 1), (5, "die katze " * 200_000, 1)], "doc_id long, text string, language int")
    got = {r.doc_id: r.language for r in language_id.identify(docs, model).collect()}
    assert [tuple(got[i]) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (got[4].lang_pred, got[5].lang_pred) == ("en", "de")
    assert all(0 <= x.score <= 1 for x in got.values())


def test_copies_do_not_crowd_out_other_texts(spark):
    copied = [(f"{w} {w}", "en") for w in ("aaa", "bbb", "ccc", "ddd") for _ in range(50)]
    rows = copied + [("the cat and the dog", "en"), ("der hund und die katze", "de")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=5)
    assert [model.predict(x)[0] for x in ("the cat and the dog", "ddd", "aaa", "bbb", "ccc", "der hund")] == ["en"] * 5 + ["de"]


def test_every_labelled_language_is_learned(spark):
    word = lambda i: chr(0x4E00 + i) * 3
    rows = [(f"{word(i)} {word(i)[:2]}{'a' * k}", f"l{i:03}") for i in range(120) for k in range(1 + (i < 110))]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(word(i))[0] for i in range(120)] == [f"l{i:03}" for i in range(120)]


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(empty)
    assert language_id.identify(empty, model).count() == 0
    assert language_id.identify(spark.range(1).select(F.lit("the").alias("text")), model).first().language.lang_pred == "und"


def test_weights_are_sparse():
    rng = np.random.default_rng(1)
    rows = [(np.array([i % 2, *rng.integers(2, 400, 5)]), np.full(6, 0.4)) for i in range(400)]
    weights = language_id.train_ftrl(rows, np.arange(400) % 2, 2, l1=0.5)
    assert (np.abs(weights[:2]) > 0).all()
    assert (weights[2:400] == 0).mean() > 0.5
