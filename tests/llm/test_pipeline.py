import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")


def test_stages_keep_columns_and_only_drop_documents(spark, documents):
    docs, ids = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        rows = kept.collect()
        assert kept.columns == documents.columns, name
        left = {r.doc_id for r in rows}
        assert len(left) == len(rows) and left <= ids and len(left) > len(ids) / 2, name
        docs, ids = spark.createDataFrame(rows, documents.schema), left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.001")).collect()
    assert {r.doc_id for r in tokens} == ids and all(4 * r.n_tokens == len(r.ids) for r in tokens)


def _odd(spark, documents):
    """Documents with odd rows and columns named like the operators' own; the added rows are made up for the test."""
    rows = [r.asDict() for r in documents.limit(60).collect()]
    odd = [{"text": None}, {"text": ""}, {"text": "12 34 !"}, {"text": rows[0]["text"], "lang": None, "source": None}]
    rows += [rows[0] | {"doc_id": 10**9 + i} | x for i, x in enumerate(odd)] + [rows[1], rows[1]]
    return spark.createDataFrame(rows, documents.schema).selectExpr("*", "doc_id language", "'a' repeats", "'b' leaks", "'c' others", "'d' row")


@pytest.mark.parametrize("place", range(len(corpus_pipeline.STAGES) - 1))
def test_stages_take_odd_rows_and_clashing_columns(spark, documents, place):
    docs = _odd(spark, documents)
    kept = corpus_pipeline.STAGES[place][1](spark, docs, data_dir("sf0.001"))
    rows = kept.collect()
    assert kept.columns == docs.columns and rows
    assert all((r.language, r.repeats, r.leaks, r.others, r.row) == (r.doc_id, "a", "b", "c", "d") for r in rows)
    ids = [r.doc_id for r in rows]
    without_text = {10**9, 10**9 + 1}
    match corpus_pipeline.STAGES[place][0]:
        case "language":
            assert not {*without_text, 10**9 + 2} & set(ids) and 10**9 + 3 in ids
        case "near duplicates":
            assert len(ids) == len(set(ids)) and len(without_text & set(ids)) == 1 and 10**9 + 3 not in ids
        case _:
            assert without_text <= set(ids)


def test_tokens_of_odd_rows(spark, documents):
    docs = _odd(spark, documents)
    tokens = corpus_pipeline.tokens(spark, docs, data_dir("sf0.001")).collect()
    assert len(tokens) == docs.count() and {r.n_tokens for r in tokens if r.doc_id in (10**9, 10**9 + 1)} == {0}


def test_stages_take_an_empty_table(spark, documents):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), data_dir("sf0.001")).count() == 0, name


def test_a_passage_of_fifty_short_words_goes(spark, documents):
    """Made-up words: 50 of them repeat in 249 bytes, 49 others stay."""
    words = lambda start, n: " ".join(f"w{i:03}" for i in range(start, start + n))
    texts = [f"one {words(0, 50)} two", f"three {words(0, 50)} four", f"five {words(100, 49)} six", f"seven {words(100, 49)} eight"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], documents.schema)
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in kept] == [(t, len(t)) for t in ("one two", "three four", *texts[2:])]
