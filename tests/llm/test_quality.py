"""Quality scores against labels that the model never sees."""

import os

import numpy as np

from blockwise.llm import quality
from tests.conftest import DATA_ROOT


def test_scores_agree_with_labels(spark):
    data = os.path.join(DATA_ROOT, "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, data).drop("quality").join(labels, "doc_id").collect()
    good = np.array([r.keep for r in rows if r.quality == 1])
    bad = np.array([r.keep for r in rows if r.quality == 0])
    assert good.mean() > 0.97 and bad.mean() < 0.2


def test_ordinary_text_of_any_script_gets_no_bad_vote():
    # Sentences written for the test.
    texts = [
        "The committee met on Tuesday to discuss the new bridge, which will open next spring.",
        "今天早上我和朋友去公园散步，看见很多人在湖边锻炼身体。后来我们一起吃了午饭，下午才回家。",
        "昨日は友達と公園を散歩しました。湖のそばで運動している人が大勢いました。",
        "เมื่อวานนี้ฉันไปเดินเล่นที่สวนสาธารณะกับเพื่อนและเห็นคนจำนวนมากออกกำลังกายริมทะเลสาบ",
        "कल मैं अपने दोस्त के साथ पार्क में टहलने गया और झील के किनारे बहुत से लोगों को देखा।",
    ]
    assert [x for x in texts if "-" in quality.votes(x)] == []
    assert "-" in quality.votes("好好好好好好好好好好好好") and "-" in quality.votes("$$$ BUY NOW $$$ !!!")


def test_estimated_accuracies():
    rng = np.random.default_rng(0)
    true, right = rng.random(4000) < 0.7, np.array([0.95, 0.8, 0.7, 0.9])
    agree = rng.random((4000, 4)) < right
    patterns = {}
    for row in np.where(agree == true[:, None], "+", "-"):
        patterns["".join(row)] = patterns.get("".join(row), 0) + 1
    likely, found = quality.estimate(patterns)
    assert np.abs(found - right).max() < 0.06
    assert likely["++++"] > 0.95 and likely["----"] < 0.05


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality.score(empty, quality.train(empty)).count() == 0
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "one", "a")] * 2, "doc_id long, text string, votes string")
    scores = {r.doc_id: r.quality for r in quality.score(rows, quality.train(rows)).collect()}
    assert scores[1] == scores[2] == 0.0 and 0 <= scores[3] <= 1
