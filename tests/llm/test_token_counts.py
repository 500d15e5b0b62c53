"""Token counts against a tokenizer library's own unigram model with the same vocabulary."""

import os
import random

import tokenizers

from blockwise.llm import token_counts
from tests.conftest import DATA_ROOT

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)


def library(vocabulary):
    bytes_ = [(f"<0x{b:02X}>", -100.0) for b in range(256)]
    lowest = min(s for _, s in vocabulary)
    model = tokenizers.models.Unigram([("<unk>", lowest), *vocabulary, *((p, lowest) for p, _ in bytes_)], 0, True)
    return tokenizers.Tokenizer(model)


def test_counts_equal_the_library(spark):
    with open(MODEL, "rb") as f:
        vocabulary = token_counts.unigram_vocabulary(f.read())
    reference = library(vocabulary)
    rng = random.Random(4)
    texts = [None, "", " ", "   two   spaces ", "naïve café 漢字 🙂🙂x", "tab\tand\nline", "a" * 500, "".join(rng.choices("abcdeth io", k=3000))]
    texts += [r.text for r in spark.read.parquet(os.path.join(DATA_ROOT, "sf0.001", "documents.parquet")).limit(40).collect()]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, MODEL).collect()}
    marked = [token_counts.SPACE + t.replace(" ", token_counts.SPACE) if t else "" for t in texts]
    assert got == {i: len(reference.encode(t, add_special_tokens=False).ids) for i, t in enumerate(marked)}


def test_ties_go_to_the_piece_that_starts_first():
    counter = token_counts.Counter([("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0), ("abc", -3.0)])
    assert counter.viterbi("abc") == 1
    assert counter.viterbi("abz") == 2
