"""Token ids against the tokenizer library on whole texts, and the round trip back to bytes."""

import os

import numpy as np
import pytest

from blockwise.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)

TEXTS = [
    None, "", " ", "\n\n  \n", "It's we'll THEY'RE 12345 été ß 漢字 🙂🙂", "a" * 700, "tail   ", "    x",
    "<|endoftext|> is text", "I'd've said 'tis " * 60, (" " * 90 + "x") * 9, "word " * 300, "…—!?" * 200,
    "12 " + "\t" * 400 + "end'll", "repeated long row " * 20, "repeated long row " * 20,
]


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1_024), (64, 16), (50, 5)])
def test_ids_equal_whole_text_encoding(spark, chunk, overlap):
    with open(RANKS, "rb") as f:
        library = byte_bpe._pieces(f.read(), byte_bpe.SPLIT).encoding
    rows = [(i % 14, t, b"x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    got = byte_bpe.decode(byte_bpe.encode(df, RANKS, chunk=chunk, overlap=overlap), RANKS).collect()
    want = sorted((i % 14, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS))
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == want
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)


def test_empty_table(spark):
    assert byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []
