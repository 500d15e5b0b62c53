import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockwise.llm import token_alignment
from blockwise.llm.token_alignment import BYTE_BPE_FILE, PIECES_FILE, alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_BPE_FILE, PIECES_FILE))
# Made-up texts; some do not come back whole from one of the tokenizers.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the tokenization of   several  spaces \n and\tlines ", " leading", "Über-naïve façade, 東京 und 🙂🙂 x",
    "<|endoftext|> and <s> are text", "it's we'll DON'T 'sx ''s 12345 3.14", "a▁b", "", None, " ", "\n", "nospacesatall" * 30, "The quick brown fox jumps over the lazy dog.",
    " odd white　space", "\x00 zero", "word " * 3000, "fi ﬁ ① Å",
]


def token_bytes(tokenizer, pieces):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    of_a = lambda i: bytes(value[c] for c in tokenizer.id_to_token(i))
    of_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return of_a, of_b


def brute_force(texts):
    tokenizer, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    of_a, of_b = token_bytes(tokenizer, pieces)
    docs, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if not text or b"".join(map(of_a, a)) != (" " + text).encode() or b"".join(map(of_b, b)) != (" " + text).encode():
            docs.append(None)
            continue
        spans = []
        for ids, of in ((a, of_a), (b, of_b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(of(i)), i))
                at += len(of(i))
            spans.append(own)
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e] if len(a) < 2000 else [
            (x, y) for s, e, x in spans[0] for t, f, y in spans[1][max(0, s // 5 - 9) : s // 5 + 9] if s < f and t < e]
        counts.update(links)
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [tuple(",".join(str(i) for _, e, i in own if lo < e <= hi) for own in spans) for lo, hi in zip([0, *shared], shared, strict=False)]
        docs.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if d is None else
        (d[0], d[1], len(d[2]), len(d[3]), sum(counts[x, y] == most[y] for x, y in d[3]), sum(counts[p] for p in d[3]), hashlib.sha256(";".join("|".join(g) for g in d[2]).encode()).hexdigest())
        for d in docs
    ]


@pytest.mark.parametrize("pairs, part", [(2_000_000, 1 << 20), (5, 100)])
def test_equals_brute_force_also_in_small_chunks(spark, monkeypatch, pairs, part):
    monkeypatch.setattr(token_alignment, "CHUNK_PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "PART_CHARS", part)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", part)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("window", F.lit("clash"))
    found = {r[0]: tuple(r)[1:] for r in alignment(docs, A, B).collect()}
    expected = brute_force(TEXTS)
    assert len(found) == len(TEXTS)
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert sum(r[0] > 0 for r in expected) > 10


def test_an_empty_table_gives_no_rows(spark):
    assert alignment(spark.createDataFrame([], "doc_id long, text string"), A, B).isEmpty()
