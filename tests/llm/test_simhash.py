"""SimHash components against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from blockwise.llm import simhash

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, shingle=4):
    words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits=4):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), d), d)
    return sorted((d, f"{prints[i]:016x}", smallest[find(i)]) for i, (d, _) in enumerate(rows))


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"Wörd{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "two words\x0bhere"), (5, "two words\x0bhere")]
    for i in range(25):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 300]))
        for copy in range(rng.choice([1, 2, 12])):
            if copy % 3 == 2:
                words = [*words[:-1], rng.choice(vocabulary)]
            rows.append((len(rows) + 10, " ".join(words)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = sorted(tuple(r) for r in simhash.near_duplicates(df).collect())
    assert got == plain_components(rows)
    assert len({r[2] for r in got}) < len(rows) - 10
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in got})


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_text_is_read_whole(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000)) + "  end " + "x" * 3000
    monkeypatch.setattr(simhash, "TEXT_BLOCK", 256)
    assert simhash.fingerprint(text.encode(), 4) & (2**64 - 1) == plain_fingerprint(text)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 2**62))
    close = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (150, 2))}
    far = {int(x) for x in rng.integers(0, 2**62, 50)}
    df = spark.createDataFrame([(x,) for x in close | far], "fp long")
    root = {r.node: r.root for r in simhash.components(simhash.links(df)).collect()}
    assert {x: root.get(x, x) for x in close} == dict.fromkeys(close, min(close))
    assert not far & root.keys()


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 101)], "a long, b long")
    root = {r.node: r.root for r in simhash.components(edges).collect()}
    assert root == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}
