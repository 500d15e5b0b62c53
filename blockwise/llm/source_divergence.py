"""How far the sources of a language differ in the words they use.

A source's probability of a term depends only on how often the source has it, its count level. So each
(source, level) gets an indicator column over the terms, and the product of these columns with their
transpose is the joint table of levels of every two sources: how many terms have one level here and
another there. Each cell of a joint table is priced once. The product is taken over blocks of terms and,
where a language has many sources, over pairs of blocks of sources; all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import read, text_bytes
from blockwise.session import materialize, ship_package

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Probabilities are whole billionths.
SCALE = 1_000_000_000
#: Every term counts as having occurred so many times more.
PRIOR = 2
#: Sources in a block of columns, on average, and bounds of the terms in a block of rows.
SOURCES = 32
LEAST_TERMS, MOST_TERMS = 32, 1024
#: Different terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000
TEXT_BLOCK = 1 << 20
# Letters and all bytes of characters beyond ASCII make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, block by block."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + TEXT_BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each (lang, source, term); an empty term stands for the source itself."""
    ship_package(docs.sparkSession)

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            n = len(times)
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array(times.keys(), pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times.values(), pa.int64()), pa.array([docs[t] for t in times], pa.int64())], ["lang", "source", "term", "times", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                times, docs = groups.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                found: set[bytes] = set()
                for terms in _terms(text):
                    times.update(terms)
                    found.update(terms)
                docs.update(found)
            if sum(len(times) for times, _ in groups.values()) > HELD_TERMS:
                yield from rows(groups)
                groups.clear()
        yield from rows(groups)

    counted = docs.mapInArrow(run, "lang string, source string, term string, times long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))


def _probability(times: str, all_times: str, kept: str) -> Column:
    """Smoothed share of a term among all kept ones, in billionths; decimals keep it exact."""
    return F.expr(f"1 + {SCALE}BD * cast({times} + {PRIOR} as decimal(20)) div cast({all_times} + {PRIOR} * {kept} as decimal(20))").cast("long")


def _indicators(level: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A column over the terms for each source and level, the columns' prices, and each source's first column."""
    n, terms = level.shape
    _, first, column = np.unique(level + np.arange(n)[:, None] * (level.max() + 1), return_index=True, return_inverse=True)
    one_hot = np.zeros((terms, len(first)))
    one_hot[np.tile(np.arange(terms), n), column.ravel()] = 1
    return one_hot, price.ravel()[first], np.searchsorted(first // terms, np.arange(n))


def _pair_costs(cell: pa.Table) -> pa.Table:
    """Costs of every two sources, one of each side, summed over a block of terms.

    Rows without a term name a source with its probability of absent terms and the block's number of terms.
    """
    absent = pc.is_null(cell["term"])
    heads, uses = cell.filter(absent), cell.filter(pc.invert(absent))
    names, terms = heads["source"].to_pylist(), heads["n_terms"][0].as_py()
    level = np.zeros((len(names), terms), np.int64)
    price = np.repeat(heads["p"].to_numpy(), terms).reshape(level.shape)
    row = pc.index_in(uses["source"], heads["source"].combine_chunks()).to_numpy()
    column = pc.index_in(uses["term"], pc.unique(uses["term"])).to_numpy()
    level[row, column], price[row, column] = uses["times"].to_numpy(), uses["p"].to_numpy()

    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    a, b = (np.flatnonzero(heads["side"].to_numpy() == side) for side in (low, high))
    total = np.zeros((len(a), len(b)), np.int64)
    if total.size and terms:
        (left, p, starts), (right, q, ends) = (_indicators(level[x], price[x]) for x in (a, b))
        joint = (left.T @ right).astype(np.int64)
        gap = p[:, None] - q
        total = np.add.reduceat(np.add.reduceat(joint * (gap * gap // (p[:, None] + q)), starts, axis=0), ends, axis=1)
    pairs = [(names[i], names[j], v) for i, row in zip(a.tolist(), total.tolist(), strict=True) for j, v in zip(b.tolist(), row, strict=True) if i != j]
    pairs += [(y, x, v) for x, y, v in pairs] if low != high else []
    source, item, value = zip(*pairs, strict=True) if pairs else ((), (), ())
    lang = pa.array([cell["lang"][0].as_py()] * len(pairs), pa.string())
    return pa.table({"lang": lang, "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def _source_costs(sources: DataFrame, kept: DataFrame, levels: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    Terms that occur about equally often share blocks, so that a block has few levels.
    """
    band = F.floor(F.log2("times")).cast("int")
    sizes = kept.groupBy("lang", band.alias("band")).agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("size") / F.greatest(F.lit(LEAST_TERMS), F.expr(f"shiftright({MOST_TERMS}, greatest(0, band - 5))"))))
    dealt = kept.withColumn("band", band).join(sizes, ["lang", "band"]).select(
        "lang", "term", F.struct("band", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("part")).alias("block"))
    dealt = materialize(dealt)
    # Each language has an empty block too, so that sources without any term meet there.
    empty = sources.select("lang", F.struct(F.lit(-1).alias("band"), F.lit(0).cast("long").alias("part")).alias("block"), F.lit(0).cast("long").alias("n_terms")).distinct()
    blocks = dealt.groupBy("lang", "block").agg(F.count("*").alias("n_terms")).unionByName(empty)

    sides = F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCES)
    sided = materialize(sources.withColumn("sides", sides).withColumn("side", F.pmod(F.xxhash64("source"), F.col("sides"))))
    heads = sided.join(blocks, "lang").select("lang", "source", "side", "sides", "block", "n_terms", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("times"), F.col("absent").alias("p"))
    uses = levels.join(dealt, ["lang", "term"]).join(sided.select("lang", "source", "side", "sides"), ["lang", "source"])
    rows = heads.unionByName(uses.select("lang", "source", "side", "sides", "block", F.lit(0).cast("long").alias("n_terms"), "term", "times", "p"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    rows = rows.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other", "sides")
    costs = rows.groupBy("lang", "block", "low", "high").applyInArrow(_pair_costs, "lang string, source string, item string, value long")
    return costs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS
) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and of characters beyond ASCII. A language keeps those in at least
    ``least_documents`` of its documents. Two probabilities p and q of a term, in billionths, cost
    (p - q)^2 / (p + q), rounded down. Rows of part ``pair`` compare a source with every other one of its
    language, summed over all kept terms; those of part ``term`` are the ``top`` terms that the source has
    more often than its language. Ties go to the smaller item.

    Null texts, languages and sources count as empty ones, and each repeated row counts. Sources without
    terms are compared too. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))], text_bytes(text_col).alias("text"))
    counted = materialize(term_counts(rows))
    terms = counted.filter("term <> ''")
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times")).filter(F.col("docs") >= least_documents)
    kept = materialize(kept.select("lang", "term", "times"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("times").alias("lang_times"))
    used = terms.select("lang", "source", "term", "times").join(kept.select("lang", "term", F.col("times").alias("term_times")), ["lang", "term"])

    none = F.lit(0).cast("long")
    sources = counted.filter("term = ''").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("times").alias("source_times")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").withColumn("source_times", F.coalesce("source_times", none)).withColumn("kept", F.coalesce("kept", none))
    sources = materialize(sources.withColumn("absent", F.when(F.col("kept") > 0, _probability("0", "source_times", "kept"))))
    levels = used.join(sources, ["lang", "source"]).withColumn("p", _probability("times", "source_times", "kept"))
    levels = materialize(levels.withColumn("q", _probability("term_times", "lang_times", "kept")).select("lang", "source", "term", "times", "p", "q"))

    pairs = _source_costs(sources.select("lang", "source", "absent"), kept, levels.drop("q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = levels.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    above = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(above.withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents table differ, pair by pair and in their most telling terms."""
    return divergence(read(spark, data_dir, "documents"))
