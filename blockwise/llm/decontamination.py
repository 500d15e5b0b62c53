"""Find benchmark passages in training documents with a positional inverted index.

Every window of consecutive benchmark words is looked up by its rarest terms. Their postings, moved
back by the terms' places in the item, must meet at one position; the few places where they do are
then compared word by word. Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.common import read
from blockwise.session import checked_broadcast, run_dir

WINDOW_WORDS = 10
#: Terms of a window whose postings are intersected.
PROBES = 2
# Words are runs of digits, ASCII letters and anything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: Column) -> Column:
    """Words in their own case; a separator at either end leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    words = F.filter(_split(ascii_lower(F.col(text_col))), lambda w: w != "")
    return benchmark.select(F.col(item_col).alias("item_id"), words.alias("item")).filter(F.size("item") > 0).distinct()


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, version, pos, term) of the given terms in the documents.

    The terms are found by full lower case, which is cheap, and then compared by ASCII lower case.
    """
    exploded = docs.select("id", "version", F.posexplode(_split(F.col("text"))).alias("pos", "word"))
    terms = checked_broadcast(terms.select("term", F.lower("term").alias("folded")))
    same = (F.lower("word") == F.col("folded")) & (ascii_lower(F.col("word")) == F.col("term"))
    return exploded.join(terms, same).select("id", "version", "pos", "term")


def _probes(docs: DataFrame, items: DataFrame, window: int, probes: int) -> DataFrame:
    """Items with windows that can occur: (item_id, item, key, windows).

    ``windows`` has the places of each such window's rarest terms in the item.
    """
    placed = items.select("item_id", "item", F.posexplode("item").alias("at", "term"))
    times = _occurrences(docs, placed.select("term").distinct()).groupBy("term").agg(F.count("*").alias("times"))
    ranked = placed.join(times, "term", "left").groupBy("item_id", "item").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("times", F.lit(0)).alias("times")))).alias("places"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("item") - window))
    rare = F.transform(starts, lambda s: F.slice(F.array_sort(F.transform(
        F.slice("places", s + 1, window), lambda t: F.struct(t["times"].alias("times"), t["at"].alias("at")))), 1, probes))
    windows = F.transform(F.filter(rare, lambda r: r[0]["times"] > 0), lambda r: F.transform(r, lambda t: t["at"]))
    return ranked.select("item_id", "item", F.xxhash64("item_id", "item").alias("key"), windows.alias("windows")).filter(F.size("windows") > 0)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))


def proximity_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    slack: int = 0, window: int = WINDOW_WORDS, probes: int = PROBES,
) -> DataFrame:
    """Where a window's words stand in the item's order with at most ``slack`` other words between.

    Rows are distinct (id, version, item_id, item, base): ``item`` holds the item's words and ``base``
    the position its first word would have, which may lie before the document's start. Without
    ``slack``, only the rarest terms of a window are compared.
    """
    keyed = _keyed(docs, id_col, text_col)
    folder = run_dir(docs.sparkSession, "postings")
    items = _stored(_probes(keyed, _items(benchmark, item_col, "text"), window, probes), f"{folder}/items")
    sought = items.select("key", F.array_min(F.transform("windows", F.size)).alias("least"), F.explode(F.array_distinct(F.flatten("windows"))).alias("at"), "item")
    sought = sought.select("key", "least", "at", F.get("item", F.col("at")).alias("term"))
    postings = _stored(_occurrences(keyed, sought.select("term").distinct()), f"{folder}/postings")

    adjusted = postings.join(checked_broadcast(sought), "term").withColumn("base", F.col("pos") - F.col("at"))
    # Positions at most ``slack`` apart share a range of twice that length, which holds few of them.
    near = F.floor(F.col("base") / (slack + 1))
    adjusted = adjusted.withColumn("near", F.explode(F.array(near, near + 1) if slack else F.array(near)))
    met = adjusted.groupBy("id", "version", "key", "least", "near").agg(F.collect_set(F.struct("base", "at")).alias("met"))
    met = met.filter(F.size("met") >= F.col("least")).join(checked_broadcast(items), "key")
    together = lambda first: F.exists("windows", lambda places: F.forall(places, lambda at: F.exists("met", lambda m: (
        m["at"] == at) & m["base"].between(first["base"], first["base"] + slack))))
    met = met.withColumn("base", F.explode(F.transform(F.filter("met", together), lambda m: m["base"])))
    met = met.select("id", "version", "item_id", "item", "base").distinct()
    return _in_order(keyed, met, slack, window) if slack else met


def _in_order(keyed: DataFrame, met: DataFrame, slack: int, window: int) -> DataFrame:
    """The places of ``met`` near which all words of a window occur in order, with the exact ``base``."""
    places = met.groupBy("id", "version").agg(F.collect_list(F.struct("item_id", "item", "base")).alias("places"))
    texts = keyed.select(F.col("id").alias("own"), F.col("version").alias("v"), _split(ascii_lower(F.col("text"))).alias("words"))
    found = texts.join(places, F.col("own").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version")))
    found = found.select("id", "version", "words", F.explode("places").alias("place")).select("id", "version", "words", "place.*")
    length = F.least(F.lit(window), F.size("item"))
    found = found.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("item") - length)))
    found = found.withColumn("base", F.explode(F.sequence(F.col("base") - slack, F.col("base"))))
    first = F.col("base") + F.col("start")

    def follow(at: Column, word: Column) -> Column:
        """The next place of ``word`` after ``at``, or null."""
        ahead = F.array_position(F.slice("words", at + 2, slack + 1), word)
        return F.when(ahead > 0, at + ahead.cast("int"))

    last = F.aggregate(F.slice("item", F.col("start") + 2, length - 1), first, follow)
    found = found.filter((first >= 0) & (F.get("words", first) == F.get("item", F.col("start"))))
    return found.filter(last - first < length + slack).select("id", "version", "item_id", "item", "base").distinct()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, however often ``body`` or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _exact(words: Column, place: Column, window: int) -> Column:
    """Start positions in ``words`` of the item's windows that occur there with the item at ``place``."""
    equal = F.transform(place["item"], lambda w, i: F.coalesce(F.get(words, place["base"] + i) == w, F.lit(False)))
    length = F.least(F.lit(window), F.size(place["item"]))
    starts = F.sequence(F.lit(0), F.size(place["item"]) - length)
    found = _let(equal, lambda e: F.filter(starts, lambda s: F.forall(F.slice(e, s + 1, length), lambda x: x)))
    return F.struct(place["item_id"].alias("item_id"), length.alias("length"), F.transform(found, lambda s: place["base"] + s).alias("starts"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    window: int = WINDOW_WORDS, probes: int = PROBES,
) -> DataFrame:
    """All columns of ``docs`` plus ``leaks``: n_words, n_hit and the sorted item ids ``items`` (as text).

    A word is hit when it lies in ``window`` consecutive words of a benchmark item; an item with fewer
    words must occur whole. Case differs only in A-Z. Null texts have no words; items without words
    match nothing; repeated rows get equal results; empty tables work. A column ``leaks`` is replaced.
    """
    places = proximity_matches(docs, benchmark, id_col, text_col, item_col, 0, window, probes)
    places = places.groupBy("id", "version").agg(F.collect_list(F.struct("item_id", "item", "base")).alias("places"))
    rows = docs.drop("leaks").select(F.struct("*").alias("row"), F.col(id_col).alias("own"), F.xxhash64(text_col).alias("v"))
    joined = rows.join(places, F.col("own").eqNullSafe(F.col("id")) & (F.col("v") == F.col("version")), "left")
    joined = joined.select("row", "places", _split(F.col("row")[text_col]).alias("words"))
    size = F.size("words")
    n_words = size - (F.col("words")[0] == "").cast("int") - ((size > 1) & (F.element_at("words", -1) == "")).cast("int")
    lowered = F.when(F.col("places").isNotNull(), F.transform("words", ascii_lower))
    hits = _let(lowered, lambda words: F.filter(F.transform("places", lambda p: _exact(words, p, window)), lambda h: F.size(h["starts"]) > 0))
    found = joined.select("row", n_words.cast("long").alias("n_words"), hits.alias("hits"))
    hit = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.flatten(
        F.transform(h["starts"], lambda s: F.sequence(s, s + h["length"] - 1))))))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    none = F.array().cast("array<string>")
    leaks = F.struct("n_words", F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"), F.coalesce(items, none).alias("items"))
    return found.select("row", F.when(F.col("hits").isNull(), F.struct("n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))).otherwise(leaks).alias("leaks")).select("row.*", "leaks")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which items they come from."""
    found = contamination(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))
