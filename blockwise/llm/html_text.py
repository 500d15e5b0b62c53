"""Main text of web pages, found with the template that the pages of a host share.

Elements, named by their path, words within their path and whole blocks of text are tokens. Tokens that
occur equally often on every page of a host have the same occurrence vector and form an equivalence
class; a class is valid if its tokens are on nearly all pages, as often on each. The valid classes are
the host's template. What they leave open are slots: a block of text is a page's own if any word of it
is not the template's. All slots are extracted but those that the template shows to hold no main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read
from blockwise.session import checked_broadcast, materialize, ship_package

# A comment, an element whose content is no markup, a tag (also with a stray quote), or a declaration.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split()) | HEADINGS
ASIDE = frozenset("head nav header footer aside form dialog button select menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog footer header menu"
    " modal nav navbar navigation newsletter notice notices popup promo search share sidebar social sponsor sponsored subscribe widget".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = ("article", "main")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr"
    " main menu nav ol p pre search section table ul".split())
#: Open elements that the start of another one ends, and the elements beyond which it ends none.
ENDED = {
    **dict.fromkeys(BLOCKS, (frozenset(["p"]), frozenset(["table", "td", "th", "button"]))),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "table", "td", "th", "article", "section"])),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), frozenset(["dl", "table", "td", "th"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}
#: Ends the names of elements whose class, id or role says that they stand beside the main text.
BESIDE = "?"
#: Share of a host's pages that a template's tokens must be on, and pages that a host needs for a template.
SUPPORT = 0.8
LEAST_PAGES = 5
#: Words and blocks of text on at most this share of a host's pages in a batch are not counted there.
RARE = 0.25
#: Hosts whose templates are broadcast together at most.
TEMPLATES = 20_000
#: Shares of copied pages add up to whole numbers but for this.
ROUNDING = 1e-6
#: Sums that tell occurrence vectors apart are kept modulo a power of two.
VECTOR = (1 << 40) - 1
BLOCK_BREAK = "\n\n"


def _step(tag: str, attributes: str) -> str:
    """An element's name in paths, without numbers, which often tell pages apart."""
    if tag in HEADINGS or tag in ("html", "body"):
        return tag
    words = [w for m in NAMES.finditer(attributes) for w in re.split(r"[\W_]+", (m[1] or m[2] or m[3] or "").lower()) if w]
    beside = tag not in MAIN and not ASIDE_WORDS.isdisjoint(words)
    return ".".join([tag, *[w for w in words if not w.isdigit()][:2]]) + BESIDE * beside


def _end_implied(path: list[tuple[str, str, bool]], tag: str) -> None:
    """Close what the start of ``tag`` ends without an end tag."""
    if path and path[-1][0] == "head":
        path.pop()
    ended, scope = ENDED.get(tag, (frozenset(), frozenset()))
    for i in range(len(path) - 1, -1, -1) if ended else ():
        if path[i][0] in ended:
            del path[i:]
            return
        if path[i][0] in scope:
            return


def blocks(page: str, opened: Counter[tuple[str, ...]] | None = None) -> Iterator[tuple[tuple[str, ...], str]]:
    """Text blocks of a page outside elements like navigation and footers, with their containers' names.

    ``opened`` counts the containers by their path.
    """
    path: list[tuple[str, str, bool]] = []
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield tuple(name for _, name, _ in path if name), words

    for token in TOKEN.finditer(page):
        if not any(aside for *_, aside in path):
            text.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            text.append(" " if tag in ("br", "img", "wbr") else "")
        elif tag:
            yield from block()
            if token["end"]:
                if any(tag == t for t, *_ in path):
                    while path.pop()[0] != tag:
                        pass
                continue
            if tag not in VOID or tag == "hr":
                _end_implied(path, tag)
            if tag not in VOID and (not token["attributes"].endswith("/") or tag in CONTAINERS):
                name = _step(tag, token["attributes"])
                aside = tag in ASIDE and not (tag == "header" and any(t in MAIN for t, *_ in path))
                named = tag in CONTAINERS or name.endswith(BESIDE)
                path.append((tag, name if named else "", aside))
                if named and opened is not None and not any(aside for *_, aside in path):
                    opened[tuple(name for _, name, _ in path if name)] += 1
    if not any(aside for *_, aside in path):
        text.append(page[at:])
    yield from block()


def _token(path: tuple[str, ...], text: str, whole: bool = False) -> int:
    """A word within its path, or a ``whole`` block of text there, as a number."""
    return xxhash.xxh3_64_intdigest(text, 2 * xxhash.xxh32_intdigest("/".join(path)) + whole)


def _text_tokens(found: list[tuple[tuple[str, ...], str]]) -> Counter[int]:
    """How often each word occurs within its path, and each whole block of text."""
    words: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, text in found:
        words[path] += text.split(" ")
    out = Counter(_token(path, text, True) for path, text in found)
    for path, those in words.items():
        seed = 2 * xxhash.xxh32_intdigest("/".join(path))
        for word, times in Counter(those).items():
            out[xxhash.xxh3_64_intdigest(word, seed)] += times
    return out


def _occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per host and token: pages, least and most occurrences on a page, a sum that tells occurrence vectors apart, and text lengths.

    Elements have a path and the token 0; the empty path stands for whole pages. Pages count by their
    weight. ``known`` is the weight of the host's pages in the batch. Of their text, only the tokens ``sought``
    are counted, or if that is null, those on more than the share ``RARE`` of these pages.
    """
    elements: dict[tuple[str, str], list[int]] = {}
    hosts: dict[str, int] = {}
    known: dict[str, float] = defaultdict(float)
    parts, weights = [], [np.empty(0)]
    for host, page, weight, sought in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        opened: Counter[tuple[str, ...]] = Counter({(): 1})
        found = list(blocks(page, opened))
        chars: Counter[tuple[str, ...]] = Counter()
        for path, text in found:
            for depth in range(len(path) + 1):
                chars[path[:depth]] += len(text)
        mark = xxhash.xxh3_64_intdigest(page) & VECTOR
        for path, times in opened.items():
            row = elements.setdefault((host, "/".join(path)), [0, times, times, 0, 0])
            row[:] = row[0] + weight, min(row[1], times), max(row[2], times), (row[3] + mark * times) & VECTOR, row[4] + weight * chars[path]
        known[host] += weight
        counts = _text_tokens(found)
        if sought is not None:
            counts = {t: counts[t] for x in sought if (t := x % (1 << 64)) in counts}
        weights.append(np.full(len(counts), weight))
        part = np.empty((4, len(counts)), np.uint64)
        part[0], part[1] = hosts.setdefault(host, len(hosts)), np.fromiter(counts.keys(), np.uint64, len(counts))
        part[2], part[3] = np.fromiter(counts.values(), np.uint64, len(counts)), mark
        parts.append(part)
    own, token, times, mark = np.concatenate(parts, axis=1) if parts else np.empty((4, 0), np.uint64)
    order = np.lexsort((token, own))
    own, token, times, mark, weight = own[order], token[order], times[order], mark[order], np.concatenate(weights)[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(own) != 0) | (np.diff(token) != 0)))) if len(own) else np.empty(0, np.int64)
    texts = [np.add.reduceat(weight, first) if len(first) else first, *(f.reduceat(times, first) if len(first) else first for f in (np.minimum, np.maximum))]
    texts += [np.add.reduceat(times * mark, first) & np.uint64(VECTOR) if len(first) else first, np.zeros(len(first))]
    here = np.array([known[h] for h in hosts])[own[first].astype(np.int64)] if len(first) else np.empty(0)
    if batch["sought"].null_count:
        common = texts[0] > RARE * here
        first, here, texts = first[common], here[common], [x[common] for x in texts]
    texts.append(here)
    columns = [
        pa.array([h for h, _ in elements] + [list(hosts)[i] for i in own[first].tolist()], pa.string()),
        pa.array([p for _, p in elements] + [None] * len(first), pa.string()),
        pa.array(np.concatenate((np.zeros(len(elements), np.int64), token[first].view(np.int64)))),
    ]
    for i, column in enumerate(texts):
        kind = np.float64 if i in (0, 4, 5) else np.int64
        of_elements = [row[i] for row in elements.values()] if i < 5 else [known[h] for h, _ in elements]
        columns.append(pa.array(np.concatenate((np.array(of_elements, kind), column.astype(kind)))))
    return pa.RecordBatch.from_arrays(columns, ["host", "path", "token", "pages", "least", "most", "vector", "chars", "known"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, beside, texts): what the template of each host's pages (host, html) rules out as main text.

    ``beside`` has the paths of elements that a class word names as standing beside the main text, if most
    text lies elsewhere. ``texts`` has the words and blocks of the valid classes. Copies of a page count once; hosts with few pages have no template.
    """
    count = lambda rows: map_batches(
        rows.select("host", "html", "weight", "sought"), _occurrences,
        "host string, path string, token long, pages double, least long, most long, vector long, chars double, known double")
    keyed = pages.withColumn("mark", F.xxhash64("host", "html"))
    copies = materialize(keyed.groupBy("host", "mark").agg(F.count("*").alias("copies")))
    sizes = copies.groupBy("host").agg(F.count("*").alias("size")).filter(F.col("size") >= LEAST_PAGES)
    repeated = copies.filter("copies > 1").select("mark", (1 / F.col("copies")).alias("share"))
    weighted = keyed.join(checked_broadcast(sizes), "host").join(checked_broadcast(repeated), "mark", "left").withColumn("weight", F.coalesce("share", F.lit(1.0)))

    sums = [F.sum("pages").alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"), F.pmod(F.sum("vector"), F.lit(VECTOR + 1)).alias("vector"),
            F.sum("chars").alias("chars"), F.sum("known").alias("known")]
    total = lambda counted: counted.groupBy("host", "path", "token").agg(*sums)

    # Most words are on few pages. A token is counted in the batches where it is common; what it can have in the others is bounded.
    # If that could put it on most pages of the host, it is counted again, on all of them. Sorted pages make for few, large groups.
    counted = total(count(weighted.withColumn("sought", F.lit(None).cast("array<long>")).sortWithinPartitions("host"))).join(checked_broadcast(sizes), "host")
    missed = F.col("size") - F.col("known")
    possible = materialize(counted.filter(F.col("path").isNotNull() | (F.col("pages") + RARE * missed > SUPPORT * F.col("size") - ROUNDING)))
    partly = F.col("path").isNull() & (missed > ROUNDING)
    sought = materialize(possible.filter(partly).groupBy("host").agg(F.collect_list("token").alias("sought")))
    again = total(count(weighted.join(checked_broadcast(sought, TEMPLATES), "host"))).filter("path is null")
    tokens = materialize(possible.filter(~partly).drop("size").unionByName(again).filter(F.col("pages") > SUPPORT * LEAST_PAGES - ROUNDING))
    whole = tokens.filter("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    common = tokens.filter("path is null or path <> ''").join(whole, "host").filter(F.col("pages") > SUPPORT * F.col("all_pages") - ROUNDING)
    # Tokens of a valid class occur equally often on all pages that have them.
    steady = F.col("least") == F.col("most")
    common = common.withColumn("class_size", F.sum(steady.cast("int")).over(Window.partitionBy("host", "vector")))
    named = F.substring_index("path", "/", -1).endswith(BESIDE) & (F.col("chars") < 0.5 * F.col("all_chars"))
    return common.groupBy("host").agg(
        F.collect_set(F.when(named, F.col("path"))).alias("beside"),
        F.collect_set(F.when(F.col("path").isNull() & steady & (F.col("class_size") > 1), F.col("token"))).alias("texts"))


def extract(page: str, template: dict | None) -> str:
    """The page's text without what the host's template rules out.

    Without a template, the class words alone say what stands beside the main text. What lies in an article
    or main element stays even if the host repeats it, such as a heading. These elements are taken alone if
    they hold most of the text. A page that has nothing but ruled out text keeps it.
    """
    found = list(blocks(page))
    in_main = lambda path: any(name.split(".")[0] in MAIN for name in path)
    if template:
        beside, texts = set(template["beside"]), {t % (1 << 64) for t in template["texts"]}
        slots = [(path, text) for path, text in found if not any("/".join(path[: i + 1]) in beside for i in range(len(path)))]

        def repeated(path: tuple[str, ...], text: str) -> bool:
            """Whether the template has the text, but for the numbers of a counter, which is no heading."""
            own = [w for w in text.split(" ") if _token(path, w) not in texts]
            counter = len(own) <= text.count(" ") and HEADINGS.isdisjoint(path) and not any(c.isalpha() for w in own for c in w)
            return not own or counter or _token(path, text, True) in texts

        own = [(path, text) for path, text in slots if in_main(path) or not repeated(path, text)]
    else:
        slots = own = [(path, text) for path, text in found if not any(name.endswith(BESIDE) for name in path)]
    found = own or slots or found
    main = [text for path, text in found if in_main(path)]
    outside = sum(len(text) for path, text in found if not in_main(path) and not any(name.endswith(BESIDE) for name in path))
    return BLOCK_BREAK.join(main if main and sum(map(len, main)) >= outside else [text for _, text in found])


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` plus ``main_text``.

    Null or empty html gives an empty text, and so does a page without any; pages without a host share
    one template; repeated rows get equal texts. A column ``main_text`` is replaced.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    found = templates(pages.select(host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html")))
    found = found.select("host", F.struct("beside", "texts").alias("template"))
    rows = pages.drop("main_text").select(F.struct("*").alias("row"), host.alias("own_host"), F.coalesce(F.col(html_col), F.lit("")).alias("page"))
    joined = rows.join(checked_broadcast(found, TEMPLATES), F.col("own_host") == F.col("host"), "left")
    text = F.arrow_udf(lambda page, template: pa.array([extract(p.as_py(), t.as_py()) for p, t in zip(page, template, strict=True)], pa.string()), "string")
    return joined.select("row", text("page", "template").alias("main_text")).select("row.*", "main_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
