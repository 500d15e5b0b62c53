"""Dimension records from fetched pages: bare JSON arrays of objects, one page per response.

Each page body is parsed once into VARIANT and exploded into one row per element; the wanted
attributes are read as text when present and textual. The result has the feed's shape (``id``,
attributes, ``fetched_at``) and goes on to staging and ``merge_dimension``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.operators.records import element_field, unwrap_json
from blockwise.schemas import BEER_ATTRS


def pages_to_feed(
    pages: DataFrame, key: str = "id", attrs: list[str] | None = None, body: str = "body", fetched_at: str = "fetched_at"
) -> DataFrame:
    """One row per record of every successful page: integer ``key``, text attributes, fetch time, ``pos`` in the page.

    Pages whose status is not 200 or whose body is not a JSON array give no rows; elements without
    an integer key are dropped, since a dimension row needs its key.
    """
    attrs = BEER_ATTRS if attrs is None else attrs
    ok = pages.filter(F.coalesce(F.col("status") == 200, F.lit(False))) if "status" in pages.columns else pages
    elements = unwrap_json(ok.select(fetched_at, body), key=None, body=body)
    e = F.col("element")
    rows = elements.select(
        element_field(e, f"$.{key}", "BIGINT", "bigint").alias(key),
        *[element_field(e, f"$.{a}").alias(a) for a in attrs],
        F.col(fetched_at).alias("fetched_at"), "pos",
    )
    return rows.filter(F.col(key).isNotNull())
