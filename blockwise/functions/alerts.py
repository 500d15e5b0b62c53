"""The daily threshold alert and its message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockwise.functions.timefmt import format_minute

# Alert rule defaults: a block alerts when its max is strictly above the limit or its label is listed.
DEFAULT_LIMIT = 220
DEFAULT_LABELS = ("high",)

# Message templates of the alert mail; <date> is the block start in minute form.
ALERT_SUBJECT = "ALERT! Carbon intensity above normal values! ({date})"
NORMAL_SUBJECT = "Carbon intensity between normal values ({date})"
BODY_TEMPLATE = "Maximum intensity: {max}\nIndex: {index}"


def threshold_alert(max_col: Column, index_col: Column, limit: int = DEFAULT_LIMIT, labels=DEFAULT_LABELS) -> Column:
    """True when max > limit or the label equals one of ``labels`` exactly; never NULL.

    A NULL max is not above the limit and a NULL label matches nothing; case and spaces count.
    """
    above = F.coalesce(max_col > F.lit(limit), F.lit(False))
    labelled = F.coalesce(index_col.isin(list(labels)), F.lit(False))
    return above | labelled


def _fill(template: str, **parts: Column) -> Column:
    pieces, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            pieces.append(F.lit(head))
        pieces.append(parts[name])
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def alert_subject(alert: Column, from_date: Column) -> Column:
    date = format_minute(from_date)
    return F.when(alert, _fill(ALERT_SUBJECT, date=date)).otherwise(_fill(NORMAL_SUBJECT, date=date))


def alert_body(max_col: Column, index_col: Column) -> Column:
    """Body text; a NULL max or label shows as empty text."""
    return _fill(
        BODY_TEMPLATE,
        max=F.coalesce(max_col.cast("string"), F.lit("")),
        index=F.coalesce(index_col, F.lit("")),
    )
