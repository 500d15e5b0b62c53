"""Time expressions of the API and snapshot formats. All results are UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute form used by the API and snapshots, e.g. 2024-11-03T00:00Z.
MINUTE_PATTERN = "yyyy-MM-dd'T'HH:mm'Z'"
MINUTE_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z\z"
# Second form with an explicit offset, e.g. 2024-11-03T00:00:00+00:00 or ...-05:30.
OFFSET_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"

DAY_SECONDS = 86_400


def utc(value: str | dt.datetime) -> dt.datetime:
    """Parse a parameter such as ``2024-11-01T00:00Z`` into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC parameter, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(int(utc(value).timestamp())))


def parse_timestamp(text: Column) -> Column:
    """Parse the API's two time forms into a UTC timestamp; anything else is NULL.

    The minute form must end in a literal ``Z``; the second form carries an offset that is applied.
    """
    minute = F.when(
        text.rlike(MINUTE_REGEX),
        F.try_to_timestamp(F.concat(F.substring(text, 1, 16), F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mmXXX")),
    )
    offset = F.when(text.rlike(OFFSET_REGEX), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    return F.coalesce(minute, offset)


def format_minute(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mmZ`` (the session time zone must be UTC)."""
    return F.date_format(ts, MINUTE_PATTERN)


def day_start(ts: Column) -> Column:
    """00:00 UTC of the day of ``ts``."""
    return F.date_trunc("day", ts)


def snap_day_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """Widen ``[start, end)`` to 00:00 of the first day and 23:59 of the day of ``end``."""
    return day_start(start), day_start(end) + F.expr("INTERVAL '23:59' HOUR TO MINUTE")


def add_seconds(ts: Column, seconds) -> Column:
    """``ts`` shifted by a whole number of seconds (a column or a Python int)."""
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_seconds(F.unix_seconds(ts) + s)


def floor_to_block(ts: Column, anchor: str | dt.datetime, block_hours) -> Column:
    """Start of the block ``[anchor + k*size, anchor + (k+1)*size)`` that holds ``ts``.

    Works in whole microseconds so the bucket is exact for any anchor and any length; ``block_hours``
    may be a column (per-site lengths) or an int.
    """
    size = (block_hours if isinstance(block_hours, Column) else F.lit(int(block_hours))).cast("long") * F.lit(
        3_600_000_000
    )
    a = F.lit(int(utc(anchor).timestamp()) * 1_000_000)
    k = F.floor((F.unix_micros(ts) - a) / size)
    return F.timestamp_micros(a + k * size)
