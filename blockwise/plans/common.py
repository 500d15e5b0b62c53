"""Shared loading for queries: UTC session time and explicit-schema table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwise.session import use_utc
from blockwise.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame] | DataFrame:
    """Read the named tables after pinning the session time zone to UTC."""
    use_utc(spark)
    found = [read_table(spark, data_dir, n) for n in names]
    return found[0] if len(found) == 1 else found
