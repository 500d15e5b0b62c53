"""Tables that change all at once: data goes to new folders, and a list says which folders count.

Every commit appends one file to the list, so readers see all of a change or nothing of it. Folders are
never written twice; earlier versions stay readable until their owner removes them. A table has one
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockwise.operators.merge import merge_upsert
from blockwise.schemas import BLOCK_COLUMNS, BLOCK_KEYS, BLOCKS
from blockwise.session import materialize
from blockwise.sinks.partitioned import MONTH, clustered, existing_table, partitions_of, with_month

LIST_SCHEMA = "version long, part string, folder string"


class FolderList:
    """Which folder holds each part of a table, for every version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def folders(self, version: int | None = None) -> dict[str, str]:
        """Folders by part as of ``version``, by default the newest; none before the first commit."""
        rows = existing_table(self.spark, self.path)
        if rows is None:
            return {}
        rows = rows if version is None else rows.filter(F.col("version") == version)
        newest = rows.agg(F.max("version")).first()[0]
        return {r.part: r.folder for r in rows.filter(F.col("version") == newest).collect() if r.folder}

    def commit(self, folders: dict[str, str]) -> int:
        """Make ``folders`` the newest version and return its number, from 1."""
        before = existing_table(self.spark, self.path)
        version = 1 + ((before.agg(F.max("version")).first()[0] or 0) if before is not None else 0)
        rows = [(version, part, folder) for part, folder in sorted(folders.items())] or [(version, "", None)]
        self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return version


class VersionedTable:
    """A table that is replaced whole, such as a dimension."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.list = FolderList(spark, f"{path}_versions")

    def read(self) -> DataFrame:
        folders = self.list.folders()
        if folders:
            return self.spark.read.schema(self.schema).parquet(folders["all"])
        stored = existing_table(self.spark, self.path)  # written in place, before the first commit
        return self.spark.createDataFrame([], self.schema) if stored is None else stored

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may be computed from the table, as its new contents."""
        folder = f"{self.path}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        self.list.commit({"all": folder})
        return self.read()


class MonthTable:
    """Block rows stored by the month of ``from_date``; a change rewrites only the months it touches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.list = FolderList(spark, f"{path}_versions")

    def folders(self, version: int | None = None) -> dict[str, str]:
        found = self.list.folders(version)
        if not found and version is None and (stored := existing_table(self.spark, self.path)) is not None and MONTH in stored.columns:
            # Written in place, before the first commit.
            return {month: f"{self.path}/{MONTH}={month}" for month in partitions_of(stored, MONTH)}
        return found

    def read(self, months: list[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows, or only those of some months, whose folders alone are opened."""
        found = [folder for month, folder in self.folders(version).items() if months is None or month in months]
        return self.spark.read.schema(BLOCKS).parquet(*found) if found else self.spark.createDataFrame([], BLOCKS)

    def replace(self, rows: DataFrame, months: list[str] | None = None) -> int:
        """Make ``rows`` the contents of ``months`` (by default of the whole table) and return the version.

        The rows must lie in these months, and may be computed from the table.
        """
        folder = f"{self.path}-{uuid.uuid4().hex[:12]}"
        clustered(with_month(rows.select(*BLOCK_COLUMNS)), MONTH, "site_id", "from_date").write.partitionBy(MONTH).parquet(folder)
        kept = {} if months is None else {month: f for month, f in self.folders().items() if month not in months}
        stored = existing_table(self.spark, folder)
        written = partitions_of(stored, MONTH) if stored is not None and MONTH in stored.columns else []
        return self.list.commit(kept | {month: f"{folder}/{MONTH}={month}" for month in written})

    def merge(self, batch: DataFrame) -> int:
        """Upsert ``batch``, stored rows with one per key, and return the version."""
        months = partitions_of(with_month(batch), MONTH)
        return self.replace(merge_upsert(self.read(months), batch), months)


def retract(table: MonthTable, taken: DataFrame, remaining: DataFrame, before: int) -> int:
    """Leave the table as if the deliveries ``taken`` had never been merged, and return the version.

    Keys of ``taken`` get the values that ``remaining`` (one row per key) has for them, or else their rows as
    of version ``before``, repeats included; keys that neither has go. All other rows stay.
    """
    keys = materialize(taken.select(*BLOCK_KEYS).distinct())
    months = partitions_of(with_month(keys), MONTH)
    first = materialize(table.read(months, before).join(keys, BLOCK_KEYS, "left_semi"))
    again = materialize(remaining.select(*BLOCK_COLUMNS).join(keys, BLOCK_KEYS, "left_semi"))
    others = table.read(months).join(keys, BLOCK_KEYS, "left_anti")
    return table.replace(others.unionByName(merge_upsert(first, again)), months)
