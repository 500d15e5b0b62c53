"""Block and staging tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from blockwise.schemas import BLOCK_DDL, BLOCK_COLUMNS


def create_block_tables(
    spark: SparkSession, namespace: str, location: str, table: str = "intensity_blocks", month_partitioned: bool = False
) -> list[str]:
    """Create ``namespace.table`` and ``namespace.table_stg`` with the declared columns if absent.

    Existing tables are left as they are, rows included; creating twice equals creating once.
    Each table is stored as Parquet under ``location/<name>``. With ``month_partitioned`` the
    target gets a ``from_month`` partition column so upserts rewrite only touched months.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    names = [table, f"{table}_stg"]
    for name in names:
        partition = ", from_month STRING) USING parquet PARTITIONED BY (from_month)" if (month_partitioned and name == table) else ") USING parquet"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({BLOCK_DDL}{partition} LOCATION '{location}/{name}'"
        )
    return [f"{namespace}.{n}" for n in names]


def describe_columns(spark: SparkSession, qualified: list[str]) -> DataFrame:
    """One row per table and column as the catalog describes them, with 1-based position."""
    rows = []
    for q in qualified:
        for i, c in enumerate(spark.catalog.listColumns(q), start=1):
            rows.append((q.split(".")[-1], c.name, i, c.dataType))
    schema = StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("position", IntegerType()), StructField("data_type", StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def append_load(batch: DataFrame, table: str) -> None:
    """Append ``batch`` to ``table`` matching columns by name, with no duplicate check."""
    spark = batch.sparkSession
    order = [f.name for f in spark.table(table).schema.fields]
    batch.select(*order).write.insertInto(table, overwrite=False)


def stage_reload(batch: DataFrame, stage: str) -> None:
    """Empty the staging table and load ``batch`` into it in the table's declared order and types.

    ``INSERT OVERWRITE`` replaces the table's contents in one commit; reloading the same batch
    leaves the same rows, and another batch leaves only that batch.
    """
    spark = batch.sparkSession
    fields = spark.table(stage).schema.fields
    batch.select(*[batch[f.name].cast(f.dataType) for f in fields]).write.insertInto(stage, overwrite=True)


def seed_table(df: DataFrame, table: str) -> None:
    """Load the current contents of a stored table (e.g. the block table before a run)."""
    df.select(*BLOCK_COLUMNS).write.insertInto(table, overwrite=True)
