"""Typed tables from JSON bodies whose fields nobody has named in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwise.operators.records import NO_ENVELOPE, NOT_JSON, _parse_body
from blockwise.session import materialize

#: Names of a value's place within its record are joined with this.
STEP = "."


def split_bodies(bodies: DataFrame, key: str = "data") -> tuple[DataFrame, DataFrame]:
    """Records (VARIANT ``record``) of the bodies (``body``), and the bodies without any array of them.

    Records are the objects in a bare array or in the array under ``key``. The others keep their columns and
    get a ``reason``: ``not_json`` or ``no_envelope``.
    """
    root = bodies.withColumn("_root", _parse_body(F.col("body")))
    array = F.coalesce(F.try_variant_get("_root", "$", "array<variant>"), F.try_variant_get("_root", f"$.{key}", "array<variant>"))
    parsed = root.withColumn("_records", array)
    records = parsed.select(F.explode("_records").alias("record")).filter(F.schema_of_variant("record").startswith("OBJECT"))
    bad = parsed.filter(F.col("_records").isNull()).withColumn("reason", F.when(F.col("_root").isNull(), NOT_JSON).otherwise(NO_ENVELOPE))
    return records, bad.drop("_root", "_records")


def _kind(value: Column) -> Column:
    """``whole``, ``number``, ``boolean`` or ``text`` (arrays too); NULL for a JSON null."""
    found = F.schema_of_variant(value)
    return (
        F.when(found == "VOID", F.lit(None).cast("string")).when(found == "BIGINT", "whole")
        .when(found.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number").when(found == "BOOLEAN", "boolean").otherwise("text"))


def infer_fields(records: DataFrame) -> list[tuple[list[str], str, bool]]:
    """Place, type and whether kinds are mixed, for every field of the records.

    A field is ``bigint`` if all its values are whole numbers of 64 bits, ``double`` if all are numbers,
    ``boolean`` if all are booleans, and ``string`` otherwise or without values. Objects are opened level by
    level; each level is counted where the records lie, and only the fields reach the driver.
    """
    spark, fields = records.sparkSession, []
    level = records.select(F.array().cast("array<string>").alias("place"), F.col("record").alias("value"))
    while True:
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("inner")))
        inside = inside.select(F.concat("place", F.array("key")).alias("place"), F.col("inner").alias("value"))
        nested = F.schema_of_variant("value").startswith("OBJECT")
        kinds = inside.groupBy("place").agg(F.collect_set(F.when(~nested, _kind(F.col("value")))).alias("kinds"), F.bool_or(nested).alias("nested"), F.bool_or(~nested).alias("plain"))
        found = kinds.collect()
        for row in found:
            if row.plain:
                kinds = set(row.kinds)
                mixed = len({"number" if k == "whole" else k for k in kinds}) > 1
                only = {frozenset(["whole"]): "bigint", frozenset(["number"]): "double", frozenset(["whole", "number"]): "double", frozenset(["boolean"]): "boolean"}
                fields.append((row.place, only.get(frozenset(kinds), "string"), mixed))
        if not any(row.nested for row in found):
            return sorted(fields)
        level = inside.filter(nested)


def json_table(bodies: DataFrame, path: str, quarantine_path: str, key: str = "data") -> DataFrame:
    """Write the records of the bodies as a typed table to ``path`` and report its fields.

    Nested fields become columns named by their place, such as ``run.accuracy``. Bodies without records go
    to ``quarantine_path`` with a reason. The report has a row for each field: ``field``, ``type``,
    ``mixed`` (values of different JSON kinds occur), ``n_values`` and ``n_distinct``, read from the table.
    """
    spark = bodies.sparkSession
    records, bad = split_bodies(bodies, key)
    bad.write.mode("append").parquet(quarantine_path)
    records = materialize(records)
    fields = infer_fields(records)
    report = "field string, type string, mixed boolean, n_values long, n_distinct long"
    if not fields:
        return spark.createDataFrame([], report)
    place = lambda steps: "$" + "".join(f'["{s}"]' for s in steps)
    records.select(*[F.try_variant_get("record", place(steps), kind).alias(STEP.join(steps)) for steps, kind, _ in fields]).write.parquet(path)
    table = spark.read.parquet(path)
    values = F.array(*[F.struct(F.lit(STEP.join(s)).alias("field"), F.lit(k).alias("type"), F.lit(m).alias("mixed"), F.col(f"`{STEP.join(s)}`").cast("string").alias("value")) for s, k, m in fields])
    return table.select(F.inline(values)).groupBy("field", "type", "mixed").agg(F.count("value").alias("n_values"), F.countDistinct("value").alias("n_distinct"))
