"""Typed tables from JSON bodies without known fields. The bodies are made up for the tests."""

from blockwise.operators.infer import json_table

BODIES = [
    '{"data":[{"id":1,"a":{"Deep":{"x":1.5}},"flag":true,"any":1,"list":[1,2],"none":null}]}',
    '[{"id":2,"a":{"Deep":{"x":2}},"flag":false,"any":"one","big":12345678901234567890},7]',
    '{"data":[]}', '{"error":"busy"}', "<html>", '{"data":[{"id":3}', None, "[] []",
]


def test_fields_types_and_quarantine(spark, tmp_path):
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "n int, body string")
    report = json_table(rows, f"{tmp_path}/table", f"{tmp_path}/bad")
    assert {r.field: tuple(r)[1:] for r in report.collect()} == {
        "id": ("bigint", False, 2, 2), "a.Deep.x": ("double", False, 2, 2), "flag": ("boolean", False, 2, 2), "any": ("string", True, 2, 2),
        "list": ("string", False, 1, 1), "none": ("string", False, 0, 0), "big": ("double", False, 1, 1)}
    table = {r["id"]: r for r in spark.read.parquet(f"{tmp_path}/table").collect()}
    assert (table[1]["any"], table[1]["list"], table[2]["a.Deep.x"], table[1]["big"]) == ("1", "[1,2]", 2.0, None)
    assert {(r.n, r.reason) for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == {
        (3, "no_envelope"), (4, "not_json"), (5, "not_json"), (6, "not_json"), (7, "not_json")}


def test_bodies_without_records_make_no_table(spark, tmp_path):
    rows = spark.createDataFrame([("[]",), ("x",)], "body string")
    assert json_table(rows, f"{tmp_path}/table", f"{tmp_path}/bad").isEmpty()
