"""Response parsing and validation on small hand-built responses."""

import datetime as dt

from pyspark.sql import functions as F

from blockwise.functions.timefmt import parse_timestamp
from blockwise.operators import records
from blockwise.schemas import RESPONSES

T0 = dt.datetime(2024, 11, 3, 8, 0, tzinfo=dt.timezone.utc)


def rec(frm, to, mx, av, mn, idx):
    inner = ",".join(
        f'"{k}":{v}' for k, v in (("max", mx), ("average", av), ("min", mn), ("index", idx)) if v is not ...
    )
    return f'{{"from":"{frm}","to":"{to}","intensity":{{{inner}}}}}'


def responses(spark, rows):
    full = [(i, 7, "daily", f"u{i}", T0, T0 + dt.timedelta(minutes=i), 24, status, body) for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSES)


GOOD = '{"data":[' + rec("2024-11-03T00:00Z", "2024-11-04T00:00Z", 230, 180, 120, '"high"') + "," + rec(
    "2024-11-04T00:00:00+00:00", "2024-11-05T00:00:00+00:00", 210, 170, 100, '"moderate"') + "]}"


def test_response_cases(spark):
    # Responses made up for the test, including deliberately broken bodies.
    df = responses(spark, [
        (200, GOOD),
        (200, '{"data":[]}'),
        (200, '{"error":{"code":400}}'),
        (200, "<html><body>down</body></html>"),
        (500, "Internal error"),
        (None, None),
        (200, '{"data":[{"from":"2024-11-03T00:00Z"'),
        (200, '{"data":[]} trailing'),
        (200, '{"data":{"a":1}}'),
        (200, None),
    ])
    reasons = {r.response_id: r.reason for r in records.response_quarantine(df).collect()}
    assert reasons == {
        2: "no_envelope", 3: "not_json", 4: "http_error", 5: "http_error", 6: "not_json", 7: "not_json",
        8: "no_envelope", 9: "not_json",
    }
    recs = records.unwrap_envelope(df).orderBy("response_id", "pos").collect()
    assert [(r.response_id, r.pos) for r in recs] == [(0, 0), (0, 1)]
    split = {r.response_id: (r.ok, r.error_text) for r in records.split_responses(df).collect()}
    assert split[3] == (True, None) and split[4] == (False, "Internal error") and split[5] == (False, None)


def test_values_keep_json_types(spark):
    # Records made up for the test, with deliberately mistyped and out-of-range values.
    body = '{"data":[' + ",".join([
        rec("2024-11-03T00:00Z", "2024-11-04T00:00Z", 12.5, '"12"', "null", '"low"'),
        rec("2024-11-03T00:00Z", "2024-11-04T00:00Z", 40000, 1, ..., 5),
        rec("2024-11-03T00:00Z", "2024-11-03T00:00Z", 1, 1, 1, '"low"'),
        rec("2024-11-03T00:00Z", "2024-11-04T00:00Z", 1, 1, 1, '"' + "x" * 51 + '"'),
        rec("2024-11-03T00:00", "2024-11-04T00:00Z", 1, 1, 1, '"low"'),
    ]) + "]}"
    df = responses(spark, [(200, body)])
    rows = records.unwrap_envelope(df).orderBy("pos").collect()
    assert (rows[0].max, rows[0].average, rows[0].min, rows[0]["index"]) == (None, None, None, "low")
    assert (rows[1].max, rows[1].min, rows[1]["index"]) == (40000, None, None)
    reasons = {r.pos: r.reason for r in records.response_quarantine(df).collect()}
    assert reasons == {1: "out_of_range", 2: "bad_time", 3: "too_long", 4: "bad_time"}
    assert [r.pos for r in records.valid_records(df).collect()] == [0]


def test_every_record_is_valid_or_rejected_once(spark):
    body = GOOD[:-2] + "," + rec("bad", "2024-11-04T00:00Z", 1, 1, 1, '"low"') + "]}"
    df = responses(spark, [(200, body), (200, body)]).union(responses(spark, [(200, body)]))
    all_recs = {(r.response_id, r.pos) for r in records.unwrap_envelope(df).collect()}
    valid = [(r.response_id, r.pos) for r in records.valid_records(df).collect()]
    rejected = [(r.response_id, r.pos) for r in records.response_quarantine(df).filter("pos >= 0").collect()]
    assert len(valid) == len(set(valid)) and len(rejected) == len(set(rejected))
    assert set(valid) | set(rejected) == all_recs and not set(valid) & set(rejected)


def test_parse_timestamp_forms(spark):
    texts = ["2024-11-03T00:00Z", "2024-11-03T05:30:00+05:30", "2024-11-02T19:00:00-05:00",
             "2024-11-03T00:00", "2024-11-03 00:00Z", "2024-13-03T00:00Z", "2024-11-03T00:00:00Z", " 2024-11-03T00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.ts for r in df.select("text", parse_timestamp(F.col("text")).alias("ts")).collect()}
    midnight = dt.datetime(2024, 11, 3, 0, 0)
    assert got["2024-11-03T00:00Z"] == midnight
    assert got["2024-11-03T05:30:00+05:30"] == midnight
    assert got["2024-11-02T19:00:00-05:00"] == midnight
    for bad in texts[3:]:
        assert got[bad] is None, bad


def test_flatten_walks_nested_structs(spark):
    df = spark.createDataFrame([(1, (2, (3, "x")))], "a int, b struct<c: int, d: struct<e: int, f: string>>")
    flat = records.flatten_records(df)
    assert flat.columns == ["a", "b.c", "b.d.e", "b.d.f"]
    assert tuple(flat.first()) == (1, 2, 3, "x")
    renamed = records.rename_columns(flat, {"b.c": "c", "absent": "z"})
    assert renamed.columns == ["a", "c", "b.d.e", "b.d.f"]


def test_unwrap_bare_array_and_other_keys(spark):
    # Records of a paged random-record API, made up for the test.
    df = spark.createDataFrame(
        [(1, '[{"id": 5, "name": "Pale"}, {"id": 6, "name": null}]'), (2, '{"items": [{"id": 7}]}'), (3, "[1,")],
        "page long, body string",
    )
    bare = records.unwrap_json(df, key=None).select(
        "page", "pos", records.element_field(F.col("element"), "$.id", "BIGINT", "bigint").alias("id"),
        records.element_field(F.col("element"), "$.name").alias("name"),
    )
    assert sorted(tuple(r) for r in bare.collect()) == [(1, 0, 5, "Pale"), (1, 1, 6, None)]
    keyed = records.unwrap_json(df, key="items").select("page", "pos")
    assert [tuple(r) for r in keyed.collect()] == [(2, 0)]
