"""From landed API responses to typed block records, with every rejection kept and explained.

A body is parsed once into a VARIANT on the executors (no Python), its ``data`` array exploded into
one row per record, and each field read with its JSON type checked, so that a number written as text
or a fractional value becomes NULL instead of being coerced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockwise.functions.timefmt import parse_timestamp
from blockwise.schemas import INDEX_MAX_LENGTH

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Reasons written to the quarantine tables.
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NO_ENVELOPE = "no_envelope"
BAD_TIME = "bad_time"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"

# API field names and the table's column names.
API_TO_TABLE = {
    "from": "from_date",
    "to": "to_date",
    "intensity.max": "intensity_max",
    "intensity.average": "intensity_average",
    "intensity.min": "intensity_min",
    "intensity.index": "intensity_index",
}

_CONTEXT = ["response_id", "site_id", "job", "run_start", "fetched_at"]


def _ok(status: Column) -> Column:
    return F.coalesce(status == F.lit(200), F.lit(False))


def _parse_body(body: Column) -> Column:
    """Root JSON value of a body, or NULL unless the whole text is exactly one JSON value.

    The parser stops after the first complete value, so the body becomes an array's first element and
    its own hash the second: text that ends the array early or adds to it cannot leave both in place.
    """
    mark = F.xxhash64(body)
    text = F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]"))
    arr = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    return F.when((F.size(arr) == 2) & (F.try_variant_get(F.get(arr, F.lit(1)), "$", "bigint") == mark), F.get(arr, F.lit(0)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a usable response) and ``_data`` (the record array) to each response.

    Reasons: ``http_error`` (status not 200, or no response), ``not_json`` (NULL body or text that is
    not one JSON value, truncated bodies included), ``no_envelope`` (JSON, but not an object whose
    ``data`` is an array). ``{"data": []}`` is usable and yields no records.
    """
    root = _parse_body(F.col("body"))
    with_root = responses.withColumn("_root", F.when(_ok(F.col("status")), root))
    return with_root.withColumn(
        "_data", F.try_variant_get(F.col("_root"), "$.data", "array<variant>")
    ).withColumn(
        "reason",
        F.when(~_ok(F.col("status")), F.lit(HTTP_ERROR))
        .when(F.col("_root").isNull(), F.lit(NOT_JSON))
        .when(F.col("_data").isNull(), F.lit(NO_ENVELOPE)),
    ).drop("_root")


def unwrap_json(responses: DataFrame, key: str | None = "data", body: str = "body") -> DataFrame:
    """Generic envelope unwrap: one row per element of the array under ``key`` (``None``: the body
    itself is the array), as ``pos`` and VARIANT ``element``, next to the response's columns.

    Bodies that are not exactly one JSON value, or hold no array there, give no rows; use
    ``classify_responses`` for the reasons.
    """
    root = _parse_body(F.col(body))
    path = "$" if key is None else f"$.{key}"
    arr = F.try_variant_get(root, path, "array<variant>")
    others = [c for c in responses.columns if c != body]
    return responses.select(*others, F.posexplode(arr).alias("pos", "element"))


def element_field(element: Column, path: str, kind: str = "STRING", cast: str = "string") -> Column:
    """Field at ``path`` of an unwrapped element when its JSON type is ``kind``, else NULL."""
    return _typed(element, path, kind, cast)


def _typed(v: Column, path: str, kind: str, cast: str) -> Column:
    """Field at ``path`` when its JSON type is ``kind`` (STRING or BIGINT), else NULL.

    Integers beyond 64 bits are parsed as decimals; they become the largest BIGINT, so that range
    checks see them.
    """
    x = F.try_variant_get(v, path, "variant")
    found = F.when(F.schema_of_variant(x) == F.lit(kind), F.try_variant_get(x, "$", cast))
    if kind != "BIGINT":
        return found
    return F.when(F.schema_of_variant(x).rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit(2**63 - 1)).otherwise(found)


def raw_records(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of the ``data`` array of each usable status-200 response.

    Columns: response context, ``pos`` (0-based), ``from``/``to`` text and the values as BIGINT
    (``max``, ``average``, ``min``; NULL when missing, null or not a JSON integer) and ``index``.
    With ``dedupe`` a response landed more than once contributes its records once; copies are
    identical, so distinct rows are exactly one per ``(response_id, pos)``.
    """
    return records_of(classify_responses(responses.filter(_ok(F.col("status")))), dedupe)


def parse_once(responses: DataFrame) -> DataFrame:
    """Classified responses without their body text: context, status, ``reason`` and the parsed
    record array. Checkpoint it when both rejects and records are needed, so bodies parse once."""
    return classify_responses(responses).drop("body")


def response_rejects(classified: DataFrame) -> DataFrame:
    """Response-level quarantine rows (``pos`` -1) of classified responses."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "response_id", F.lit(-1).alias("pos"), "site_id", "reason"
    ).distinct()


def records_of(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records of classified responses (see ``raw_records``)."""
    usable = classified.filter(F.col("reason").isNull())
    exploded = usable.select(*_CONTEXT, F.posexplode("_data").alias("pos", "_e"))
    e = F.col("_e")
    out = exploded.select(
        *_CONTEXT,
        F.col("pos").cast("int").alias("pos"),
        _typed(e, "$.from", "STRING", "string").alias("from"),
        _typed(e, "$.to", "STRING", "string").alias("to"),
        _typed(e, "$.intensity.max", "BIGINT", "bigint").alias("max"),
        _typed(e, "$.intensity.average", "BIGINT", "bigint").alias("average"),
        _typed(e, "$.intensity.min", "BIGINT", "bigint").alias("min"),
        _typed(e, "$.intensity.index", "STRING", "string").alias("index"),
    )
    return out.distinct() if dedupe else out


def unwrap_envelope(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Block records of successful responses with integer values, in the API's own field names."""
    r = raw_records(responses, dedupe)
    return r.select(
        "response_id", "pos", "site_id", "fetched_at", "from", "to",
        *[F.col(c).try_cast("int").alias(c) for c in ("max", "average", "min")],
        "index",
    )


def nest_records(records: DataFrame) -> DataFrame:
    """Records in the API's nested shape ``{from, to, intensity: {max, average, min, index}}``."""
    return records.select(
        "response_id", "pos", "from", "to",
        F.struct(
            *[F.col(c).try_cast("int").alias(c) for c in ("max", "average", "min")], F.col("index")
        ).alias("intensity"),
    )


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path joined with ``sep``.

    One ``select`` built by walking the schema; no row is added or removed.
    """

    def walk(schema: StructType, prefix: list[str]):
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType):
                yield from walk(field.dataType, path)
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                yield ref.alias(sep.join(path))

    return df.select(*walk(df.schema, []))


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename API field names to table names; names absent from ``df`` are ignored."""
    mapping = API_TO_TABLE if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def dots_to_underscores(df: DataFrame) -> DataFrame:
    """Rename dotted path names (``intensity.max``) to underscore names (``intensity_max``)."""
    return df.withColumnsRenamed({c: c.replace(".", "_") for c in df.columns if "." in c})


def _fits_smallint(c: Column) -> Column:
    return c.isNull() | c.between(SMALLINT_MIN, SMALLINT_MAX)


def check_records(records: DataFrame) -> DataFrame:
    """Add parsed ``from_date``/``to_date`` and the first failing check as ``reason`` (NULL if valid)."""
    parsed = records.withColumn("from_date", parse_timestamp(F.col("from"))).withColumn(
        "to_date", parse_timestamp(F.col("to"))
    )
    fd, td = F.col("from_date"), F.col("to_date")
    values_fit = reduce(lambda a, b: a & b, [_fits_smallint(F.col(c)) for c in ("max", "average", "min")])
    return parsed.withColumn(
        "reason",
        F.when(fd.isNull() | td.isNull() | (fd >= td), F.lit(BAD_TIME))
        .when(~values_fit, F.lit(OUT_OF_RANGE))
        .when(F.col("index").isNotNull() & (F.char_length("index") > INDEX_MAX_LENGTH), F.lit(TOO_LONG)),
    )


def conform_schema(records: DataFrame) -> DataFrame:
    """Valid records in the table's declared types; the rest are left to ``record_rejects``.

    Keeps the response context (``job``, ``run_start``) so later steps can select runs.
    """
    return conform_checked(check_records(records))


def conform_checked(checked: DataFrame) -> DataFrame:
    """The valid rows of ``check_records`` output, typed."""
    valid = checked.filter(F.col("reason").isNull())
    return valid.select(
        *[c for c in ("response_id", "pos", "site_id", "job", "run_start", "fetched_at") if c in checked.columns],
        "from_date", "to_date",
        F.col("max").cast("smallint").alias("intensity_max"),
        F.col("average").cast("smallint").alias("intensity_average"),
        F.col("min").cast("smallint").alias("intensity_min"),
        F.col("index").alias("intensity_index"),
    )


def valid_records(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Shortcut: the valid, typed block records of ``responses``."""
    return conform_schema(raw_records(responses, dedupe))


def record_rejects(records: DataFrame) -> DataFrame:
    """Records that fail a check, with the first failing check as ``reason``."""
    return check_records(records).filter(F.col("reason").isNotNull()).select("response_id", "pos", "site_id", "reason")


def split_responses(responses: DataFrame) -> DataFrame:
    """One row per response: ``ok`` exactly when status is 200, and the error text otherwise."""
    ok = _ok(F.col("status"))
    return responses.select(
        "response_id", "site_id", "status", ok.alias("ok"), F.when(~ok, F.col("body")).alias("error_text")
    ).distinct()


def reject_malformed(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not one JSON value or has no ``data`` array."""
    c = classify_responses(responses.filter(_ok(F.col("status"))))
    return c.filter(F.col("reason").isNotNull()).select("response_id", "site_id", "reason", "body").distinct()


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Every rejected response (``pos`` -1) and record, each with exactly one reason."""
    c = classify_responses(responses)
    return response_rejects(c).unionByName(record_rejects(records_of(c, dedupe=True)))


def split_valid(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed records and every reject (response and record level) from one parse.

    The classified responses are checkpointed, so writing the rejects and using the records
    later never parse a body twice. The valid records are checkpointed as well.
    """
    from blockwise.session import materialize

    return split_classified(materialize(parse_once(responses)))


def split_classified(classified: DataFrame, store_valid: bool = True) -> tuple[DataFrame, DataFrame]:
    """``split_valid`` for responses already classified (and checkpointed) by ``parse_once``.

    With ``store_valid`` off the valid records stay a plan over the checkpoint, for callers that
    read them once.
    """
    from blockwise.session import materialize

    checked = check_records(records_of(classified, dedupe=False))
    rejects = response_rejects(classified).unionByName(
        checked.filter(F.col("reason").isNotNull()).select("response_id", "pos", "site_id", "reason").distinct()
    )
    valid = conform_checked(checked)
    return (materialize(valid) if store_valid else valid), rejects


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
