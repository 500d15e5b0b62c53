"""Web archives: write pages as WARC files, give every record its own gzip member, read them back.

Spark writes an archive as one gzip stream, which can only be read from its start. The normaliser
inflates each such file once, packs every record as a gzip member of its own and writes an index of
the members' offsets beside the archive, so single records can be fetched.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.common import map_batches, read
from blockwise.session import checked_broadcast, run_dir, ship_package

RECORDS_PER_FILE = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes that are inflated at a time.
PIECE = 1 << 14


def _base32(sha1_hex: Column) -> Column:
    convert = F.arrow_udf(lambda x: pa.array([base64.b32encode(bytes.fromhex(h)).decode() for h in x.to_pylist()], pa.string()), "string")
    return convert(sha1_hex)


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, date: str) -> None:
    """Write a record per page, each file one gzip stream. Of equal payloads only the largest id's is stored."""
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    groups = rows.groupBy("sha1").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    repeats = rows.select("id", "sha1").join(groups, "sha1").filter(~F.col("id").eqNullSafe(F.col("first"))).select(F.col("id").alias("own"), F.col("sha1").alias("same"), "first").distinct()
    rows = rows.join(checked_broadcast(repeats), F.col("id").eqNullSafe(F.col("own")) & (F.col("sha1") == F.col("same")), "left")

    known = F.col("first").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(known, "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(known, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("sha1")),
        F.when(known, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    records = rows.select(F.concat(header, block).alias("value"))
    # Two line breaks end a WARC record, and here they are what separates the writer's rows.
    records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def inflate(data: bytes) -> Iterator[bytes]:
    """The contents of a gzip file with one or more members, piece by piece."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(31)
        while not stream.eof and at < len(data):
            piece = data[at : at + PIECE]
            yield stream.decompress(piece)
            at += len(piece) - len(stream.unused_data)
        while at < len(data) and data[at] == 0:
            at += 1


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC records of a stream: header fields in lower case, and all bytes of the record."""
    rest = bytearray()
    for piece in pieces:
        rest += piece
        while (end := rest.find(b"\r\n\r\n")) >= 0:
            fields = dict(line.split(": ", 1) for line in rest[:end].decode().split("\r\n")[1:])
            fields = {k.lower(): v for k, v in fields.items()}
            size = end + 8 + int(fields["content-length"])
            if len(rest) < size:
                break
            yield fields, bytes(rest[:size])
            del rest[:size]


def normalise(data: bytes) -> tuple[bytes, str]:
    """An archive with a gzip member per record, and its index: a line (offset, length, record id) for each."""
    members, lines, at = [], [], 0
    for fields, record in records(inflate(data)):
        member = gzip.compress(record, 4, mtime=0)
        members.append(member)
        lines.append(f"{at} {len(member)} {fields['warc-record-id']}")
        at += len(member)
    return b"".join(members), "\n".join(lines)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite every archive in ``source``; ``target`` gets ``archive=<name>/kind=warc`` and ``kind=index``."""

    def rewrite(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [normalise(x) for x in batch["content"].to_pylist()]
        names = [n for n in batch["archive"].to_pylist() for _ in range(2)]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(["warc", "index"] * len(done), pa.string()), pa.array([x for a, i in done for x in (a, i.encode())], pa.binary())], ["archive", "kind", "value"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    named = files.select(F.regexp_replace(F.regexp_extract("path", r"part-([^/]*?)\.", 1), "[^0-9a-z]", "-").alias("archive"), "content")
    # Zero bytes may follow the last member of a gzip file, so one may end the writer's only row.
    rewritten = map_batches(named, rewrite, "archive string, kind string, value binary").withColumn("value", F.col("value").cast("string"))
    rewritten.write.option("lineSep", "\0").partitionBy("archive", "kind").text(target)


def _described(fields: dict[str, str], record: bytes) -> tuple[int | None, int, str, str, int | None]:
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:") : -1]) else None
    http, payload = record[record.index(b"\r\n\r\n") + 4 : -4].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b": ", 1)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return number("warc-record-id"), size, digest, fields["warc-type"], number("warc-refers-to")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of every record; payloads are verified."""

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_described(*r) for x in batch["content"].to_pylist() for r in records(inflate(x))]
        columns = zip(*found, strict=True) if found else [()] * 5
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.format("binaryFile").load(folder).filter("kind = 'warc'").select("content")
    return map_batches(files, parse, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the pages to archives under ``folder``, normalise them and return what is read back.

    Null html is an empty payload. Equal payloads are stored once, with the largest id; repeated rows
    of that id are all stored. A null id reads back as null. An empty table gives no rows.
    """
    spark = pages.sparkSession
    write_archives(pages, f"{folder}/streams", id_col, url_col, html_col, date)
    normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    return read_archives(spark, f"{folder}/archives").withColumnRenamed("id", id_col)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    return archive_pages(read(spark, data_dir, "pages"), run_dir(spark, "warc"))
