"""Archives read back as written, record by record and through their index."""

import base64
import gzip
import hashlib

from blockwise.llm import warc

PAGES = [
    (1, "http://a/1", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"), (2, "http://a/2", None), (3, None, ""), (4, "http://a/\r\nx: y", "same"), (5, "u", "same"),
    (6, "u", "same"), (None, "u", "no id"), (7, "u", "twice"), (7, "u", "twice"), (8, "u", "long " * 500_000),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, first string")
    got = sorted((tuple(r) for r in warc.archive_pages(pages, str(tmp_path)).collect()), key=str)
    largest = {}
    for i, _, text in PAGES:
        largest[text or ""] = max(i or 0, largest.get(text or "", 0))
    want = []
    for i, _, text in PAGES:
        data, first = (text or "").encode(), largest[text or ""]
        again = i is not None and i != first
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None))
    assert got == sorted(want, key=str)

    for folder in (tmp_path / "archives").glob("archive=*"):
        archive = next((folder / "kind=warc").glob("part-*")).read_bytes()
        whole = gzip.decompress(archive)
        lines = next((folder / "kind=index").glob("part-*")).read_text().rstrip("\0").splitlines()
        parts = [gzip.decompress(archive[int(a) : int(a) + int(n)]) for a, n, _ in map(str.split, lines)]
        assert b"".join(parts) == whole
        assert all(x.startswith(b"WARC/1.1\r\n") and x.endswith(b"\r\n\r\n") for x in parts)


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(empty, str(tmp_path)).collect() == []
