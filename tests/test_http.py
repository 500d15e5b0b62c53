"""HTTP sources answered from a folder of saved responses (no network, no server)."""

import json
import os

from blockwise.sources import http


def save(folder, url, status, body):
    with open(os.path.join(folder, http.url_key(url)), "w") as f:
        json.dump({"status": status, "body": body}, f)


def test_fetch_with_params(spark, tmp_path):
    # Saved answers and endpoints made up for the test.
    folder = str(tmp_path)
    save(folder, "https://api.example/x/1?site=A", 200, '{"data":[]}')
    save(folder, "https://api.example/x/2", 503, "busy")
    req = spark.createDataFrame(
        [("https://api.example/x/1", {"site": "A"}), ("https://api.example/x/2", None), ("https://api.example/x/3", {})],
        "url string, params map<string,string>",
    )
    got = {r.url: (r.status, r.body) for r in http.fetch(req, http.FolderTransport(folder), params="params", partitions=2).collect()}
    assert got == {
        "https://api.example/x/1": (200, '{"data":[]}'),
        "https://api.example/x/2": (503, "busy"),
        "https://api.example/x/3": (404, "not found"),
    }


def test_stats_data_source_one_partition_per_window(spark, tmp_path):
    folder = str(tmp_path)
    base = "https://api.example/intensity"
    first = f"{base}/stats/2024-11-01T00:00Z/2024-11-30T23:59Z/24?site=S1"
    save(folder, first, 200, '{"data":[]}')
    http.register(spark)
    df = (
        spark.read.format("intensity_stats")
        .option("base", base).option("site", "S1").option("start", "2024-11-01T00:00Z").option("end", "2025-01-01T00:00Z")
        .option("block", "24").option("transport", f"folder:{folder}").load()
    )
    rows = sorted(df.collect(), key=lambda r: r.window_no)
    assert [r.window_no for r in rows] == [0, 1, 2]
    assert rows[0].url == first and rows[0].status == 200
    assert rows[2].url.startswith(f"{base}/stats/2024-12-31T00:00Z/2024-12-31T23:59Z/24") and rows[2].status == 404


def test_retries_and_concurrency(spark, tmp_path):
    marks = str(tmp_path)

    class Flaky:
        """Answers 503 on the first attempt for each URL, then 200 (made up for the test)."""

        def get(self, url):
            mark = os.path.join(marks, http.url_key(url))
            if not os.path.exists(mark):
                open(mark, "w").close()
                return 503, "busy"
            return 200, '{"data":[]}'

    req = spark.createDataFrame([(f"https://api.example/r/{i}",) for i in range(12)], "url string")
    got = http.fetch(req, http.RetryingTransport(Flaky(), retries=2, backoff_seconds=0), partitions=3, concurrency=4).collect()
    assert len(got) == 12 and {r.status for r in got} == {200}
    once = http.fetch(req.limit(1).selectExpr("url || '?x' AS url"), http.RetryingTransport(Flaky(), retries=0, backoff_seconds=0))
    assert [r.status for r in once.collect()] == [503]
    assert not http.retryable(404) and http.retryable(None) and http.retryable(429) and http.retryable(502)
