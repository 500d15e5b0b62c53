"""HTTP JSON sources: requests are rows, fetched on the executors.

``fetch`` takes a DataFrame of requests and returns one row per request with status and body, so
the request list never passes through the driver and the number of partitions caps how many
requests hit the server at once. ``IntensityStatsSource`` is a Python data source for the simple
case of one site and one time range: each request window is one input partition.

A transport turns a URL into ``(status, body)``. ``UrlTransport`` does a real GET; ``FolderTransport``
answers from files, for tests and replays without a network. A failed request gives a NULL status
and body, as a missing response does.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from http.client import HTTPException
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_FIELDS = "status int, body string, fetched_at timestamp"


class UrlTransport:
    """GET over HTTP(S) accepting JSON."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, HTTPException, OSError):
            return None, None


def url_key(url: str) -> str:
    """File name under which ``FolderTransport`` keeps the response of ``url``."""
    return hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json"


class FolderTransport:
    """Answers each URL from ``<folder>/<sha256(url)>.json`` holding ``{"status": .., "body": ..}``."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, url: str) -> tuple[int | None, str | None]:
        path = os.path.join(self.folder, url_key(url))
        if not os.path.exists(path):
            return 404, "not found"
        with open(path, encoding="utf-8") as f:
            saved = json.load(f)
        return saved.get("status"), saved.get("body")


# Retry policy of the scheduled load: three more attempts, one minute apart.
DEFAULT_RETRIES = 3
DEFAULT_BACKOFF_SECONDS = 60.0


def retryable(status: int | None) -> bool:
    """No response, rate limiting and server errors are worth another attempt."""
    return status is None or status == 429 or status >= 500


class RetryingTransport:
    """Wraps a transport: repeats a request up to ``retries`` more times while it is retryable."""

    def __init__(self, inner, retries: int = DEFAULT_RETRIES, backoff_seconds: float = DEFAULT_BACKOFF_SECONDS):
        self.inner = inner
        self.retries = retries
        self.backoff_seconds = backoff_seconds

    def get(self, url: str) -> tuple[int | None, str | None]:
        import time

        status, body = self.inner.get(url)
        for _ in range(self.retries):
            if not retryable(status):
                break
            time.sleep(self.backoff_seconds)
            status, body = self.inner.get(url)
        return status, body


def transport_from(spec: str):
    """``http`` or ``folder:<path>``."""
    if spec.startswith("folder:"):
        return FolderTransport(spec[len("folder:"):])
    return UrlTransport()


def with_params(url: str, params: dict | None) -> str:
    """``url`` with ``params`` appended as an encoded query string (NULL values left out)."""
    if not params:
        return url
    items = [(k, v) for k, v in params.items() if v is not None]
    if not items:
        return url
    return url + ("&" if "?" in url else "?") + urllib.parse.urlencode(items)


def fetch(
    requests: DataFrame, transport, url: str = "url", params: str | None = None, partitions: int | None = None,
    concurrency: int = 1,
) -> DataFrame:
    """One row per request: its columns plus ``status``, ``body`` and ``fetched_at``.

    ``params`` names an optional map column of query parameters. ``partitions`` and
    ``concurrency`` (requests in flight per task) together bound the load on the server; wrap the
    transport in ``RetryingTransport`` to retry failed requests.
    """
    from blockwise.session import ship_package

    ship_package(requests.sparkSession)
    src = requests.repartition(partitions) if partitions else requests
    schema = f"{', '.join(f'`{n}` {t}' for n, t in src.dtypes)}, {FETCH_FIELDS}"

    def one(target: str):
        status, body = transport.get(target)
        return status, body, pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                targets = [with_params(pdf[url].iloc[i], pdf[params].iloc[i] if params else None) for i in range(len(pdf))]
                answers = list(pool.map(one, targets))
                statuses = [a[0] for a in answers]
                bodies = [a[1] for a in answers]
                times = [a[2] for a in answers]
                out = pdf.copy()
                out["status"] = pd.array(statuses, dtype="Int32")
                out["body"] = bodies
                out["fetched_at"] = times
                yield out

    return src.mapInPandas(run, schema)


class _Window(InputPartition):
    def __init__(self, window_no: int, url: str):
        self.window_no = window_no
        self.url = url


class IntensityStatsSource(DataSource):
    """``spark.read.format("intensity_stats")``: block statistics of one site over a time range.

    Options: ``base``, ``endpoint``, ``site``, ``start`` and ``end`` (minute form), ``block``
    (hours, 1-24), ``span_days`` (default 30), ``transport`` (``http`` or ``folder:<path>``),
    ``retries`` and ``backoff_seconds``.
    Each request window of at most ``span_days`` days is one partition.
    """

    @classmethod
    def name(cls) -> str:
        return "intensity_stats"

    def schema(self) -> str:
        return "site string, window_no int, url string, status int, body string, fetched_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _StatsReader(self.options)


def _windows(start: dt.datetime, end: dt.datetime, span_days: int) -> list[tuple[dt.datetime, dt.datetime]]:
    first, last = start.date(), (end - dt.timedelta(days=1)).date()
    out, k = [], 0
    while first + dt.timedelta(days=k * span_days) <= last:
        a = first + dt.timedelta(days=k * span_days)
        b = min(a + dt.timedelta(days=span_days - 1), last)
        out.append((dt.datetime.combine(a, dt.time()), dt.datetime.combine(b, dt.time(23, 59))))
        k += 1
    return out


class _StatsReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)

    def _url(self, frm: dt.datetime, to: dt.datetime) -> str:
        o = self.options
        fmt = "%Y-%m-%dT%H:%MZ"
        path = "/".join([o["base"].rstrip("/"), o.get("endpoint", "stats"), frm.strftime(fmt), to.strftime(fmt), str(o.get("block", "24"))])
        return with_params(path, {"site": o.get("site")})

    def partitions(self):
        parse = lambda s: dt.datetime.fromisoformat(s.replace("Z", "+00:00")).replace(tzinfo=None)
        ws = _windows(parse(self.options["start"]), parse(self.options["end"]), int(self.options.get("span_days", "30")))
        return [_Window(k, self._url(a, b)) for k, (a, b) in enumerate(ws)]

    def read(self, partition: _Window):
        transport = RetryingTransport(
            transport_from(self.options.get("transport", "http")),
            int(self.options.get("retries", DEFAULT_RETRIES)),
            float(self.options.get("backoff_seconds", DEFAULT_BACKOFF_SECONDS)),
        )
        status, body = transport.get(partition.url)
        yield (self.options.get("site"), partition.window_no, partition.url, status, body, dt.datetime.now(dt.timezone.utc))


def register(spark) -> None:
    """Register ``intensity_stats`` with the session and make this package importable by workers."""
    from blockwise.session import ship_package

    ship_package(spark)
    spark.dataSource.register(IntensityStatsSource)
