"""Getting pages and files: live over HTTP, or replayed from a crawl archive.

A transport turns a DataFrame of requests into a DataFrame of responses.  Two
implementations share one output shape:

* :class:`HttpTransport` performs the GETs on the executors (one connection
  per request, ``http``/``https`` only, a timeout per request), streaming file
  bodies straight into staging.
* :class:`ArchiveTransport` answers from stored responses (a crawl archive):
  the served response of a URL is its latest stored response.  It is a join,
  so replaying a whole crawl moves each body once.

A failed request fails only its own row.
"""

from __future__ import annotations

import urllib.error
import urllib.request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.operators.responses import is_ok
from lakeferry.sources.arrow_types import arrow_schema
from lakeferry.sources.storage import (
    WRITE_RESULT_FIELDS,
    Area,
    Connect,
    atomic_write,
    connector,
    spread_files,
    write_payloads,
)
from lakeferry.sources.stored import store

DEFAULT_TIMEOUT = 30.0

FETCH_RESULT_FIELDS = [
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("ok", T.BooleanType()),
]


def latest_per_url(stored: DataFrame, time_col: str, id_col: str, keep: list[str]) -> DataFrame:
    """``url``, ``id_col`` and the ``keep`` columns of the latest stored row per
    URL (greatest time, then id).  Payloads are joined to it afterwards."""
    latest = F.max_by(F.struct(id_col, *keep), F.struct(time_col, id_col))
    return stored.groupBy("url").agg(latest.alias("_latest")).select("url", "_latest.*")


class ArchiveTransport:
    """Answers requests from a crawl archive of file responses
    (``response_id, url, requested_at, status_code, error, body``)."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def served(self, requests: DataFrame, digest_only: bool = False) -> DataFrame:
        """Requests with the archive's served response: ``status_code, error,
        ok`` (false when the archive has none for the URL) and, when ok, its
        ``body``.  With ``digest_only`` the body is replaced by its ``length``
        and ``sha256``, computed where it lies.

        Which response answers which request is settled and stored without the
        bodies, so that each body then moves once at most: not at all when the
        stored requests are small enough for Spark to broadcast."""
        responses = self.responses.withColumn("ok", F.coalesce(is_ok(), F.lit(False)))
        latest = latest_per_url(responses, "requested_at", "response_id", ["status_code", "error", "ok"])
        # One row per URL on both sides first, so a URL requested very often does not meet in one task.
        answers = store(latest.join(requests.select("url").distinct(), "url", "left_semi"), "answers")
        matched = store(requests.join(answers, "url", "left").withColumn("ok", F.coalesce("ok", F.lit(False))), "requests")
        body = F.col("body")
        if digest_only:
            held = F.coalesce(body, F.lit(b""))
            payload = {"length": F.length(held).cast("bigint"), "sha256": F.sha2(held, 256)}
        else:
            payload = {"body": body}
        payloads = responses.where("ok").select("response_id", *[c.alias(n) for n, c in payload.items()])
        found = matched.where("ok").join(payloads, "response_id")
        return found.unionByName(matched.where("not ok"), allowMissingColumns=True).drop("response_id")

    def fetch_to_staging(self, requests: DataFrame, area: Area, keys: list[str]) -> DataFrame:
        """Fetch ``url`` of each request and write successful bodies to its
        ``staging_path``.  Returns ``keys, ok, status_code, error, written,
        length, sha256, write_error``; the last four are NULL unless ok."""
        got = self.served(requests.select(*keys, "url", "staging_path"))
        outcome = [*keys, "ok", "status_code", "error"]
        written = write_payloads(got.withColumn("staging_path", F.when(F.col("ok"), F.col("staging_path"))), area, outcome)
        results = [f.name for f in WRITE_RESULT_FIELDS]
        return written.select(*outcome, *[F.when(F.col("ok"), F.col(c)).alias(c) for c in results])


def _get(url: str, timeout: float):
    """Open a GET; only http and https are allowed since hrefs are untrusted."""
    if not (url.startswith("http://") or url.startswith("https://")):
        raise ValueError(f"unsupported URL scheme: {url[:40]!r}")
    request = urllib.request.Request(url, headers={"User-Agent": "lakeferry/0.1"})
    return urllib.request.urlopen(request, timeout=timeout)


def _http_chunks(response, chunk_bytes: int = 1 << 20):
    while True:
        chunk = response.read(chunk_bytes)
        if not chunk:
            break
        yield chunk


def _http_stage_batches(batches, connect: Connect, area: Area, keys: list[str], timeout: float, schema: pa.Schema):
    for batch in batches:
        urls = batch.column(batch.schema.get_field_index("url")).to_pylist()
        paths = batch.column(batch.schema.get_field_index("staging_path")).to_pylist()
        out = {n: [] for n in ("ok", "status_code", "error", "written", "length", "sha256", "write_error")}
        for url, path in zip(urls, paths):
            status, error, ok, written, size, digest, werr = None, None, False, None, None, None, None
            try:
                with _get(url, timeout) as response:
                    status = int(response.status)
                    ok = 200 <= status <= 299
                    target = area.physical(path) if path is not None else None
                    if ok and target is not None:
                        fs, p = connect(target)
                        try:
                            size, digest = atomic_write(fs, p, _http_chunks(response))
                            written = True
                        except Exception as exc:
                            written, werr = False, f"{type(exc).__name__}: {exc}"
            except urllib.error.HTTPError as exc:
                status = int(exc.code)
            except Exception as exc:  # transport failure of this row only
                error = f"{type(exc).__name__}: {exc}"
            for n, v in zip(out, (ok, status, error, written, size, digest, werr)):
                out[n].append(v)
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        cols += [
            pa.array(out["ok"], pa.bool_()),
            pa.array(out["status_code"], pa.int32()),
            pa.array(out["error"], pa.string()),
            pa.array(out["written"], pa.bool_()),
            pa.array(out["length"], pa.int64()),
            pa.array(out["sha256"], pa.string()),
            pa.array(out["write_error"], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(cols, schema=schema)


def _http_page_batches(batches, timeout: float, schema: pa.Schema):
    for batch in batches:
        urls = batch.column(batch.schema.get_field_index("url")).to_pylist()
        htmls, errors = [], []
        for url in urls:
            try:
                with _get(url, timeout) as response:
                    raw = response.read()
                    charset = response.headers.get_content_charset() or "utf-8"
                    htmls.append(raw.decode(charset, errors="replace") if raw else None)
                    errors.append(None if raw else "empty")
            except urllib.error.HTTPError as exc:
                htmls.append(None)
                errors.append(f"HTTP {exc.code}")
            except Exception as exc:
                htmls.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("url")), pa.array(htmls, pa.string()), pa.array(errors, pa.string())],
            schema=schema,
        )


class HttpTransport:
    """Live GETs on the executors.  ``partitions`` caps how many requests run
    at once across the cluster; by default they are spread like other file work."""

    def __init__(self, timeout: float = DEFAULT_TIMEOUT, partitions: int | None = None):
        self.timeout = timeout
        self.partitions = partitions

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions) if self.partitions else spread_files(df)

    def fetch_to_staging(self, requests: DataFrame, area: Area, keys: list[str]) -> DataFrame:
        ship_package(requests.sparkSession)
        rows = self._spread(requests.select(*keys, "url", "staging_path"))
        out = T.StructType(
            [rows.schema[k] for k in keys]
            + [
                T.StructField("ok", T.BooleanType()),
                T.StructField("status_code", T.IntegerType()),
                T.StructField("error", T.StringType()),
                T.StructField("written", T.BooleanType()),
                T.StructField("length", T.LongType()),
                T.StructField("sha256", T.StringType()),
                T.StructField("write_error", T.StringType()),
            ]
        )
        arrow = arrow_schema(out)
        timeout, connect = self.timeout, connector(requests.sparkSession)

        def run(batches):
            return _http_stage_batches(batches, connect, area, keys, timeout, arrow)

        return rows.mapInArrow(run, out)

    def fetch_pages(self, seeds: DataFrame) -> DataFrame:
        """``url, html, error`` for each seed URL."""
        ship_package(seeds.sparkSession)
        out = T.StructType(
            [T.StructField("url", T.StringType()), T.StructField("html", T.StringType()), T.StructField("error", T.StringType())]
        )
        arrow = arrow_schema(out)
        timeout = self.timeout

        def run(batches):
            return _http_page_batches(batches, timeout, arrow)

        return self._spread(seeds.select("url")).mapInArrow(run, out)


def page_fetch_error(status: Column, html: Column) -> Column:
    """NULL for a 2xx capture with html, 'empty' for one without, else
    'HTTP <code>'."""
    return (
        F.when(status.between(200, 299) & html.isNotNull(), F.lit(None).cast("string"))
        .when(status.between(200, 299), F.lit("empty"))
        .otherwise(F.concat(F.lit("HTTP "), status.cast("string")))
    )


class PageArchive:
    """Answers listing page requests from stored captures
    (``page_id, url, fetched_at, http_status, html``)."""

    def __init__(self, captures: DataFrame):
        self.captures = captures

    def fetch_pages(self, seeds: DataFrame) -> DataFrame:
        """``url, page_id, html, error`` per seed: the latest capture of the URL
        (greatest fetched_at, then page_id); html only for a 2xx capture."""
        wanted = seeds.select("url").distinct()
        # One row per URL first, so a URL captured very often does not meet in one task.
        latest = latest_per_url(self.captures, "fetched_at", "page_id", ["http_status"])
        matched = store(wanted.join(latest, "url", "left"), "seeds")
        captured = matched.where("page_id is not null").join(self.captures.select("page_id", "html"), "page_id")
        got = captured.unionByName(matched.where("page_id is null"), allowMissingColumns=True)
        status, html = F.col("http_status"), F.col("html")
        return got.select(
            "url",
            "page_id",
            F.when(status.between(200, 299), html).alias("html"),
            F.when(F.col("page_id").isNull(), F.lit("no capture")).otherwise(page_fetch_error(status, html)).alias("error"),
        )


def fetch_pages(seeds: DataFrame, transport) -> DataFrame:
    """Get the source of each seed URL; a failure is recorded in ``error``."""
    return transport.fetch_pages(seeds)


def fetch_files(requests: DataFrame, transport: ArchiveTransport) -> DataFrame:
    """GET each request's ``url``: adds ``ok`` and, when ok, the body's
    ``length`` (0 for an empty body) and lower-case hex ``sha256``."""
    got = transport.served(requests, digest_only=True)
    return got.select(*requests.columns, "ok", "length", "sha256")
