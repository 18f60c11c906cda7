"""Transports: a failed request fails only its own row."""

import os

from lakeferry.sources.storage import Area
from lakeferry.sources.transport import ArchiveTransport, HttpTransport, PageArchive


def test_http_failures_stay_in_their_rows(spark, scratch):
    area = Area("/s", os.path.join(scratch, "stage"))
    area.ensure()
    # Unreachable addresses made up for the test: a refused local port and an unsupported scheme.
    requests = spark.createDataFrame(
        [(1, "http://127.0.0.1:9/a.zip", "/s/a.zip"), (2, "ftp://files.example/b.zip", "/s/b.zip"), (3, "javascript:x", None)],
        "id long, url string, staging_path string",
    )
    got = {r.id: r for r in HttpTransport(timeout=2, partitions=2).fetch_to_staging(requests, area, ["id"]).collect()}
    assert all(not got[i].ok and got[i].error for i in (1, 2, 3))
    assert not os.listdir(os.path.join(scratch, "stage"))
    pages = HttpTransport(timeout=2).fetch_pages(spark.createDataFrame([("http://127.0.0.1:9/",)], "url string"))
    [row] = pages.collect()
    assert row.html is None and row.error


def test_archive_serves_latest_response(spark):
    responses = spark.createDataFrame(
        [
            (1, "u", "2024-01-01 00:00:00", 404, None, b"no"),
            (2, "u", "2024-01-02 00:00:00", 200, None, b"yes"),
            (3, "v", "2024-01-02 00:00:00", 200, None, b"a"),
            (4, "v", "2024-01-02 00:00:00", None, "reset", None),
        ],
        "response_id long, url string, requested_at string, status_code int, error string, body binary",
    ).selectExpr("response_id", "url", "cast(requested_at as timestamp) requested_at", "status_code", "error", "body")
    req = spark.createDataFrame([(1, "u"), (2, "v"), (3, "w")], "id long, url string")
    got = {r.id: (r.ok, r.body) for r in ArchiveTransport(responses).served(req).collect()}
    assert got == {1: (True, bytearray(b"yes")), 2: (False, None), 3: (False, None)}


def test_page_archive_errors(spark):
    caps = spark.createDataFrame(
        [(1, "p", "2024-01-01", 200, "<a href=x>x</a>"), (2, "p", "2024-01-03", 503, None), (3, "q", "2024-01-01", 200, None)],
        "page_id long, url string, fetched_at string, http_status int, html string",
    ).selectExpr("page_id", "url", "cast(fetched_at as timestamp) fetched_at", "http_status", "html")
    seeds = spark.createDataFrame([("p",), ("q",), ("r",)], "url string")
    got = {r.url: (r.page_id, r.html, r.error) for r in PageArchive(caps).fetch_pages(seeds).collect()}
    assert got == {"p": (2, None, "HTTP 503"), "q": (3, None, "empty"), "r": (None, None, "no capture")}
