"""Download-side jobs against the row-by-row model."""

import hashlib
import random

import pytest

from lakeferry.operators.responses import mirror_failover
from lakeferry.sources import tables
from tests.helpers import rows

SCALES = ["sf0.001", "odd"]


def test_mirror_failover_takes_the_first_later_fetch_on_another_host(spark):
    # Made-up responses: status, seconds after the start.
    rows = [(1, "http://a/x", 500, 10), (2, "http://b/x", 200, 5), (3, "http://b/x", 200, 20), (4, "http://c/x", 200, 20),
            (5, "http://a/x", 200, 11), (6, "http://a/y", None, 1), (7, "http://a/z", 404, 1), (8, "http://a/z2", 200, 3)]
    responses = spark.createDataFrame(rows, "response_id long, url string, status_code int, s long").selectExpr(
        "response_id", "url", "status_code", "cast(null as string) error", "timestamp_seconds(s) requested_at")
    names = [(u, "x") for u in ("http://a/x", "http://b/x", "http://c/x", "http://b/x")] + [("http://a/z", "z"), ("http://a/z2", "z"), ("http://a/y", None)]
    got = mirror_failover(responses, spark.createDataFrame(names, "url string, name string")).selectExpr(
        "url", "unix_seconds(failed_at)", "recovered", "mirror_url", "unix_seconds(recovered_at)").collect()
    assert sorted(map(tuple, got)) == [
        ("http://a/x", 10, True, "http://b/x", 20), ("http://a/y", 1, False, None, None), ("http://a/z", 1, False, None, None)]


def test_mirror_failover_equals_a_search_of_all_fetches(spark):
    """Made-up responses over four months, with ties, busy names and URLs of several names."""
    rng = random.Random(4)
    urls = [f"http://{host}/{path}" for host in "abc" for path in "xyz"]
    pairs = {(rng.choice(urls), rng.choice("kmn")) for _ in range(14)}
    rows = [(i, rng.choice(urls), rng.choice([200, 200, 500]), 86_400 * rng.randrange(120)) for i in range(250)]
    rows += [(900, "http://c/late", 404, 86_400 * 119)]
    responses = spark.createDataFrame(rows, "response_id long, url string, status_code int, s long").selectExpr(
        "response_id", "url", "status_code", "cast(null as string) error", "timestamp_seconds(s) requested_at")
    expected = []
    for url in {r[1] for r in rows if r[2] != 200}:
        at = min(r[3] for r in rows if r[1] == url and r[2] != 200)
        names = {n for u, n in pairs if u == url}
        mirrors = {u for u, n in pairs if n in names and u[7] != url[7]}
        found = min(((s, i, u) for i, u, status, s in rows if status == 200 and u in mirrors and s > at), default=None)
        expected.append((url, at, found is not None, found and found[2], found and found[0]))
    got = mirror_failover(responses, spark.createDataFrame(sorted(pairs), "url string, name string")).selectExpr(
        "url", "unix_seconds(failed_at)", "recovered", "mirror_url", "unix_seconds(recovered_at)").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 5
