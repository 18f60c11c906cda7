"""Listing jobs against plain-Python computations on the test tables."""

import pytest

from lakeferry.plans import listing_jobs
from lakeferry.sources.html_anchors import scan_anchors
from tests.conftest import data_dir
from tests.helpers import rows

SCALES = ["sf0.001", "odd"]


def _anchors(root):
    for p in rows(root, "listing_pages"):
        if p["html"] is None:
            continue
        for i, (text, href) in enumerate(scan_anchors(p["html"]), start=1):
            yield p, i, text, href


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_pages_replays_latest_capture(spark, scale):
    root = data_dir(scale)
    latest = {}
    for p in rows(root, "listing_pages"):
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p)
    expected = []
    for url, (_, p) in latest.items():
        ok = 200 <= p["http_status"] <= 299
        html = p["html"] if ok else None
        error = None if ok and p["html"] is not None else ("empty" if ok else f"HTTP {p['http_status']}")
        expected.append((url, p["page_id"], html, error))
    got = sorted(tuple(r) for r in listing_jobs.fetch_pages(spark, root).collect())
    assert got == sorted(expected)
