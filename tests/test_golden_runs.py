"""Three consecutive runs over one hand-written listing page, checked against
ledger rows, counts and lake bytes worked out by hand."""

import datetime as dt
import os

from lakeferry.plans import ingest
from lakeferry.schemas import LEDGER_SCHEMA
from lakeferry.settings import RunSettings, Workspace
from lakeferry.sources.transport import ArchiveTransport

B = "http://base.example"
PAGE = """
<a name="top"></a>
<a href="\\data\\ma01.zip"> ma01.zip </a>
<a href="data/ma02.zip">ma02.zip</a>
<a href="/data/x01.zip">x01.zip</a>
<a href="https://mirror.example/ma01.zip">ma01.zip</a>
<a href="logo.htm"><img src="l.png"></a>
<a href="data/ma03.zip">ma03.zip</a>
<a href="help.htm">Help</a>
"""
T0 = dt.datetime(2024, 1, 1)
RESPONSES = "response_id long, url string, requested_at timestamp, status_code int, error string, body binary"


def test_three_runs(spark, scratch):
    pages = spark.createDataFrame([(1, f"{B}/list.htm", PAGE)], "page_id long, url string, html string")
    # Made-up archive: ma02.zip answers 404, everything else a small body.
    bodies = {f"{B}/data/ma01.zip": b"PK-ma01", f"{B}//data/x01.zip": b"PK-x01", f"{B}/data/ma03.zip": b"PK-ma03", f"{B}/help.htm": b"<html>help</html>"}
    served = [(i, u, T0, 200, None, b) for i, (u, b) in enumerate(bodies.items(), start=1)]
    served.append((9, f"{B}/data/ma02.zip", T0, 404, None, b"not found"))
    transport = ArchiveTransport(spark.createDataFrame(served, RESPONSES))
    ws = Workspace.under(scratch, "/stage")
    empty = spark.createDataFrame([], LEDGER_SCHEMA)

    run1 = RunSettings(prefix="ma", key_prefix="raw", bucket="bkt", run_ts=T0, run_id=1)
    down = ingest.download_to_staging(pages, empty, run1, ws, transport)
    os.remove(os.path.join(scratch, "staging", "ma03.zip"))  # the staged file disappears before publishing
    pub = ingest.publish_staged(down.ledger, run1, ws)
    assert (down.counts.links, down.counts.downloaded, pub.counts.uploaded) == (6, 4, 1)
    assert sorted((r.id, r.name, r.url, r.status, r.object_key) for r in pub.ledger.collect()) == [
        (1, "ma01.zip", f"{B}/data/ma01.zip", "uploaded", "raw/ma01.zip"),
        (2, "ma02.zip", f"{B}/data/ma02.zip", "error", None),
        (3, "x01.zip", f"{B}//data/x01.zip", "staged", None),
        (4, "ma03.zip", f"{B}/data/ma03.zip", "missing", None),
        (5, "Help", f"{B}/help.htm", "staged", None),
    ]

    run2 = RunSettings(prefix=None, key_prefix="raw", bucket="bkt", run_ts=T0, run_id=2)
    second = ingest.ingest_run(pages, pub.ledger, run2, ws, transport)
    run3 = RunSettings(prefix=None, key_prefix="raw", bucket="bkt", run_ts=T0, run_id=3)
    third = ingest.ingest_run(pages, second.ledger, run3, ws, transport)
    assert (second.counts.links, second.counts.downloaded, second.counts.uploaded) == (6, 0, 2)
    assert (third.counts.links, third.counts.downloaded, third.counts.uploaded) == (6, 0, 0)
    assert sorted((r.id, r.status, r.object_key) for r in third.ledger.collect()) == [
        (1, "uploaded", "raw/ma01.zip"),
        (2, "error", None),
        (3, "uploaded", "raw/x01.zip"),
        (4, "missing", None),
        (5, "uploaded", "raw/Help"),
    ]
    lake = os.path.join(scratch, "lake", "bkt", "raw")
    for name, url in (("ma01.zip", f"{B}/data/ma01.zip"), ("x01.zip", f"{B}//data/x01.zip"), ("Help", f"{B}/help.htm")):
        with open(os.path.join(lake, name), "rb") as f:
            assert f.read() == bodies[url]
    assert sorted(os.listdir(lake)) == ["Help", "ma01.zip", "x01.zip"]
