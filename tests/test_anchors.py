"""Anchor scanning: browser-like repair of listing page markup."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeferry.operators.links import valid_links
from lakeferry.sources import html_anchors
from lakeferry.sources.html_anchors import extract_anchors, scan_anchors
from tests.conftest import data_dir


def test_anchor_markup_cases():
    assert scan_anchors('<a name="top">t</a>') == [("t", None)]
    assert scan_anchors('<a href="x"><img src="i.png"></a>') == [("", "x")]
    assert scan_anchors('<a href="x">&nbsp;f.zip </a>') == [("\xa0f.zip ", "x")]
    assert scan_anchors("<A HREF='x'><b>f</b>.zip</A>") == [("f.zip", "x")]
    assert scan_anchors('<a href="g?a=1&amp;b=2">f  g</a>') == [("f  g", "g?a=1&b=2")]
    assert scan_anchors('<a href="">f</a>') == [("f", "")]
    assert scan_anchors('<!-- <a href="x">f</a> -->') == []
    assert scan_anchors("<script>s='<a href=\"x\">f</a>'</script>") == []
    assert scan_anchors('<a href="x">f<a href="y">g</a>') == [("f", "x"), ("g", "y")]
    assert scan_anchors('<a href="x" href="y">f</a>') == [("f", "x")]
    assert scan_anchors("<a href>v</a>") == [("v", "")]


def test_unclosed_anchor_ends_with_its_cell():
    html = "<table><tr><td><a href='u'>name.zip</td><td>22/01/2023</td></tr></table>"
    assert scan_anchors(html) == [("name.zip", "u")]


def test_anchor_at_end_of_document():
    assert scan_anchors("<p><a href='x'>tail") == [("tail", "x")]


def test_extract_keeps_positions_and_skips_null_html(spark):
    pages = spark.createDataFrame(
        [(1, "http://h/p", '<a name="n">a</a><a href="x">b</a>'), (2, "http://h/q", None), (3, "http://h/r", "no links")],
        "page_id long, url string, html string",
    )
    got = extract_anchors(pages).orderBy("page_id", "id").collect()
    assert [(r.page_id, r.id, r.text, r.href) for r in got] == [(1, 1, "a", None), (1, 2, "b", "x")]
    empty = extract_anchors(pages, keep_empty=True).where(F.col("id").isNull()).collect()
    assert [r.page_id for r in empty] == [3]


# Deliberately broken markup, made up for the test.
@pytest.mark.parametrize("html,expected", [
    ('<a href="/a">a</a><!-- open <a href="/b">b</a>', [("a", "/a")]),
    ('<!-- x --!><a href="/b">b</a><!--><a href=/c>c</a>', [("b", "/b"), ("c", "/c")]),
    ('<title><a href="/a">a</a></title><textarea><a href="/b">b</a></textarea><a href="/c">c</a>', [("c", "/c")]),
    ('<a href="/a">a</a><img width=100 height=1 src="x.png><a href=/b>b</a>', [("a", "/a")]),
    ('<a class=x href = "/a&amp;b" HREF="/c">t</a>', [("t", "/a&b")]),
    ("<a href>t</a><a>u</a>", [("t", ""), ("u", None)]),
])
def test_broken_markup(html, expected):
    assert scan_anchors(html) == expected


@pytest.mark.parametrize("piece", ["<a b", '<img src="x ', "<!-- ", "</a ", "<aaaaaaaaa", "<script ", "<a href=x' ", "< "])
def test_unclosed_markup_scans_in_linear_time(piece):
    begin = time.perf_counter()
    scan_anchors('<a href="/a">a</a>' + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - begin < 3


def test_badly_nested_pages_take_linear_time():
    page = "<div>" * 100_000 + "<a href=x>x</a>" + "</b>" * 100_000 + "<i></div></i>" * 1000
    begin = time.perf_counter()
    assert scan_anchors(page) == [("x", "x")]
    assert time.perf_counter() - begin < 10  # a search for every end tag takes minutes


def test_anchors_leave_a_batch_in_pieces():
    page = '<p>x</p><a href="/f">f</a>' * 4000  # about 100,000 characters
    pages = pa.record_batch({"page_id": list(range(100)), "html": [page] * 50 + [None] + [page] * 49})
    schema = pa.schema([("page_id", pa.int64()), ("id", pa.int32()), ("text", pa.string()), ("href", pa.string())])
    pieces = list(html_anchors._anchor_rows([pages], ["page_id"], schema, False))
    assert max(p.num_rows for p in pieces) <= 4000 * (html_anchors.PIECE_CHARS // len(page) + 1)
    got = pa.Table.from_batches(pieces)
    assert got["page_id"].to_pylist() == [i for i in range(100) if i != 50 for _ in range(4000)]
    assert got["id"].to_pylist() == list(range(1, 4001)) * 99


def test_pages_of_one_row_group_are_scanned_by_many_tasks(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1024")  # many splits, of which one has all rows
    try:
        pages = spark.read.parquet(f"{data_dir('sf0.01')}/listing_pages.parquet").select("page_id", "html")
        assert pages.rdd.getNumPartitions() > 8
        tasks = extract_anchors(pages).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set(setting, before)
    assert tasks > 1 or spark.sparkContext.defaultParallelism == 1
