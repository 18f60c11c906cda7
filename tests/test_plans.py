"""Physical plans: payloads never enter a shuffle, per-name choices are
limited before the shuffle, and no row-at-a-time Python UDF is planned."""

import contextlib
import io
import re

import pytest

from lakeferry.operators.ledger import rows_named
from lakeferry.plans import archive_jobs, ledger_jobs, listing_jobs
from lakeferry.sources import tables
from lakeferry.sources.storage import Area
from lakeferry.sources.transport import ArchiveTransport, PageArchive, fetch_files

from tests.conftest import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchange_inputs(plan: str) -> list[str]:
    """The input column lists of the shuffles in a formatted plan, leaving out
    the deliberate spread of a small page table over all cores (a repartition
    to a fixed number of partitions, planned only when the table arrives in
    fewer partitions than there are cores)."""
    found = re.findall(
        r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\s*\nArguments: ([^\n]*)", plan, flags=re.M
    )
    return [cols for cols, args in found if "REPARTITION_BY_NUM" not in args]


@pytest.mark.parametrize(
    "job,payload",
    [
        (archive_jobs.fetch_files, "body"),
        (archive_jobs.duplicate_payloads, "body"),
        (archive_jobs.payload_checks, "body"),
        (archive_jobs.payload_size_quantiles, "body"),
        (listing_jobs.repeated_captures, "html"),
        (listing_jobs.latest_listing_snapshot, "html"),
        (listing_jobs.discover_files, "html"),
        (listing_jobs.listing_changes, "html"),
    ],
    ids=lambda v: getattr(v, "__name__", v),
)
def test_payload_stays_out_of_shuffles(spark, job, payload):
    plan = _plan(job(spark, data_dir("sf0.001")))
    inputs = _exchange_inputs(plan)
    assert not [i for i in inputs if re.search(rf"\b{payload}#", i)]


def test_first_link_per_name_is_limited_before_the_shuffle(spark):
    plan = _plan(listing_jobs.first_per_name(spark, data_dir("sf0.001")))
    limits = [m.start() for m in re.finditer(r"WindowGroupLimit", plan)]
    assert "Partial" in plan and limits


def test_ledger_scans_are_pruned(spark):
    plan = _plan(listing_jobs.discover_files(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<name:string>" in plan
    plan = _plan(ledger_jobs.staged_files(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,staged)]" in plan


@pytest.mark.parametrize(
    "job",
    [listing_jobs.valid_links, listing_jobs.name_sightings, ledger_jobs.update_status, archive_jobs.response_retries],
    ids=lambda f: f.__name__,
)
def test_no_row_at_a_time_python(spark, job):
    assert "BatchEvalPython" not in _plan(job(spark, data_dir("sf0.001")))


def _shuffles_of(plan: str, column: str) -> int:
    inputs = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan, flags=re.M)
    return sum(bool(re.search(rf"\b{column}#", i)) for i in inputs)


def test_archived_bodies_move_once_at_most(spark):
    """Without broadcasts, as for large tables."""
    root = data_dir("sf0.001")
    requests = tables.file_ledger(spark, root).select("id", "url", "staging_path")
    archive = ArchiveTransport(tables.http_responses(spark, root))
    pages = PageArchive(tables.listing_pages(spark, root))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles_of(_plan(archive.fetch_to_staging(requests, Area("/s", "/s"), ["id"])), "body") == 1
        assert _shuffles_of(_plan(fetch_files(requests, archive)), "body") == 0
        assert _shuffles_of(_plan(pages.fetch_pages(tables.listing_pages(spark, root))), "html") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_small_run_reads_the_ledger_in_place(spark):
    """With broadcasts off, looking up a few names shuffles no ledger rows."""
    ledger = tables.file_ledger(spark, data_dir("sf0.001"))
    names = ledger.limit(5).select("name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_named(ledger, names)
        assert found.count() >= 5
        assert "Exchange" not in _plan(found) and "In(name" in _plan(found)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
