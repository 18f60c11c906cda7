"""The Spark ingestion run against a row-by-row model of the same run."""

import pytest

from lakeferry.plans import ingest
from lakeferry.settings import recorded_run
from lakeferry.sources import tables
from lakeferry.sources.ledger_store import LedgerStore, open_ledger, seed_ledger
from lakeferry.sources.transport import ArchiveTransport
from tests.conftest import data_dir
from tests.helpers import fill_staging_from_listing, ledger_key, rows, workspace


def test_rerun_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    ws = workspace(scratch)
    fill_staging_from_listing(spark, root, ws)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    pages = tables.listing_pages(spark, root)
    first = ingest.ingest_run(pages, tables.file_ledger(spark, root), settings, ws, transport, tag="first")
    before = ledger_key(first.ledger.collect())
    second = ingest.ingest_run(pages, first.ledger, settings, ws, transport, tag="second")
    assert ledger_key(second.ledger.collect()) == before
    assert second.counts.downloaded == 0


class Stopped(Exception):
    pass


def test_runs_store_only_what_they_change(spark, scratch):
    root = data_dir("sf0.001")
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    ws = workspace(scratch)
    fill_staging_from_listing(spark, root, ws)
    store = LedgerStore(ws.ledger_root)
    seed_ledger(tables.file_ledger(spark, root), ws.ledger_root)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    result = ingest.ingest_run(tables.listing_pages(spark, root), 1, settings, ws, transport)
    before, after = (set(map(tuple, df.collect())) for df in (store.read(spark, 1), result.ledger))
    assert result.version == 2 and store.latest_version() == 2
    written = set(map(tuple, spark.read.parquet(f"{store.change_path(2)}/rows").drop("_version").collect()))
    assert after - before <= written <= after and len(written) < len(after)
