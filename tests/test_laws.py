"""Laws of the jobs: reruns and replays change nothing, later captures never
change earlier first sightings."""

from pyspark.sql import functions as F

from lakeferry.operators.links import first_per_name, valid_links
from lakeferry.plans import ingest
from lakeferry.settings import Workspace, recorded_run, runs_from_table
from lakeferry.sources import tables
from lakeferry.sources.transport import ArchiveTransport

from tests.conftest import data_dir
from tests.helpers import fill_staging_from_listing, ledger_key, workspace


def test_second_replay_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    runs = runs_from_table(tables.ingest_runs(spark, root))
    ws = workspace(scratch)
    fill_staging_from_listing(spark, root, ws)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    pages = tables.listing_pages(spark, root)
    first, _ = ingest.replay_runs(pages, tables.file_ledger(spark, root), runs, ws, transport)
    before = ledger_key(first.collect())
    # Same ledger, staging area and lake; fresh stage tables, so nothing is reused from the first replay.
    fresh = Workspace(ws.ledger_root, ws.staging, ws.lake_root, ws.work_root + "-again")
    second, counts = ingest.replay_runs(pages, first, runs, fresh, transport)
    assert ledger_key(second.collect()) == before
    assert sum(c.downloaded for c in counts) == 0


def test_download_and_publish_halves_rerun_without_change(spark, scratch):
    root = data_dir("odd")
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    ws = workspace(scratch)
    fill_staging_from_listing(spark, root, ws)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    pages = tables.listing_pages(spark, root)
    first = ingest.download_to_staging(pages, tables.file_ledger(spark, root), settings, ws, transport, tag="d1")
    second = ingest.download_to_staging(pages, first.ledger, settings, ws, transport, tag="d2")
    assert ledger_key(second.ledger.collect()) == ledger_key(first.ledger.collect())
    assert second.counts.downloaded == 0 and second.added.count() == 0

    published = ingest.publish_staged(second.ledger, settings, ws, tag="p1")
    again = ingest.publish_staged(published.ledger, settings, ws, tag="p2")
    assert ledger_key(again.ledger.collect()) == ledger_key(published.ledger.collect())
    assert again.counts.uploaded == 0


def test_later_captures_never_change_earlier_first_sightings(spark):
    root = data_dir("sf0.01")
    links = valid_links(tables.listing_pages(spark, root))
    cut = links.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY page_id)")).first()[0]
    early = {r.name: tuple(r) for r in first_per_name(links.where(F.col("page_id") <= cut)).collect()}
    full = {r.name: tuple(r) for r in first_per_name(links).collect()}
    assert early and all(full[n] == row for n, row in early.items())
