"""Jobs over captured listing pages.  Each takes a session and the folder of
the input tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import clean_text as clean_text_expr
from lakeferry.functions.urls import normalize_href as normalize_href_expr
from lakeferry.functions.urls import page_origin
from lakeferry.operators import captures, ledger as ledger_ops, links as link_ops
from lakeferry.operators.ledger import conform_ledger
from lakeferry.operators.ledger_reports import changed_urls as changed
from lakeferry.operators.runs import select_id_range_per_run
from lakeferry.plans.ingest import materialize, register_stage
from lakeferry.settings import RECORDED_STAGING_ROOT, new_workspace, recorded_run, runs_from_table
from lakeferry.sources import tables
from lakeferry.sources.ledger_store import LedgerStore
from lakeferry.sources.transport import PageArchive
from lakeferry.sources.transport import fetch_pages as fetch_pages_op


def extract_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of every capture with html, numbered in document order."""
    return link_ops.anchors(tables.listing_pages(spark, root)).select("page_id", "id", "text", "href")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each anchor's text stripped of surrounding white space: the file name."""
    a = link_ops.anchors(tables.listing_pages(spark, root))
    return a.select("page_id", "id", clean_text_expr(F.col("text")).alias("name"))


def normalize_href(spark: SparkSession, root: str) -> DataFrame:
    """Each href turned into its absolute download URL against the page origin."""
    a = link_ops.anchors(tables.listing_pages(spark, root)).where(F.col("href").isNotNull())
    return a.select("page_id", "id", normalize_href_expr(F.col("href"), page_origin(F.col("url"))).alias("url"))


def valid_links(spark: SparkSession, root: str) -> DataFrame:
    """Link records of all captures: anchors with an href and a name."""
    return link_ops.valid_links(tables.listing_pages(spark, root))


def select_id_range(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded run, the links inside its id range."""
    runs = runs_from_table(tables.ingest_runs(spark, root))
    links = link_ops.valid_links(tables.listing_pages(spark, root)).select("page_id", "id")
    return select_id_range_per_run(links, runs).select("run_id", "page_id", "id")


def _links_in_default_range(spark: SparkSession, root: str) -> DataFrame:
    links = link_ops.valid_links(tables.listing_pages(spark, root))
    return link_ops.select_id_range(links, link_ops.DEFAULT_START_ID, link_ops.DEFAULT_END_ID)


def first_per_name(spark: SparkSession, root: str) -> DataFrame:
    """First link of each name in the default id range, by page_id then id."""
    return link_ops.first_per_name(_links_in_default_range(spark, root))


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the captures link to that the ledger does not hold yet, each with
    the page, link id and URL where it was first seen."""
    pages = tables.listing_pages(spark, root)
    ledger = tables.file_ledger(spark, root)
    return ledger_ops.discover_files(link_ops.valid_links(pages), ledger)


def known_links(spark: SparkSession, root: str) -> DataFrame:
    """Links in the default range whose name is already registered."""
    return ledger_ops.known_links(_links_in_default_range(spark, root), tables.file_ledger(spark, root))


def new_links(spark: SparkSession, root: str) -> DataFrame:
    """Links in the default range whose name is not registered yet."""
    return ledger_ops.new_links(_links_in_default_range(spark, root), tables.file_ledger(spark, root))


def links_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Per capture: anchors, links, and anchors dropped for lack of href or name."""
    return link_ops.links_per_page(tables.listing_pages(spark, root))


def latest_listing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return captures.latest_listing_snapshot(tables.listing_pages(spark, root))


def repeated_captures(spark: SparkSession, root: str) -> DataFrame:
    return captures.repeated_captures(tables.listing_pages(spark, root))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    return captures.listing_changes(tables.listing_pages(spark, root))


def name_sightings(spark: SparkSession, root: str) -> DataFrame:
    return captures.name_sightings(tables.listing_pages(spark, root))


def file_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return captures.file_type_mix(tables.listing_pages(spark, root))


def link_host_mix(spark: SparkSession, root: str) -> DataFrame:
    return captures.link_host_mix(tables.listing_pages(spark, root))


def approx_distinct_names_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return captures.approx_distinct_names_per_listing(tables.listing_pages(spark, root))


def changed_urls(spark: SparkSession, root: str) -> DataFrame:
    return changed(tables.listing_pages(spark, root), tables.file_ledger(spark, root))


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every listing URL, replayed from the stored captures."""
    captured = tables.listing_pages(spark, root)
    seeds = captured.select("url").distinct()
    return fetch_pages_op(seeds, PageArchive(captured))


def _stamped(spark: SparkSession, root: str, run_id: int = 1, staging_root: str = RECORDED_STAGING_ROOT) -> DataFrame:
    settings = recorded_run(tables.ingest_runs(spark, root), run_id)
    pages = tables.listing_pages(spark, root)
    ledger = tables.file_ledger(spark, root)
    found = ledger_ops.discover_files(link_ops.valid_links(pages), ledger, settings.start_id, settings.end_id)
    return ledger_ops.stamp_registration(found, settings.run_ts, staging_root)


def stamp_registration(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows run 1 would register, before ids: time, status, paths."""
    return _stamped(spark, root).select("name", "url", "download_date", "status", "staging_path", "object_key")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows of run 1 that break the ledger's column rules, with the
    reason; they are written to a rejects table and the others go on."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "check-constraints")
    _, rejected = ledger_ops.check_constraints(_stamped(spark, root))
    stored, _ = materialize(rejected, f"{ws.work_root}/rejects")
    return stored


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for run 1's accepted new rows, continuing the ledger's sequence in
    page_id, link id order (the registration stage of a run)."""

    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "assign-ids")
    added, _, _ = register_stage(
        tables.listing_pages(spark, root), tables.file_ledger(spark, root), settings, ws, f"{ws.work_root}/run-1"
    )
    return added.select("id", "name")


def register_links(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after run 1 registers its new names, stored as a new snapshot
    (rejected names go to a rejects table); nothing is downloaded."""
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "register")
    ledger = tables.file_ledger(spark, root)
    added, _, _ = register_stage(tables.listing_pages(spark, root), ledger, settings, ws, f"{ws.work_root}/run-1")
    _, snapshot = LedgerStore(ws.ledger_root).write(conform_ledger(ledger).unionByName(conform_ledger(added)))
    return snapshot
