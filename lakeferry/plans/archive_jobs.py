"""Jobs over the crawl archive of file responses and the download stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.links import valid_links
from lakeferry.functions.paths import is_safe_name
from lakeferry.operators import ledger as ledger_ops
from lakeferry.operators import responses as resp
from lakeferry.operators import versions
from lakeferry.plans.ingest import (
    classify_download as classify_download_op,
    download_to_staging as download_to_staging_op,
    materialize,
    register_stage,
)
from lakeferry.settings import RECORDED_STAGING_ROOT, Workspace, new_workspace, recorded_run
from lakeferry.sources import tables
from lakeferry.sources.storage import Area
from lakeferry.sources.storage import read_staged as read_staged_op
from lakeferry.sources.storage import write_payloads
from lakeferry.sources.stored import store
from lakeferry.sources.transport import ArchiveTransport
from lakeferry.sources.transport import fetch_files as fetch_files_op


def fetch_outcomes_by_host(spark: SparkSession, root: str) -> DataFrame:
    return resp.fetch_outcomes_by_host(tables.http_responses(spark, root))


def response_retries(spark: SparkSession, root: str) -> DataFrame:
    return resp.response_retries(tables.http_responses(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return resp.duplicate_payloads(tables.http_responses(spark, root))


def payload_checks(spark: SparkSession, root: str) -> DataFrame:
    """Success responses whose body cannot be the expected archive, written
    to a quarantine table and read back."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "quarantine")
    flagged, _ = materialize(resp.payload_checks(tables.http_responses(spark, root)), f"{ws.work_root}/quarantine")
    return flagged


def most_requested_urls(spark: SparkSession, root: str) -> DataFrame:
    return resp.most_requested_urls(tables.http_responses(spark, root))


def payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return resp.payload_size_quantiles(tables.http_responses(spark, root))


def fetch_files(spark: SparkSession, root: str) -> DataFrame:
    """GET every staged ledger file with a safe name, replayed from the crawl
    archive; ``ok``, and the body's length and SHA-256 when ok."""
    ledger = tables.file_ledger(spark, root)
    staged = ledger_ops.staged_files(ledger).where(is_safe_name(F.col("name"))).select("id", "url")
    got = fetch_files_op(staged, ArchiveTransport(tables.http_responses(spark, root)))
    return got.select("id", "ok", "length", "sha256")


def _registered(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    """Rows run 1 adds to the ledger (registration only)."""
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    added, _, _ = register_stage(
        tables.listing_pages(spark, root), tables.file_ledger(spark, root), settings, ws, f"{ws.work_root}/run-1"
    )
    return added


def classify_download(spark: SparkSession, root: str) -> DataFrame:
    """Status each row added by run 1 is left with after its download attempt."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "classify-download")
    added = _registered(spark, root, ws)
    requests = added.where(F.col("status") == "staged").select("id", "url")
    outcomes = fetch_files_op(requests, ArchiveTransport(tables.http_responses(spark, root)))
    return classify_download_op(added, outcomes)


def _stage(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    """Added rows that download successfully, with their bodies written to
    staging; returns the write outcomes (``id, staging_path, ...``)."""
    added = _registered(spark, root, ws)
    requests = added.where(F.col("status") == "staged").select("id", "url", "staging_path")
    served = ArchiveTransport(tables.http_responses(spark, root)).served(requests).where("ok")
    ws.staging.ensure()
    written, _ = materialize(
        write_payloads(served, ws.staging, ["id", "staging_path"]), f"{ws.work_root}/run-1/staged"
    )
    return written


def stage_files(spark: SparkSession, root: str) -> DataFrame:
    """Write run 1's successful downloads to staging and read the staging area
    back: one row per written file with its length and SHA-256."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "stage")
    written = _stage(spark, root, ws).where("written").select("staging_path").distinct()
    back = read_staged_op(written, ws.staging, ["staging_path"])
    return back.where("present").select("staging_path", "length", "sha256")


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Read back the staged file of each row run 1 leaves 'staged'."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "read-staged")
    written = _stage(spark, root, ws).where("written").select("id", "staging_path")
    return read_staged_op(written, ws.staging, ["id"]).select("id", "present", "length", "sha256")


def download_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Run 1's register and download stages: the ledger after downloading."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "download")
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    result = download_to_staging_op(
        tables.listing_pages(spark, root), tables.file_ledger(spark, root), settings, ws, transport
    )
    return result.ledger


FETCH_FILES_SQL = """
WITH served AS (
  SELECT url, status_code, error, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM http_responses) WHERE rn = 1
), req AS (
  SELECT id, url FROM file_ledger
  WHERE status = 'staged' AND strpos(name, '/') = 0 AND strpos(name, chr(0)) = 0 AND name NOT IN ('.', '..')
)
SELECT q.id,
       coalesce(s.status_code BETWEEN 200 AND 299 AND s.error IS NULL, false) AS ok,
       CASE WHEN s.status_code BETWEEN 200 AND 299 AND s.error IS NULL
            THEN coalesce(octet_length(s.body), 0) END AS length,
       CASE WHEN s.status_code BETWEEN 200 AND 299 AND s.error IS NULL
            THEN sha256(coalesce(s.body, ''::BLOB)) END AS sha256
FROM req q LEFT JOIN served s ON s.url = q.url
"""


def mirror_failover(spark: SparkSession, root: str) -> DataFrame:
    """Per failed URL, whether a mirror later served the same file."""
    linked = valid_links(tables.listing_pages(spark, root)).select("url", "name")
    names = linked.unionByName(tables.file_ledger(spark, root).select("url", "name"))
    return resp.mirror_failover(tables.http_responses(spark, root), names)


def archive_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each published file; their contents are kept in the lake."""
    responses = tables.http_responses(spark, root)
    lake = new_workspace(spark, RECORDED_STAGING_ROOT, "versions").lake_root
    failed = versions.keep_contents(responses, Area(f"{lake}/versions")).where("not written")
    if not failed.isEmpty():
        raise OSError(f"archive not kept: {failed.first()['write_error']}")
    return store(versions.archive_versions(responses), "archive-versions")
