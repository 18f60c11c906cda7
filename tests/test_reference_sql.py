"""Each query that SQL can state, compared with its reference SQL in DuckDB."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from lakeferry.operators import captures, ledger_reports, responses, versions
from lakeferry.plans import archive_jobs, ledger_jobs, listing_jobs

from tests.conftest import data_dir

TABLES = ["listing_pages", "file_ledger", "http_responses", "staging_listing", "status_updates", "lake_objects", "ingest_runs"]

CASES = [
    (listing_jobs.latest_listing_snapshot, captures.LATEST_LISTING_SNAPSHOT_SQL),
    (listing_jobs.repeated_captures, captures.REPEATED_CAPTURES_SQL),
    (archive_jobs.fetch_outcomes_by_host, responses.FETCH_OUTCOMES_BY_HOST_SQL),
    (archive_jobs.response_retries, responses.RESPONSE_RETRIES_SQL),
    (archive_jobs.duplicate_payloads, responses.DUPLICATE_PAYLOADS_SQL),
    (archive_jobs.payload_checks, responses.PAYLOAD_CHECKS_SQL),
    (archive_jobs.most_requested_urls, responses.MOST_REQUESTED_URLS_SQL),
    (archive_jobs.archive_versions, versions.ARCHIVE_VERSIONS_SQL),
    (archive_jobs.fetch_files, archive_jobs.FETCH_FILES_SQL),
    (ledger_jobs.ledger_status_summary, ledger_reports.LEDGER_STATUS_SUMMARY_SQL),
    (ledger_jobs.duplicate_ledger_names, ledger_reports.DUPLICATE_LEDGER_NAMES_SQL),
    (ledger_jobs.dedupe_ledger, ledger_reports.DEDUPE_LEDGER_SQL),
    (ledger_jobs.staging_orphans, ledger_reports.STAGING_ORPHANS_SQL),
    (ledger_jobs.staging_footprint, ledger_reports.STAGING_FOOTPRINT_SQL),
    (ledger_jobs.reclaimable_staging, ledger_reports.RECLAIMABLE_STAGING_SQL),
    (ledger_jobs.match_staged, ledger_reports.MATCH_STAGED_SQL),
    (ledger_jobs.stale_staged, ledger_reports.STALE_STAGED_SQL),
    (ledger_jobs.daily_registrations, ledger_reports.DAILY_REGISTRATIONS_SQL),
    (ledger_jobs.lake_inventory_summary, ledger_reports.LAKE_INVENTORY_SUMMARY_SQL),
    (ledger_jobs.ledger_lake_reconcile, ledger_reports.LEDGER_LAKE_RECONCILE_SQL),
    (ledger_jobs.status_history, ledger_reports.STATUS_HISTORY_SQL),
    (ledger_jobs.publish_latency, ledger_reports.PUBLISH_LATENCY_SQL),
    (ledger_jobs.open_ledger, ledger_jobs.OPEN_LEDGER_SQL),
    (ledger_jobs.staged_files, ledger_jobs.STAGED_FILES_SQL),
    (ledger_jobs.filter_prefix, ledger_jobs.FILTER_PREFIX_SQL),
    (ledger_jobs.name_exists, ledger_jobs.NAME_EXISTS_SQL),
    (ledger_jobs.staging_path, ledger_jobs.STAGING_PATH_SQL),
    (ledger_jobs.object_key, ledger_jobs.OBJECT_KEY_SQL),
    (ledger_jobs.update_status, ledger_jobs.UPDATE_STATUS_SQL),
    (ledger_jobs.publish_candidates, ledger_jobs.PUBLISH_CANDIDATES_SQL),
    (ledger_jobs.classify_publish, ledger_jobs.CLASSIFY_PUBLISH_SQL),
    (ledger_jobs.export_csv, ledger_jobs.EXPORT_CSV_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, root).collect()), key=repr)
    expected = sorted((tuple(_norm(x) for x in r) for r in _duck(root).execute(sql).fetchall()), key=repr)
    assert got == expected
