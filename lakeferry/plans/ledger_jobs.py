"""Jobs over the file ledger, staging storage and the lake."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import staging_path as staging_path_expr
from lakeferry.operators import ledger as ledger_ops
from lakeferry.operators import ledger_reports as reports
from lakeferry.operators.runs import filter_prefix_per_run, object_key_per_run, publish_candidates_per_run
from lakeferry.operators.links import valid_links
from lakeferry.plans import recovery
from lakeferry.plans.ingest import publish_candidates as run_candidates
from lakeferry.settings import (
    RECORDED_BUCKET,
    RECORDED_STAGING_ROOT,
    new_workspace,
    recorded_run,
    runs_from_table,
)
from lakeferry.sources import tables
from lakeferry.sources.csv_export import export_csv as export_csv_op
from lakeferry.sources.csv_export import read_csv_strings
from lakeferry.sources.ledger_store import LedgerStore, open_ledger as open_ledger_op
from lakeferry.sources.transport import ArchiveTransport
from lakeferry.schemas import ERROR, MISSING, UPLOADED

# Names probed by ``name_exists``: an exact name, its upper-case and
# space-prefixed variants, a navigation link text and a weekly file.
PROBE_NAMES = [
    "consolidado_actual.zip",
    "CONSOLIDADO_ACTUAL.ZIP",
    " consolidado_actual.zip",
    "Inicio",
    "semanal_2023_s01.zip",
]


def open_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Store the recorded ledger as a snapshot, then open the latest complete
    snapshot with the fixed schema."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "ledger")
    LedgerStore(ws.ledger_root).write(tables.file_ledger(spark, root))
    return open_ledger_op(spark, ws.ledger_root)


def retry_failed_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after downloading its failed and missing files once more,
    replayed from the crawl archive."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "retry")
    return recovery.retry_failed_files(
        tables.file_ledger(spark, root), ws, ArchiveTransport(tables.http_responses(spark, root))
    )


def rebuild_ledger(spark: SparkSession, root: str) -> DataFrame:
    """A lost ledger, rebuilt from the lake, the staging area and the captures."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "rebuild")
    ledger, _ = recovery.rebuild_ledger(
        valid_links(tables.listing_pages(spark, root)),
        tables.staging_listing(spark, root),
        tables.lake_objects(spark, root),
        ws,
        bucket=RECORDED_BUCKET,
        key_prefix="raw",
    )
    return ledger


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.staged_files(tables.file_ledger(spark, root))


def filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded run, the staged rows its publish prefix selects."""
    runs = runs_from_table(tables.ingest_runs(spark, root))
    staged = ledger_ops.staged_files(tables.file_ledger(spark, root)).select("id", "name")
    return filter_prefix_per_run(staged, runs).select("run_id", "id")


def name_exists(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    return ledger_ops.name_exists(tables.file_ledger(spark, root), names or PROBE_NAMES)


def staging_path(spark: SparkSession, root: str, staging_root: str = RECORDED_STAGING_ROOT) -> DataFrame:
    """Each ledger row's staging location; NULL for a name unsafe as a path."""
    ledger = tables.file_ledger(spark, root)
    return ledger.select("id", staging_path_expr(F.col("name"), staging_root).alias("path"))


def object_key(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row's lake key under each recorded run's key prefix."""
    runs = runs_from_table(tables.ingest_runs(spark, root))
    rows = tables.file_ledger(spark, root).select("id", "name")
    return object_key_per_run(rows, runs).select("run_id", "id", "object_key")


def ledger_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_status_summary(tables.file_ledger(spark, root))


def duplicate_ledger_names(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_ledger_names(tables.file_ledger(spark, root))


def dedupe_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with one row per name, the earliest; written as a snapshot."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "dedupe")
    _, snapshot = LedgerStore(ws.ledger_root).write(reports.dedupe_ledger(tables.file_ledger(spark, root)))
    return snapshot


def ledger_lake_reconcile(spark: SparkSession, root: str, bucket: str = RECORDED_BUCKET) -> DataFrame:
    return reports.ledger_lake_reconcile(
        tables.file_ledger(spark, root), tables.lake_objects(spark, root), tables.staging_listing(spark, root), bucket
    )


def staging_footprint(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_footprint(tables.file_ledger(spark, root), tables.staging_listing(spark, root))


def reclaimable_staging(spark: SparkSession, root: str) -> DataFrame:
    return reports.reclaimable_staging(tables.file_ledger(spark, root), tables.staging_listing(spark, root))


def staging_orphans(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_orphans(tables.staging_listing(spark, root), tables.file_ledger(spark, root))


def stale_staged(
    spark: SparkSession,
    root: str,
    as_of: _dt.datetime = _dt.datetime(2025, 1, 1),
    max_age: _dt.timedelta = _dt.timedelta(days=30),
) -> DataFrame:
    return reports.stale_staged(tables.file_ledger(spark, root), tables.staging_listing(spark, root), as_of, max_age)


def daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_registrations(tables.file_ledger(spark, root))


def lake_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.lake_inventory_summary(tables.lake_objects(spark, root))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_history(tables.status_updates(spark, root))


def update_status(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after applying every status change event."""
    return ledger_ops.update_status(tables.file_ledger(spark, root), tables.status_updates(spark, root))


def match_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows marked present or absent in staging storage."""
    staged = ledger_ops.staged_files(tables.file_ledger(spark, root))
    return reports.match_staged(staged, tables.staging_listing(spark, root)).select("id", "present", "length")


def publish_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded run, the staged rows it would publish, with their
    lake key and whether the staged file is present."""
    runs = runs_from_table(tables.ingest_runs(spark, root))
    cands = publish_candidates_per_run(tables.file_ledger(spark, root), runs)
    matched = reports.match_staged(cands, tables.staging_listing(spark, root))
    return matched.select("run_id", "id", "object_key", "present")


def classify_publish_status(candidates: DataFrame) -> DataFrame:
    """Outcome per candidate row whose copy succeeded when attempted:
    'error' without a path, 'uploaded' with its key when present, else
    'missing'.  Only 'uploaded' carries a key."""
    status = (
        F.when(F.col("staging_path").isNull(), F.lit(ERROR))
        .when(F.col("present"), F.lit(UPLOADED))
        .otherwise(F.lit(MISSING))
    )
    return candidates.select("id", status.alias("status"), F.when(status == UPLOADED, F.col("object_key")).alias("object_key"))


def classify_publish(spark: SparkSession, root: str) -> DataFrame:
    """Run 1's publish outcome per candidate, with staging as listed."""
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    cands = run_candidates(tables.file_ledger(spark, root), settings)
    matched = reports.match_staged(cands, tables.staging_listing(spark, root))
    return classify_publish_status(matched)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger as CSV, replacing any earlier export, and read the
    files back with the same rules."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "export")
    path = f"{ws.work_root}/file_ledger_csv"
    ledger = tables.file_ledger(spark, root)
    export_csv_op(ledger, path)
    return read_csv_strings(spark, path, ledger.columns)


OPEN_LEDGER_SQL = """
SELECT id, name, url, download_date, status, staging_path, object_key FROM file_ledger
"""

STAGED_FILES_SQL = """
SELECT id, name, url, download_date, status, staging_path, object_key
FROM file_ledger WHERE status = 'staged'
"""

FILTER_PREFIX_SQL = r"""
SELECT r.run_id, l.id
FROM ingest_runs r JOIN file_ledger l
  ON l.status = 'staged'
 AND (r.prefix IS NULL OR r.prefix = '' OR l.name LIKE r.prefix || '%' ESCAPE '\')
"""

NAME_EXISTS_SQL = """
SELECT p.name, EXISTS (SELECT 1 FROM file_ledger l WHERE l.name = p.name) AS exists
FROM (VALUES ('consolidado_actual.zip'), ('CONSOLIDADO_ACTUAL.ZIP'), (' consolidado_actual.zip'),
             ('Inicio'), ('semanal_2023_s01.zip')) AS p(name)
"""

STAGING_PATH_SQL = """
SELECT id,
       CASE WHEN name IS NULL OR strpos(name, '/') > 0 OR strpos(name, chr(0)) > 0 OR name IN ('.', '..')
            THEN NULL ELSE '/tmp/aduana_staging/' || name END AS path
FROM file_ledger
"""

OBJECT_KEY_SQL = """
SELECT r.run_id, l.id, r.key_prefix || '/' || l.name AS object_key
FROM ingest_runs r CROSS JOIN file_ledger l
"""

UPDATE_STATUS_SQL = """
WITH last AS (
  SELECT name, status, object_key FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM status_updates) WHERE rn = 1
)
SELECT l.id, l.name, l.url, l.download_date,
       CASE WHEN e.name IS NULL THEN l.status ELSE e.status END AS status,
       l.staging_path,
       CASE WHEN e.name IS NULL THEN l.object_key ELSE e.object_key END AS object_key
FROM file_ledger l LEFT JOIN last e ON e.name = l.name
"""

PUBLISH_CANDIDATES_SQL = r"""
SELECT r.run_id, l.id, r.key_prefix || '/' || l.name AS object_key,
       CASE WHEN l.staging_path IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM staging_listing s WHERE s.staging_path = l.staging_path) END AS present
FROM ingest_runs r JOIN file_ledger l
  ON l.status = 'staged'
 AND (r.prefix IS NULL OR r.prefix = '' OR l.name LIKE r.prefix || '%' ESCAPE '\')
"""

CLASSIFY_PUBLISH_SQL = r"""
WITH c AS (
  SELECT l.id, l.name, l.staging_path, r.key_prefix,
         EXISTS (SELECT 1 FROM staging_listing s WHERE s.staging_path = l.staging_path) AS present
  FROM ingest_runs r JOIN file_ledger l
    ON r.run_id = 1 AND l.status = 'staged'
   AND (r.prefix IS NULL OR r.prefix = '' OR l.name LIKE r.prefix || '%' ESCAPE '\')
)
SELECT id,
       CASE WHEN staging_path IS NULL THEN 'error' WHEN present THEN 'uploaded' ELSE 'missing' END AS status,
       CASE WHEN staging_path IS NOT NULL AND present THEN key_prefix || '/' || name END AS object_key
FROM c
"""

EXPORT_CSV_SQL = """
SELECT nullif(CAST(id AS VARCHAR), '') AS id, nullif(name, '') AS name, nullif(url, '') AS url,
       strftime(download_date, '%Y-%m-%d %H:%M:%S.%f') AS download_date,
       nullif(status, '') AS status, nullif(staging_path, '') AS staging_path, nullif(object_key, '') AS object_key
FROM file_ledger
"""


def publish_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each file waited from registration to its first upload."""
    return reports.publish_latency(tables.file_ledger(spark, root), tables.status_updates(spark, root))
