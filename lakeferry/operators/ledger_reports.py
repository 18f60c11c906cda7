"""Reports and repairs over the file ledger, staging storage and the lake."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.time import ntz_literal
from lakeferry.schemas import ERROR, LEDGER_COLUMNS, MISSING, STAGED, UPLOADED
from lakeferry.operators.ledger import staged_files
from lakeferry.operators.links import valid_links
from lakeferry.operators.sequences import number_within, with_next

LEDGER_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT name) AS names
FROM file_ledger GROUP BY status
"""


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Rows and distinct names per status; NULL is its own group."""
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names"))


DUPLICATE_LEDGER_NAMES_SQL = """
SELECT name, count(*) AS rows, list(id ORDER BY id) AS ids,
       count(DISTINCT status) AS statuses, count(DISTINCT url) AS urls
FROM file_ledger WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
"""


def duplicate_ledger_names(ledger: DataFrame) -> DataFrame:
    """Names held by two or more rows, with their sorted ids and how many
    distinct statuses and URLs they carry.  Names are counted first, so ids are
    gathered only for the repeated names."""
    named = ledger.where(F.col("name").isNotNull())
    repeated = named.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return (
        named.join(repeated.select("name"), "name", "left_semi")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("status").alias("statuses"),
            F.count_distinct("url").alias("urls"),
        )
    )


DEDUPE_LEDGER_SQL = """
SELECT id, name, url, download_date, status, staging_path, object_key
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS rn FROM file_ledger)
WHERE rn = 1
"""


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per name, the one with the smallest id; the rest are dropped."""
    w = Window.partitionBy("name").orderBy("id")
    return ledger.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*LEDGER_COLUMNS)


STAGING_ORPHANS_SQL = """
SELECT s.staging_path, s.length, s.modified_at
FROM staging_listing s
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.staging_path = s.staging_path)
"""


def staging_orphans(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staging files that no ledger row points to."""
    paths = ledger.select("staging_path").where(F.col("staging_path").isNotNull()).distinct()
    return listing.join(paths, "staging_path", "left_anti").select("staging_path", "length", "modified_at")


MATCH_STAGED_SQL = """
SELECT l.id,
       CASE WHEN l.staging_path IS NULL THEN NULL ELSE s.staging_path IS NOT NULL END AS present,
       s.length
FROM file_ledger l
LEFT JOIN (SELECT staging_path, max(length) AS length FROM staging_listing GROUP BY staging_path) s
  ON l.staging_path = s.staging_path
WHERE l.status = 'staged'
"""


def match_staged(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds ``present`` (NULL for a NULL staging path) and the listed ``length``
    to each row, by exact staging path."""
    files = listing.groupBy("staging_path").agg(F.max("length").alias("_length"))
    joined = rows.join(files.withColumn("_listed", F.lit(True)), "staging_path", "left")
    return joined.select(
        *rows.columns,
        F.when(F.col("staging_path").isNotNull(), F.col("_listed").isNotNull()).alias("present"),
        F.col("_length").alias("length"),
    )


def stale_staged(
    ledger: DataFrame,
    listing: DataFrame,
    as_of: _dt.datetime,
    max_age: _dt.timedelta = _dt.timedelta(days=30),
) -> DataFrame:
    """Staged rows registered before ``as_of - max_age``, with whether their
    staged copy still exists."""
    limit = ntz_literal(as_of - max_age)
    old = staged_files(ledger).where(F.col("download_date") < limit)
    return match_staged(old, listing).select("id", "name", "download_date", "present")


STALE_STAGED_SQL = """
SELECT l.id, l.name, l.download_date,
       CASE WHEN l.staging_path IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM staging_listing s WHERE s.staging_path = l.staging_path) END AS present
FROM file_ledger l
WHERE l.status = 'staged' AND l.download_date < TIMESTAMP '2024-12-02 00:00:00'
"""


DAILY_REGISTRATIONS_SQL = """
SELECT CAST(download_date AS DATE) AS day, count(*) AS registered,
       count(*) FILTER (WHERE status = 'staged') AS staged,
       count(*) FILTER (WHERE status = 'uploaded') AS uploaded,
       count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status = 'missing') AS missing
FROM file_ledger GROUP BY 1
"""


def daily_registrations(ledger: DataFrame) -> DataFrame:
    """Registrations per calendar day of the naive download_date, by status."""
    status = F.col("status")
    return ledger.groupBy(F.to_date("download_date").alias("day")).agg(
        F.count(F.lit(1)).alias("registered"),
        *[F.count_if(status == s).alias(s) for s in (STAGED, UPLOADED, ERROR, MISSING)],
    )


LAKE_INVENTORY_SUMMARY_SQL = """
SELECT bucket,
       CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) ELSE '' END AS prefix,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes, max(last_modified) AS last_modified
FROM lake_objects GROUP BY 1, 2
"""


def key_top_prefix() -> F.Column:
    key = F.col("object_key")
    return F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1)).otherwise(F.lit(""))


def lake_inventory_summary(objects: DataFrame) -> DataFrame:
    """Objects, bytes and latest upload per bucket and top-level key prefix."""
    return objects.groupBy("bucket", key_top_prefix().alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
    )


LEDGER_LAKE_RECONCILE_SQL = """
WITH objs AS (SELECT DISTINCT object_key, size FROM lake_objects WHERE bucket = 'aduana-lake'),
keys AS (SELECT DISTINCT object_key FROM objs),
up AS (SELECT * FROM file_ledger WHERE status = 'uploaded')
SELECT 'missing_object' AS issue, id, object_key FROM up
 WHERE object_key IS NULL OR object_key NOT IN (SELECT object_key FROM keys)
UNION
SELECT DISTINCT 'size_mismatch', up.id, up.object_key
FROM up JOIN objs o ON o.object_key = up.object_key
        JOIN staging_listing s ON s.staging_path = up.staging_path
WHERE s.length <> o.size
UNION
SELECT 'orphan_object', CAST(NULL AS BIGINT), k.object_key FROM keys k
 WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.object_key = k.object_key)
"""


def ledger_lake_reconcile(ledger: DataFrame, objects: DataFrame, listing: DataFrame, bucket: str) -> DataFrame:
    """Issues between the ledger and one lake bucket: uploaded rows without an
    object ('missing_object'), uploaded rows whose staged length differs from
    the object size ('size_mismatch'), and objects no row points to
    ('orphan_object')."""
    objs = objects.where(F.col("bucket") == bucket).select("object_key", "size").distinct()
    keys = objs.select("object_key").distinct()
    uploaded = ledger.where(F.col("status") == UPLOADED).select("id", "object_key", "staging_path")
    missing = uploaded.join(keys, "object_key", "left_anti").select(
        F.lit("missing_object").alias("issue"), "id", "object_key"
    )
    mismatch = (
        uploaded.join(objs, "object_key")
        .join(listing.select("staging_path", "length"), "staging_path")
        .where(F.col("length") != F.col("size"))
        .select(F.lit("size_mismatch").alias("issue"), "id", "object_key")
        .distinct()
    )
    held = ledger.select("object_key").where(F.col("object_key").isNotNull()).distinct()
    orphans = keys.join(held, "object_key", "left_anti").select(
        F.lit("orphan_object").alias("issue"), F.lit(None).cast("bigint").alias("id"), "object_key"
    )
    return missing.unionByName(mismatch).unionByName(orphans)


def status_history(updates: DataFrame) -> DataFrame:
    """Each name's status intervals from change events.  Repeated deliveries
    (equal name, status, key and time) count once; events order by updated_at,
    then update_id; the last interval is open and current.  Positions within a
    name come from a distributed numbering, so a name with very many events
    is still spread over many tasks."""
    events = updates.groupBy("name", "status", "object_key", "updated_at").agg(F.min("update_id").alias("update_id"))
    numbered = number_within(events, ["name"], ["updated_at", "update_id"], "seq")
    linked = with_next(numbered, ["name"], "seq", ["updated_at"])
    return linked.select(
        "name",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        "status",
        "object_key",
        F.col("next_updated_at").isNull().alias("is_current"),
    )


STATUS_HISTORY_SQL = """
WITH ev AS (
  SELECT name, status, object_key, updated_at, min(update_id) AS update_id
  FROM status_updates GROUP BY name, status, object_key, updated_at
)
SELECT name, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, status, object_key,
       lead(1) OVER w IS NULL AS is_current
FROM ev WINDOW w AS (PARTITION BY name ORDER BY updated_at, update_id)
"""


def changed_urls(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Links whose name is registered but whose URL differs from every URL held
    under that name: one row per (name, url) with its first page and count.
    Links are counted before joining, so a name on every page is a few rows."""
    links = valid_links(pages).select("page_id", "name", "url")
    registered = ledger.select("name", "url").where(F.col("name").isNotNull())
    pairs = links.groupBy("name", "url").agg(F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("links"))
    known = pairs.join(registered.select("name"), "name", "left_semi")
    return known.join(registered.where(F.col("url").isNotNull()), ["name", "url"], "left_anti")


STAGING_FOOTPRINT_SQL = """
SELECT l.status, count(DISTINCT s.staging_path) AS files, CAST(sum(s.length) AS BIGINT) AS bytes
FROM (SELECT DISTINCT status, staging_path FROM file_ledger WHERE staging_path IS NOT NULL) l
JOIN (SELECT staging_path, max(length) AS length FROM staging_listing GROUP BY staging_path) s
  ON s.staging_path = l.staging_path
GROUP BY l.status
"""


def staging_footprint(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Staging space held per ledger status: distinct listed files that rows
    of that status point to, and their bytes.  Staged files are kept after
    publishing, so 'uploaded', 'error' and 'missing' rows show what a cleanup
    could reclaim."""
    files = listing.groupBy("staging_path").agg(F.max("length").alias("length"))
    held = ledger.where(F.col("staging_path").isNotNull()).select("status", "staging_path").distinct()
    return (
        held.join(files, "staging_path")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )


RECLAIMABLE_STAGING_SQL = """
SELECT s.staging_path, max(s.length) AS length
FROM staging_listing s JOIN file_ledger l ON l.staging_path = s.staging_path
GROUP BY s.staging_path
HAVING bool_and(coalesce(l.status = 'uploaded', false))
"""


def reclaimable_staging(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Staged files every ledger row of which is already 'uploaded': their
    bytes are in the lake, so the staged copy can be removed."""
    uploaded = F.coalesce(F.col("status") == UPLOADED, F.lit(False))
    refs = ledger.where(F.col("staging_path").isNotNull()).groupBy("staging_path").agg(
        F.bool_and(uploaded).alias("_all_uploaded")
    )
    files = listing.groupBy("staging_path").agg(F.max("length").alias("length"))
    return files.join(refs.where("_all_uploaded").select("staging_path"), "staging_path").select("staging_path", "length")


PUBLISH_LATENCY_SQL = """
WITH r AS (
  SELECT name, (arg_min(download_date, id) + INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS registered_at
  FROM file_ledger GROUP BY name
), u AS (
  SELECT name, min(updated_at) AS uploaded_at FROM status_updates WHERE status = 'uploaded' GROUP BY name
)
SELECT name, registered_at, uploaded_at,
       (epoch_us(uploaded_at) - epoch_us(registered_at)) / 1e6 AS wait_seconds
FROM r LEFT JOIN u USING (name)
"""

# The ledger's local clock is this far behind UTC all year.
LEDGER_UTC_OFFSET_HOURS = -5


def publish_latency(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Per registered name: its first registration, its first upload event and
    the seconds between them (negative when the event came first)."""
    utc = F.timestamp_micros(_naive_micros("local") - LEDGER_UTC_OFFSET_HOURS * 3_600_000_000)
    registered = ledger.groupBy("name").agg(F.min_by("download_date", "id").alias("local")).select("name", utc.alias("registered_at"))
    uploaded = updates.where(F.col("status") == "uploaded").groupBy("name").agg(F.min("updated_at").alias("uploaded_at"))
    wait = (F.unix_micros("uploaded_at") - F.unix_micros("registered_at")) / 1e6
    return registered.join(uploaded, "name", "left").select("name", "registered_at", "uploaded_at", wait.alias("wait_seconds"))


def _naive_micros(column: str):
    """Microseconds since 1970 of a time without zone, whatever the session's."""
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {column})")
