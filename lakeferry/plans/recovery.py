"""Repairing a ledger: files that failed, and a ledger that was lost.

No run downloads a name again that the ledger already holds, so a failed file
stays failed and a lost ledger means fetching everything anew.  These jobs mend
both from what is still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import is_safe_name, staging_path
from lakeferry.operators.ledger import apply_name_updates, assign_ids, conform_ledger
from lakeferry.operators.links import first_per_name
from lakeferry.plans.ingest import materialize, new_tag
from lakeferry.schemas import ERROR, LEDGER_COLUMNS, MISSING, NAME_MAX_CHARS, STAGED, UPLOADED
from lakeferry.settings import Workspace
from lakeferry.sources.ledger_store import LedgerStore


def failed_names(ledger: DataFrame) -> DataFrame:
    """``name, url`` of safe names whose every row is 'error' or 'missing'; the
    URL is that of the row with the smallest id."""
    failed = F.coalesce(F.col("status").isin(ERROR, MISSING), F.lit(False))
    per_name = ledger.groupBy("name").agg(F.min_by("url", "id").alias("url"), F.bool_and(failed).alias("failed"))
    return per_name.where(F.col("failed") & is_safe_name("name")).drop("failed")


def retry_failed_files(ledger: DataFrame, ws: Workspace, transport, tag: str | None = None) -> DataFrame:
    """Download failed and missing files once more and write the next ledger
    snapshot: 'staged' rows wait for the next publish, the others are 'error'.
    Calling again with the ``tag`` of a stopped retry reuses its downloads."""
    requests = failed_names(ledger).withColumn("staging_path", staging_path("name", ws.staging.root))
    ws.staging.ensure()
    fetched = transport.fetch_to_staging(requests, ws.staging, ["name"])
    outcomes, _ = materialize(fetched, f"{ws.work_root}/{tag or new_tag('retry')}/downloads")
    done = F.coalesce(F.col("ok") & F.col("written"), F.lit(False))
    status = F.when(done, F.lit(STAGED)).otherwise(F.lit(ERROR)).alias("status")
    decided = outcomes.select("name", F.struct(status, F.lit(None).cast("string").alias("object_key")).alias("_new"))
    staged = outcomes.where(done).select("name", staging_path("name", ws.staging.root).alias("_path"))
    updated = apply_name_updates(ledger, decided).join(staged, "name", "left")
    after = updated.withColumn("staging_path", F.coalesce("_path", "staging_path"))
    return LedgerStore(ws.ledger_root).write(after.select(*LEDGER_COLUMNS))[1]


def rebuild_ledger(
    links: DataFrame, staged: DataFrame, objects: DataFrame, ws: Workspace, bucket: str, key_prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Write a new ledger of every linked file that the lake or the staging area
    still holds, so that the next run fetches only what is really gone.

    ``links`` are valid links, ``staged`` lists ``staging_path, modified_at`` and
    ``objects`` lists ``bucket, object_key, last_modified``.  Returns the ledger
    and the held names left out: those that no link carries or that are too long
    for the ledger.  A file's registration time is when it was last written."""
    root, prefix = ws.staging.root.rstrip("/") + "/", key_prefix + "/"
    in_lake = objects.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix)).select(
        F.substring("object_key", len(prefix) + 1, 1 << 30).alias("name"), "object_key", F.col("last_modified").alias("written")
    )
    in_staging = staged.where(F.col("staging_path").startswith(root)).select(
        F.substring("staging_path", len(root) + 1, 1 << 30).alias("name"),
        F.lit(None).cast("string").alias("object_key"),
        F.col("modified_at").alias("written"),
    )
    held = in_lake.unionByName(in_staging).groupBy("name").agg(
        F.max("object_key").alias("object_key"), F.max("written").cast("timestamp_ntz").alias("download_date")
    )
    run_dir = f"{ws.work_root}/{new_tag('rebuild')}"
    found, _ = materialize(held.join(first_per_name(links), "name", "left"), f"{run_dir}/held")
    linked = F.col("page_id").isNotNull()
    usable = linked & (F.char_length("name") <= NAME_MAX_CHARS)
    reason = F.when(~linked, F.lit("no link")).otherwise(F.lit("name too long"))
    rejects, _ = materialize(found.where(~usable).select("name", reason.alias("reason")), f"{run_dir}/rejects")
    rows = found.where(usable).select(
        "page_id", "id", "name", "url", "download_date", "object_key",
        F.when(F.col("object_key").isNull(), F.lit(STAGED)).otherwise(F.lit(UPLOADED)).alias("status"),
        staging_path("name", ws.staging.root).alias("staging_path"),
    )
    _, ledger = LedgerStore(ws.ledger_root).write(conform_ledger(assign_ids(rows, 0)))
    return ledger, rejects
