"""One ingestion run as a Spark job, in three stages.

1. **Register.**  Parse the pages, keep the first link of each new name in the
   id range, stamp, check and number the rows, and append them to the ledger.
2. **Download.**  Fetch every added row with a safe name and write successful
   bodies to staging; each row becomes 'staged' or 'error'.
3. **Publish.**  Copy every ledger row that is 'staged' and matches the run's
   prefix to the lake; each name becomes 'uploaded', 'missing' or 'error'.

Each stage writes its outcome table, and later stages read those back: side
effects happen once, lineage is cut, and a rerun under the same tag starts from
the same ledger and reuses whatever a stopped attempt finished, so replays are
harmless.  The ledger itself changes once, when the run is complete, and stores
only the rows that the run added or changed.  The counts of a run are taken from
the outcome tables, so they are exact whatever Spark had to repeat.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from typing import Callable

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import object_key
from lakeferry.functions.time import registration_time
from lakeferry.operators.ledger import (
    REGISTRATION_ORDER,
    apply_name_updates,
    assign_ids,
    conform_ledger,
    constraint_violation,
    filter_prefix,
    max_ledger_id,
    rows_named,
    stamp_registration,
    staged_files,
)
from lakeferry.operators.links import first_per_name, select_id_range, valid_links
from lakeferry.settings import RunSettings, Workspace
from lakeferry.schemas import ERROR, LEDGER_COLUMNS, MISSING, RUN_COUNTS_SCHEMA, STAGED, UPLOADED
from lakeferry.sources.ledger_store import LedgerStore
from lakeferry.sources.storage import copy_to_lake, ensure_bucket, filesystem
from lakeferry.sources.stored import small_batches, small_table


@dataclass
class RunCounts:
    """Valid links found (before range and per-name choice), files downloaded
    and staged, publish candidate rows that became 'uploaded'."""

    links: int = 0
    downloaded: int = 0
    uploaded: int = 0

    def to_df(self, spark: SparkSession) -> DataFrame:
        return small_table(spark, [(self.links, self.downloaded, self.uploaded)], RUN_COUNTS_SCHEMA)


def record_counts(spark: SparkSession, counts: RunCounts, run_dir: str) -> None:
    """Store a run's counts as a one-row table ``run_dir/run_counts``."""
    counts.to_df(spark).write.mode("overwrite").parquet(f"{run_dir}/run_counts")


@dataclass
class RunResult:
    """``ledger`` is the ledger after the run; ``version``, its number in the
    workspace, can be given to the next run in its place."""

    ledger: DataFrame
    counts: RunCounts
    rejects: DataFrame | None = None
    added: DataFrame | None = None
    tag: str | None = None
    version: int | None = None


def _complete(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(f"{p}/_SUCCESS").type == pafs.FileType.File


def materialize(df: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Write ``df`` to ``path`` unless a complete copy is there; returns the
    table read back and whether it was written now.  Python stages of ``df`` get
    their rows in small batches."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if _complete(path):
        return reader.parquet(path), False
    with small_batches(spark):
        df.write.mode("overwrite").parquet(path)
    return reader.parquet(path), True


# ------------------------------------------------------------------ register


def register_stage(
    pages: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
    ws: Workspace,
    run_dir: str,
    order: list[str] | None = None,
    run_ts: Column | None = None,
    links: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Discover and register new names.  Returns ``(added, rejects, links)``:
    the added rows (ledger columns plus the ordering columns), the rows
    quarantined by column rules, and the number of valid links seen.
    ``links`` may carry the pages' valid links, extracted and stored."""
    order = order or REGISTRATION_ORDER
    extra = [c for c in order if c not in ("page_id", "id")]
    if links is None:
        keep = extra + (["run_ts"] if run_ts is not None and "run_ts" not in extra else [])
        links, _ = materialize(valid_links(pages, keep=keep), f"{run_dir}/links")
    when = run_ts if run_ts is not None else registration_time(settings.run_ts)
    in_range = select_id_range(links, settings.start_id, settings.end_id)
    named, _ = materialize(first_per_name(in_range, order), f"{run_dir}/named")
    found = named.join(rows_named(ledger, named).select("name"), "name", "left_anti").select(*named.columns)
    stamped = stamp_registration(found, when, ws.staging.root).withColumn("_reason", constraint_violation())
    candidates, _ = materialize(stamped, f"{run_dir}/candidates")
    rejects, _ = materialize(
        candidates.where(F.col("_reason").isNotNull()).select("name", "url", F.col("_reason").alias("reason")),
        f"{run_dir}/rejects",
    )
    accepted = candidates.where(F.col("_reason").isNull()).drop("_reason")
    added_path = f"{run_dir}/added"
    if _complete(added_path):
        added = pages.sparkSession.read.parquet(added_path)
    else:
        numbered = assign_ids(accepted, max_ledger_id(ledger), order)
        added, _ = materialize(numbered.select(*LEDGER_COLUMNS, *[c for c in extra]), added_path)
    return added, rejects, links.count()


# ------------------------------------------------------------------ download


def download_stage(added: DataFrame, ws: Workspace, transport, run_dir: str) -> tuple[DataFrame, int]:
    """Fetch added rows with a safe name and stage successful bodies.  Returns
    the added rows with their new status and the number downloaded."""
    to_fetch = added.where(F.col("status") == STAGED).select("id", "url", "staging_path")
    if not _complete(f"{run_dir}/downloads") and to_fetch.isEmpty():
        return conform_ledger(added), 0
    ws.staging.ensure()
    fetched = transport.fetch_to_staging(to_fetch, ws.staging, ["id"])
    done = F.coalesce(F.col("ok"), F.lit(False)) & F.coalesce(F.col("written"), F.lit(False))
    outcomes, _ = materialize(fetched.withColumn("done", done), f"{run_dir}/downloads")
    status = (
        F.when(F.col("_done").isNull(), F.col("status"))
        .when(F.col("_done"), F.lit(STAGED))
        .otherwise(F.lit(ERROR))
    )
    classified = added.join(outcomes.select("id", F.col("done").alias("_done")), "id", "left").withColumn(
        "status", status
    )
    return conform_ledger(classified), outcomes.where("done").count()


def classify_download(added: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``id, status`` of added rows after their download attempt: 'staged' on
    success; 'error' for an unsafe name, a missing or failed response, or a
    failed write."""
    written = F.col("written") if "written" in outcomes.columns else F.lit(True)
    done = F.coalesce(F.col("ok"), F.lit(False)) & F.coalesce(written, F.lit(True))
    j = added.select("id", "status").join(outcomes.withColumn("_done", done).select("id", "_done"), "id", "left")
    return j.select(
        "id",
        F.when((F.col("status") == STAGED) & F.coalesce(F.col("_done"), F.lit(False)), F.lit(STAGED))
        .otherwise(F.lit(ERROR))
        .alias("status"),
    )


# ------------------------------------------------------------------ publish


def publish_candidates(ledger: DataFrame, settings: RunSettings) -> DataFrame:
    """Staged rows whose name matches the run's prefix, with their lake key."""
    rows = filter_prefix(staged_files(ledger), settings.prefix)
    return rows.withColumn("object_key", object_key(F.col("name"), settings.key_prefix))


def publish_outcome() -> Column:
    """'error' without a staging path (``present`` is NULL) or after a failed
    copy, 'missing' when the staged file is absent, else 'uploaded'."""
    return (
        F.when(F.col("present").isNull(), F.lit(ERROR))
        .when(~F.col("present"), F.lit(MISSING))
        .when(F.col("copy_error").isNull(), F.lit(UPLOADED))
        .otherwise(F.lit(ERROR))
    )


PUBLISH_OUTCOME_SCHEMA = "name string, rows bigint, status string, object_key string, size bigint"


def publish_stage(
    before: DataFrame, added: DataFrame | None, settings: RunSettings, ws: Workspace, run_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Copy the run's candidates, from the ledger ``before`` the run and the rows it
    ``added``, to the lake, one copy per name.  Returns ``(outcomes, changed,
    uploaded_rows)``: outcomes are per name, ``name, rows, status, object_key,
    size``; changed are the ledger rows that the run adds or changes."""
    added = before.where(F.lit(False)) if added is None else added
    ledger = before.unionByName(added)
    candidates = publish_candidates(ledger, settings)
    per_name = candidates.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.struct("staging_path", "object_key"), F.col("id")).alias("_c"),
    )
    jobs = per_name.select(
        "name", "rows", "_c.staging_path", F.lit(settings.bucket).alias("bucket"), "_c.object_key"
    )
    ensure_bucket(ws.lake_root, settings.bucket)
    if not _complete(f"{run_dir}/publishes") and candidates.isEmpty():
        none = small_table(ledger.sparkSession, [], PUBLISH_OUTCOME_SCHEMA)
        return none, added, 0
    copied = copy_to_lake(jobs, ws.staging, ws.lake_root, ["name", "rows", "object_key"])
    status = publish_outcome()
    shaped = copied.select(
        "name",
        "rows",
        status.alias("status"),
        F.when(status == UPLOADED, F.col("object_key")).alias("object_key"),
        "size",
    )
    outcomes, _ = materialize(shaped, f"{run_dir}/publishes")
    uploaded = outcomes.where(F.col("status") == UPLOADED).agg(F.sum("rows")).first()[0] or 0
    decided = outcomes.select("name", F.struct("status", "object_key").alias("_new"))
    return outcomes, apply_name_updates(rows_named(before, outcomes).unionByName(added), decided), uploaded


def copy_objects(rows: DataFrame, settings: RunSettings, ws: Workspace, path: str) -> DataFrame:
    """Copy present staged files to the run's bucket, one copy per lake key
    (the row with the smallest id supplies the file), and report every row:
    ``id, object_key, size`` with the size read back from the lake, NULL when
    the copy failed.  ``rows`` carries ``id, staging_path, object_key``."""
    per_key = rows.groupBy("object_key").agg(F.min_by(F.col("staging_path"), F.col("id")).alias("staging_path"))
    jobs = per_key.select("object_key", "staging_path", F.lit(settings.bucket).alias("bucket"))
    ensure_bucket(ws.lake_root, settings.bucket)
    copied, _ = materialize(copy_to_lake(jobs, ws.staging, ws.lake_root, ["object_key"]), path)
    sizes = copied.select("object_key", F.when(F.col("copy_error").isNull(), F.col("size")).alias("size"))
    return rows.select("id", "object_key").join(sizes, "object_key", "left").select("id", "object_key", "size")


# ------------------------------------------------------------------ whole run


def new_tag(name: str) -> str:
    """A new tag: a run that is not given one never takes over another's work."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def run_tag(settings: RunSettings) -> str:
    return new_tag("run" if settings.run_id is None else f"run-{settings.run_id}")


def starting_ledger(spark: SparkSession, ledger: DataFrame | int, ws: Workspace, run_dir: str) -> tuple[DataFrame, int]:
    """The ledger that the run in ``run_dir`` began from, and its version in the
    workspace.  A restart goes on from that version, whatever the ledger holds by then.
    A version number is used as it is; a table is stored as a snapshot first."""
    store, path = LedgerStore(ws.ledger_root), f"{run_dir}/started_from"
    if not _complete(path):
        version = ledger if isinstance(ledger, int) else store.write(ledger)[0]
        small_table(spark, [(version,)], "version int").write.mode("overwrite").parquet(path)
    version = started_from(spark, run_dir)
    return store.read(spark, version), version


def started_from(spark: SparkSession, run_dir: str) -> int:
    """Version of the ledger that the run in ``run_dir`` began from."""
    return spark.read.parquet(f"{run_dir}/started_from").first()["version"]


def commit_changes(
    changed: DataFrame, began: int, ws: Workspace, version: int | None = None
) -> tuple[int, DataFrame]:
    """Write the rows that a run added or changed as the next ledger version; returns
    it with its number.  If the ledger moved on since the run began from version
    ``began``, the run's own state is stored whole."""
    store = LedgerStore(ws.ledger_root)
    if store.latest_version() == began or (version is not None and store.is_complete(version)):
        return store.write_changes(changed, version=version)
    before = store.read(changed.sparkSession, began)
    return store.write(before.join(changed.select("id"), "id", "left_anti").unionByName(changed), version)


def download_to_staging(
    pages: DataFrame,
    ledger: DataFrame | int,
    settings: RunSettings,
    ws: Workspace,
    transport,
    tag: str | None = None,
) -> RunResult:
    """The register and download stages on their own; publishes nothing."""
    run_dir = f"{ws.work_root}/{tag or run_tag(settings)}"
    base, began = starting_ledger(pages.sparkSession, ledger, ws, run_dir)
    added, rejects, links = register_stage(pages, base, settings, ws, run_dir)
    classified, downloaded = download_stage(added, ws, transport, run_dir)
    version, after = commit_changes(classified, began, ws)
    counts = RunCounts(links, downloaded, 0)
    record_counts(pages.sparkSession, counts, run_dir)
    return RunResult(after, counts, rejects, added, version=version)


def publish_staged(ledger: DataFrame | int, settings: RunSettings, ws: Workspace, tag: str | None = None) -> RunResult:
    """The publish stage on its own, over the given ledger and staging area."""
    run_dir = f"{ws.work_root}/{tag or run_tag(settings)}"
    spark = SparkSession.active() if isinstance(ledger, int) else ledger.sparkSession
    base, began = starting_ledger(spark, ledger, ws, run_dir)
    _, changed, uploaded = publish_stage(base, None, settings, ws, run_dir)
    version, after = commit_changes(changed, began, ws)
    counts = RunCounts(0, 0, uploaded)
    record_counts(spark, counts, run_dir)
    return RunResult(after, counts, version=version)


def ingest_run(
    pages: DataFrame,
    ledger: DataFrame | int,
    settings: RunSettings,
    ws: Workspace,
    transport,
    tag: str | None = None,
    order: list[str] | None = None,
    run_ts: Column | None = None,
    version: int | None = None,
    after_stage: Callable[[str], None] | None = None,
    links: DataFrame | None = None,
) -> RunResult:
    """One full run.  ``order`` and ``run_ts`` (a per-row column) let several
    scheduled runs over disjoint pages be planned as one job.
    ``after_stage(name)`` is called after 'register', 'download' and
    'publish', e.g. for progress reporting.

    ``ledger`` is a table or, without copying it, the number of a version in the
    workspace.  Only the finished run changes the ledger (as version ``version``, by
    default the next one), so no other run starts from a half-finished ledger.
    Calling again with the ``tag`` of a stopped run resumes it."""
    notify = after_stage or (lambda stage: None)
    tag = tag or run_tag(settings)
    run_dir = f"{ws.work_root}/{tag}"
    base, began = starting_ledger(pages.sparkSession, ledger, ws, run_dir)
    added, rejects, n_links = register_stage(pages, base, settings, ws, run_dir, order, run_ts, links)
    notify("register")
    classified, downloaded = download_stage(added, ws, transport, run_dir)
    registered, _ = materialize(classified, f"{run_dir}/registered")
    notify("download")
    _, changed, uploaded = publish_stage(base, registered, settings, ws, run_dir)
    version, final = commit_changes(changed, began, ws, version)
    counts = RunCounts(n_links, downloaded, uploaded)
    record_counts(pages.sparkSession, counts, run_dir)
    notify("publish")
    return RunResult(final, counts, rejects, added, tag, version)


def replay_results(
    pages: DataFrame, ledger: DataFrame, runs: list[RunSettings], ws: Workspace, transport
) -> list[RunResult]:
    """Apply the runs in order, each starting from the ledger and staging area
    its predecessor left.  The runs read the same pages, so their links are
    extracted once."""
    results, current = [], ledger
    links, _ = materialize(valid_links(pages), f"{ws.work_root}/replay-links")
    for i, settings in enumerate(runs):
        results.append(ingest_run(
            pages, current, settings, ws, transport, tag=f"replay-{i:05d}-{run_tag(settings)}", links=links
        ))
        current = results[-1].version
    return results


def replay_runs(
    pages: DataFrame, ledger: DataFrame, runs: list[RunSettings], ws: Workspace, transport
) -> tuple[DataFrame, list[RunCounts]]:
    """The last ledger and every run's counts of :func:`replay_results`."""
    results = replay_results(pages, ledger, runs, ws, transport)
    return results[-1].ledger if results else ledger, [r.counts for r in results]


def ledger_changes(spark: SparkSession, ws: Workspace, results: dict[int, RunResult]) -> DataFrame:
    """What each of these successive runs, by number, changed in the ledger: one row per
    ledger row it added or left different.  Stored by run, so that later jobs read only
    the runs they have not seen."""
    if not results:
        raise ValueError("no runs given")
    began = started_from(spark, f"{ws.work_root}/{next(iter(results.values())).tag}")
    runs = small_table(spark, [(r.version, run) for run, r in results.items()], "version long, run_id long")
    changes = LedgerStore(ws.ledger_root).history(spark, began).join(F.broadcast(runs), "version")
    path = f"{ws.work_root}/{new_tag('changes')}"
    columns = ["run_id", "change", *LEDGER_COLUMNS]
    changes.select(columns).write.partitionBy("run_id").parquet(path)
    return spark.read.schema(changes.select(columns).schema).parquet(path).select(columns)


def day_of(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def backfill_daily(
    pages: DataFrame,
    ledger: DataFrame | int,
    settings: RunSettings,
    ws: Workspace,
    transport,
    tag: str | None = None,
) -> RunResult:
    """Ingestion as a daily schedule would have run it: one run per UTC
    capture day, in day order, each stamped with the next day's midnight.

    Runs with fixed settings only interact through the ledger, and a row
    changes at most on the day it is registered (or, for rows already in the
    ledger, on the first day).  So the schedule is planned as one job that
    orders links by (day, page, link) and stamps each row with its own day.
    The state after every day is kept as a history partitioned by that day,
    which :func:`ledger_as_of` reads by the ``tag`` of the result.
    """
    tag = tag or new_tag("backfill")
    day = day_of(F.col("fetched_at"))
    dated = pages.withColumn("run_day", day).withColumn("run_ts", run_time(F.col("run_day")))
    result = ingest_run(
        dated,
        ledger,
        settings,
        ws,
        transport,
        tag=tag,
        order=["run_day", "page_id", "id"],
        run_ts=F.col("run_ts"),
    )
    first_day = F.lit(pages.agg(F.min(day).alias("d")).first()["d"]).cast("int")
    run_dir = f"{ws.work_root}/{tag}"
    before = LedgerStore(ws.ledger_root).read(pages.sparkSession, started_from(pages.sparkSession, run_dir))
    old = before.select("id", F.struct(*LEDGER_COLUMNS).alias("_before"))
    new = result.added.select("id", F.col("run_day").alias("_day"))
    kept = F.struct(*LEDGER_COLUMNS).eqNullSafe(F.col("_before"))
    history = result.ledger.join(old, "id", "left").join(new, "id", "left").select(
        *LEDGER_COLUMNS,
        F.when(~kept, run_time(F.coalesce("_day", first_day))).alias("changed_by"),
        F.date_from_unix_date(F.coalesce("_day", first_day)).alias("day"),
    )
    history.write.mode("overwrite").partitionBy("day").parquet(f"{run_dir}/daily_history")
    return result


def run_time(day: Column) -> Column:
    """When the daily run over the captures of ``day`` takes place: the next midnight."""
    return F.to_timestamp_ntz(F.date_from_unix_date(day + 1).cast("string"))


def ledger_as_of(spark: SparkSession, ws: Workspace, tag: str, when: dt.datetime) -> DataFrame:
    """The ledger as the last daily run of backfill ``tag`` at or before ``when``
    left it, with the time of the run that last changed each row (``changed_by``,
    NULL for rows still as they were before the first run).  Reads only the days
    up to then."""
    run_dir = f"{ws.work_root}/{tag}"
    history = spark.read.parquet(f"{run_dir}/daily_history")
    then = history.where(F.col("day") < F.lit(when.date())).drop("day")
    if not then.isEmpty():
        return then
    before = LedgerStore(ws.ledger_root).read(spark, started_from(spark, run_dir))
    return before.withColumn("changed_by", F.lit(None).cast("timestamp_ntz"))
