"""Run settings and the storage a run works in."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.links import DEFAULT_END_ID, DEFAULT_START_ID
from lakeferry.sources.storage import Area


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one ingestion run.

    ``prefix`` is a LIKE prefix limiting which staged files are published
    (empty or None publishes all); ``run_ts`` is the registration time stamped
    on every row the run adds (the local clock at run start when None).
    """

    start_id: int = DEFAULT_START_ID
    end_id: int = DEFAULT_END_ID
    prefix: str | None = None
    key_prefix: str = "raw"
    bucket: str = "lake"
    run_ts: _dt.datetime | None = None
    run_id: int | None = None

    def with_run_ts(self, run_ts: _dt.datetime | None) -> "RunSettings":
        return replace(self, run_ts=run_ts)


def runs_from_table(runs: DataFrame) -> list[RunSettings]:
    """Settings of every recorded run, in run order.  The runs table is
    configuration (one row per scheduled run), so it is read on the driver."""
    out = []
    for r in runs.orderBy("run_id").collect():
        out.append(
            RunSettings(
                start_id=int(r["start_id"]),
                end_id=int(r["end_id"]),
                prefix=r["prefix"],
                key_prefix=r["key_prefix"],
                bucket=r["bucket"],
                run_ts=r["run_ts"],
                run_id=int(r["run_id"]),
            )
        )
    return out


@dataclass(frozen=True)
class Workspace:
    """Where a job keeps its state: ledger snapshots, the staging area, the
    lake, and per-run outcome tables.  All must be shared storage on a
    cluster."""

    ledger_root: str
    staging: Area
    lake_root: str
    work_root: str

    @classmethod
    def under(cls, root: str, staging_root: str) -> "Workspace":
        """A workspace in one folder; the logical ``staging_root`` recorded in
        the ledger is mounted at ``root/staging``."""
        root = root.rstrip("/")
        return cls(
            ledger_root=f"{root}/ledger",
            staging=Area(staging_root, f"{root}/staging"),
            lake_root=f"{root}/lake",
            work_root=f"{root}/runs",
        )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (one machine, as in tests) gets a fresh scratch folder, which is then set
    as the session's checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs with state need a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, staging_root: str, name: str = "lakeferry") -> Workspace:
    """A fresh workspace under the shared checkpoint folder."""
    return Workspace.under(f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}", staging_root)


# Logical staging root of the recorded ledger: its staging paths read
# '<root>/<name>'.  Only the string is used; files live in a Workspace.
RECORDED_STAGING_ROOT = "/tmp/aduana_staging"

# Lake bucket that the recorded runs publish to by default.
RECORDED_BUCKET = "aduana-lake"


def recorded_run(runs: DataFrame, run_id: int) -> RunSettings:
    """Settings of one recorded run."""
    for r in runs_from_table(runs):
        if r.run_id == run_id:
            return r
    raise KeyError(f"no recorded run {run_id}")
