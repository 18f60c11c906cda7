"""Command line: ``python -m lakeferry ...``, or ``spark-submit
lakeferry/__main__.py ...`` with the package installed on the executors.

    lakeferry ingest   --pages P --ledger L --staging S --lake K --work W [run settings]
    lakeferry backfill --pages P --ledger L --staging S --lake K --work W [run settings]
    lakeferry report NAME --tables T --out O

``ingest`` runs one ingestion over the captured pages in ``P`` (Parquet with
page_id, url, html), fetching files live; ``backfill`` plans one run per
capture day.  The ledger lives as snapshots under ``L``; ``S`` is the staging
area and ``K`` the lake root.  ``report`` runs a table-level job over a
folder of input tables and writes its result to ``O`` as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from lakeferry.plans import archive_jobs, ingest, ledger_jobs, listing_jobs
from lakeferry.settings import RunSettings, Workspace
from lakeferry.sources.ledger_store import current_version
from lakeferry.sources.storage import Area
from lakeferry.sources.transport import HttpTransport

REPORT_MODULES = (listing_jobs, ledger_jobs, archive_jobs)


def report_jobs() -> dict:
    """Table-level jobs by name: public functions of ``(spark, root)``."""
    jobs = {}
    for module in REPORT_MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                code = getattr(value, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    jobs[name] = value
    return jobs


def _run_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--pages", required=True, help="Parquet folder of captured pages")
    p.add_argument("--ledger", required=True, help="ledger snapshot folder")
    p.add_argument("--staging", required=True, help="staging area (URI)")
    p.add_argument("--lake", required=True, help="lake root (URI); buckets are folders in it")
    p.add_argument("--work", required=True, help="folder for per-run stage tables")
    p.add_argument("--start-id", type=int, default=1)
    p.add_argument("--end-id", type=int, default=1000)
    p.add_argument("--prefix", default="")
    p.add_argument("--key-prefix", default="raw")
    p.add_argument("--bucket", default="lake")
    p.add_argument("--run-ts", default=None, help="registration time, ISO format; default: now")
    p.add_argument("--tag", default=None, help="run tag; rerunning a tag resumes it")
    p.add_argument("--timeout", type=float, default=30.0, help="seconds per request")
    p.add_argument("--fetch-partitions", type=int, default=None, help="requests in flight at most")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="lakeferry", description=__doc__.split("\n\n")[0])
    sub = top.add_subparsers(dest="command", required=True)
    _run_args(sub.add_parser("ingest", help="one ingestion run"))
    _run_args(sub.add_parser("backfill", help="one run per capture day, planned as one job"))
    rep = sub.add_parser("report", help="run a table-level job")
    rep.add_argument("name", help="job name, e.g. ledger_status_summary")
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    rep.add_argument("--out", required=True, help="output Parquet folder (replaced)")
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"lakeferry-{args.command}").getOrCreate()
    if args.command == "report":
        jobs = report_jobs()
        if args.name not in jobs:
            raise SystemExit(f"unknown report {args.name!r}; known: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    settings = RunSettings(
        start_id=args.start_id,
        end_id=args.end_id,
        prefix=args.prefix,
        key_prefix=args.key_prefix,
        bucket=args.bucket,
        run_ts=_dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None,
    )
    ws = Workspace(ledger_root=args.ledger, staging=Area(args.staging), lake_root=args.lake, work_root=args.work)
    pages = spark.read.parquet(args.pages)
    ledger = current_version(spark, args.ledger)
    transport = HttpTransport(timeout=args.timeout, partitions=args.fetch_partitions)
    if args.command == "ingest":
        result = ingest.ingest_run(pages, ledger, settings, ws, transport, tag=args.tag)
    else:
        result = ingest.backfill_daily(pages, ledger, settings, ws, transport, tag=args.tag)
    c = result.counts
    print(f"links={c.links} downloaded={c.downloaded} uploaded={c.uploaded} tag={result.tag}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
