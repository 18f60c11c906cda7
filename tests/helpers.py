"""Shared test helpers: reading small tables as Python rows and building a
staging area from the listing table."""

from __future__ import annotations

import datetime as _dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeferry.settings import RECORDED_STAGING_ROOT, Workspace
from lakeferry.sources.storage import write_payloads


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def naive(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def ledger_key(records) -> list[tuple]:
    cols = ["id", "name", "url", "download_date", "status", "staging_path", "object_key"]
    out = []
    for r in records:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(naive(d[c]) for c in cols))
    return sorted(out, key=lambda t: t[0])


def fill_staging_from_listing(spark, root: str, ws: Workspace) -> None:
    """Give every listed staging path a file of its listed length."""
    listing = spark.read.parquet(os.path.join(root, "staging_listing.parquet"))
    zeros = listing.select(
        "staging_path", F.unhex(F.repeat(F.lit("00"), F.col("length").cast("int"))).alias("body")
    )
    ws.staging.ensure()
    write_payloads(zeros, ws.staging, ["staging_path"]).collect()


def workspace(folder: str) -> Workspace:
    return Workspace.under(folder, RECORDED_STAGING_ROOT)
