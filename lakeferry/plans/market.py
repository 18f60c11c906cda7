"""From collected archives to the import market report.

Archives are opened once and their records kept in a lake table.  A reissued
archive replaces its earlier records; an unchanged one is not opened again.  The
report is kept as one part per archive, so bringing it up to date reads only the
records of new and reissued archives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeferry.operators.market import by_importer, by_market, sum_markets
from lakeferry.plans.ingest import materialize, new_tag
from lakeferry.sources.archives import open_archives, split_damaged, survey_archives
from lakeferry.sources.change_store import ChangeStore

# Columns of an import declaration, as its archive holds them.
DECLARATION = (
    T.StructType().add("o_orderkey", "long").add("o_custkey", "long").add("o_orderstatus", "string")
    .add("o_totalprice", "double").add("o_orderdate", "timestamp_ntz").add("o_orderpriority", "string")
)

REPORT_PART = (
    T.StructType().add("archive", "string").add("month", "date").add("country", "string").add("segment", "string")
    .add("declarations", "long").add("value", "double")
)


@dataclass(frozen=True)
class Load:
    """The table after a load, the archives it loaded (``archive, content``), and those that could not be read."""

    records: DataFrame
    loaded: DataFrame
    quarantine: DataFrame


def record_store(root: str, schema: T.StructType = DECLARATION) -> ChangeStore:
    """The lake table of records under ``root``, replaced by archive."""
    archive = T.StructField("archive", T.StringType())
    return ChangeStore(f"{root}/records", T.StructType([archive, *schema.fields]), ["archive"], [T.StructField("content", T.StringType())])


def load_archives(archives: DataFrame, root: str, schema: T.StructType = DECLARATION) -> Load:
    """Load all new and reissued archives (``archive, path``) into the table under
    ``root``.  Unreadable ones go to a quarantine table with the reason, and keep the
    records of their last good issue."""
    spark, store = archives.sparkSession, record_store(root, schema)
    work = f"{root}/loads/{new_tag('load')}"
    surveyed, _ = materialize(survey_archives(archives), f"{work}/surveyed")
    new = surveyed.where("error is null").join(store.keys(spark), ["archive", "content"], "left_anti")
    opened, _ = materialize(open_archives(new, schema), f"{work}/opened")
    records, damaged = split_damaged(opened)
    unreadable = surveyed.where("error is not null").select("archive", "error").unionByName(damaged)
    quarantine, _ = materialize(unreadable, f"{work}/quarantine")
    loaded, _ = materialize(new.select("archive", "content").join(damaged, "archive", "left_anti"), f"{work}/loaded")
    if not loaded.isEmpty():
        store.write_changes(records, loaded)
    return Load(store.read(spark), loaded, quarantine)


def refresh_report(load: Load, importers: DataFrame, nations: DataFrame, root: str) -> DataFrame:
    """Bring the report under ``root`` up to date after ``load``, and return it."""
    parts = ChangeStore(f"{root}/report", REPORT_PART, ["archive"])
    if not load.loaded.isEmpty():
        new = load.records.join(load.loaded.select("archive"), "archive", "left_semi")
        parts.write_changes(by_market(by_importer(new, "archive"), importers, nations, "archive"), load.loaded.select("archive"))
    return sum_markets(parts.read(load.records.sparkSession))
