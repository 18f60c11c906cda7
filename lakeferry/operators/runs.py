"""Applying the settings of many recorded runs to the same rows.

Run settings are configuration, a handful of rows, so each run becomes a
literal in one expression: a row is tagged with the array of runs it belongs
to and exploded.  That is one scan and no join, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.like import matches_prefix
from lakeferry.functions.paths import object_key
from lakeferry.settings import RunSettings


def _explode_runs(rows: DataFrame, tagged: list[Column]) -> DataFrame:
    runs = F.filter(F.array(*tagged), lambda r: r.isNotNull()) if tagged else F.array().cast("array<bigint>")
    return rows.select(F.explode(runs).alias("run_id"), *rows.columns)


def select_id_range_per_run(links: DataFrame, runs: list[RunSettings]) -> DataFrame:
    """``run_id`` plus each link whose id lies in that run's inclusive range."""
    ident = F.col("id")
    tagged = [F.when(ident.between(r.start_id, r.end_id), F.lit(r.run_id).cast("bigint")) for r in runs]
    return _explode_runs(links, tagged)


def filter_prefix_per_run(rows: DataFrame, runs: list[RunSettings]) -> DataFrame:
    """``run_id`` plus each row whose name matches that run's publish prefix."""
    name = F.col("name")
    tagged = [F.when(matches_prefix(name, r.prefix), F.lit(r.run_id).cast("bigint")) for r in runs]
    return _explode_runs(rows, tagged)


def object_key_per_run(rows: DataFrame, runs: list[RunSettings]) -> DataFrame:
    """``run_id`` and ``object_key`` of every row under every run's key prefix."""
    pairs = F.array(
        *[F.struct(F.lit(r.run_id).cast("bigint").alias("run_id"), F.lit(r.key_prefix).alias("key_prefix")) for r in runs]
    )
    exploded = rows.select(F.explode(pairs).alias("_run"), *rows.columns)
    return exploded.select(
        F.col("_run.run_id").alias("run_id"),
        *rows.columns,
        object_key(F.col("name"), F.col("_run.key_prefix")).alias("object_key"),
    )


def publish_candidates_per_run(ledger: DataFrame, runs: list[RunSettings]) -> DataFrame:
    """For each run, the staged rows matching its prefix, with the run's key."""
    staged = ledger.where(F.col("status") == "staged")
    tagged = filter_prefix_per_run(staged, runs)
    keys = F.create_map(*[x for r in runs for x in (F.lit(r.run_id).cast("bigint"), F.lit(r.key_prefix))])
    return tagged.withColumn("object_key", object_key(F.col("name"), keys[F.col("run_id")]))
