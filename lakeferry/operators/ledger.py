"""The file ledger as DataFrame operations.

The ledger holds one row per registered file: ``id, name, url, download_date,
status, staging_path, object_key``.  ``name`` is the logical key but is not
unique.  Every operator here is set-based: an insert is an anti-join plus a
union, an update is a join on name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.sources.stored import small_table, store
from lakeferry.functions.like import matches_prefix
from lakeferry.functions.paths import is_safe_name, staging_path
from lakeferry.functions.time import ntz_literal
from lakeferry.operators.links import DEFAULT_END_ID, DEFAULT_START_ID, first_per_name, select_id_range
from lakeferry.schemas import (
    ERROR,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    NAME_MAX_CHARS,
    STAGED,
    STATUS_MAX_CHARS,
)

# Order in which links are registered: run, then page, then link id.
REGISTRATION_ORDER = ["page_id", "id"]


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with no rows and the fixed schema."""
    return small_table(spark, [], LEDGER_SCHEMA)


def conform_ledger(df: DataFrame) -> DataFrame:
    """Project and cast to the ledger schema, in column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def ledger_names(ledger: DataFrame) -> DataFrame:
    """Non-NULL ledger names.  Repeats are left in: a semi or anti join does not
    need them removed, and without an aggregate below it Spark can split a name
    that very many links carry."""
    return ledger.select("name").where(F.col("name").isNotNull())


# Names up to which a lookup is a filter on the ledger's scan instead of a join.
FEW_NAMES = 1000


def rows_named(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Ledger rows that carry one of the stored ``names``.  The ledger stays where it
    is: a few names become a filter that its files are skipped by; more are joined
    from the ledger's side, so that Spark can broadcast them while they are small."""
    few = [r[0] for r in names.select("name").where("name is not null").limit(FEW_NAMES + 1).collect()]
    if len(few) <= FEW_NAMES:
        return ledger.where(F.col("name").isin(few)) if few else ledger.where(F.lit(False))
    return ledger.join(names.select("name"), "name", "left_semi").select(*ledger.columns)


def known_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Links whose name the ledger already holds, in any status; one row per link."""
    return links.join(ledger_names(ledger), "name", "left_semi").select(*links.columns)


def new_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Links whose name the ledger does not hold; only these may be downloaded."""
    return links.join(ledger_names(ledger), "name", "left_anti").select(*links.columns)


def discover_files(
    links: DataFrame,
    ledger: DataFrame,
    start_id: int = DEFAULT_START_ID,
    end_id: int = DEFAULT_END_ID,
    order: list[str] | None = None,
) -> DataFrame:
    """Names not yet registered, each with the link where it was first seen
    inside the id range.  The range applies before the per-name choice."""
    in_range = select_id_range(links, start_id, end_id)
    first = first_per_name(in_range, order or REGISTRATION_ORDER)
    return new_links(first, ledger)


def stamp_registration(
    new: DataFrame,
    run_ts: _dt.datetime | Column,
    staging_root: str,
) -> DataFrame:
    """Shape new links as ledger rows before ids are given.

    ``download_date`` is the run's one registration time (a literal, or a
    per-row column when several runs are planned together); unsafe names get
    a NULL staging path and status 'error' and are never fetched.
    """
    when = run_ts if isinstance(run_ts, Column) else ntz_literal(run_ts)
    path = staging_path(F.col("name"), staging_root)
    keep = [c for c in new.columns if c not in ("name", "url")]
    return new.select(
        "name",
        "url",
        when.cast("timestamp_ntz").alias("download_date"),
        F.when(is_safe_name(F.col("name")), F.lit(STAGED)).otherwise(F.lit(ERROR)).alias("status"),
        path.alias("staging_path"),
        F.lit(None).cast("string").alias("object_key"),
        *keep,
    )


def constraint_violation() -> Column:
    """The first ledger column rule a row breaks, or NULL when it breaks none.
    Lengths count characters, not bytes."""
    return (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("url").isNull(), F.lit("null_url"))
        .when(F.col("download_date").isNull(), F.lit("null_download_date"))
        .when(F.char_length("name") > NAME_MAX_CHARS, F.lit("name_too_long"))
        .when(F.char_length(F.coalesce(F.col("status"), F.lit(""))) > STATUS_MAX_CHARS, F.lit("status_too_long"))
    )


def check_constraints(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into ``(accepted, rejected)``.  Accepted rows pass
    unchanged; rejected rows are ``name, url, reason``."""
    flagged = rows.withColumn("_reason", constraint_violation())
    accepted = flagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = flagged.where(F.col("_reason").isNotNull()).select(
        "name", "url", F.col("_reason").alias("reason")
    )
    return accepted, rejected


def max_ledger_id(ledger: DataFrame) -> int:
    """Largest ledger id, 0 for an empty ledger.  One number reaches the driver."""
    value = ledger.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def running_offsets(counts: DataFrame, order: list[str], count_col: str, partitions: int | None = None) -> DataFrame:
    """Exclusive running sum of ``count_col`` in ``order``: for each row, the
    total of all rows before it.

    A distributed prefix sum: rows are range-partitioned on ``order``, each
    partition sums its own rows, and the totals of earlier partitions (one
    row per partition) are added.  No step sees all rows in one task.  The
    partitioned rows are stored once, so all steps see the same boundaries.
    """
    n = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(counts.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.withColumn("_within", F.sum(count_col).over(local) - F.col(count_col))
    totals = within.groupBy("_part").agg(F.sum(count_col).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return within.join(F.broadcast(starts), "_part").select(
        *[c for c in counts.columns], (F.col("_start") + F.col("_within")).alias("_offset")
    )


def assign_ids(accepted: DataFrame, base_id: int, order: list[str] | None = None) -> DataFrame:
    """Give rows ids ``base_id + 1, base_id + 2, ...`` in ``order``.

    The order's last column ranks links within a page and the others identify
    the page.  Ranks within a page come from a window partitioned by page;
    page offsets are a distributed running sum over per-page counts.  The
    partition totals broadcast to that sum have one row per shuffle
    partition, so their size is bounded by configuration, not by data.
    """
    order = order or REGISTRATION_ORDER
    page_key, link_key = order[:-1], order[-1]
    ranked = accepted.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*page_key).orderBy(link_key))
    )
    per_page = accepted.groupBy(*page_key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(per_page, page_key, "_n").drop("_n")
    return (
        ranked.join(offsets, page_key)
        .withColumn("id", F.lit(int(base_id)) + F.col("_offset") + F.col("_rank"))
        .drop("_rank", "_offset")
    )


def register_links(
    ledger: DataFrame,
    links: DataFrame,
    run_ts: _dt.datetime | Column,
    staging_root: str,
    start_id: int = DEFAULT_START_ID,
    end_id: int = DEFAULT_END_ID,
    order: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert-if-absent.  Returns ``(added, rejected, ledger_after)``: the new
    rows with ids, the rows that break column rules, and the ledger with the
    added rows appended.  Existing rows never change."""
    order = order or REGISTRATION_ORDER
    found = discover_files(links, ledger, start_id, end_id, order)
    stamped = stamp_registration(found, run_ts, staging_root)
    accepted, rejected = check_constraints(stamped)
    added = conform_ledger(assign_ids(accepted, max_ledger_id(ledger), order))
    return added, rejected, conform_ledger(ledger).unionByName(added)


def latest_event_per_name(updates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The deciding event of each name: the greatest by ``order`` (default
    updated_at, then update_id).  A partial aggregate, so a hot name is reduced
    before the shuffle."""
    order = order or ["updated_at", "update_id"]
    return updates.groupBy("name").agg(
        F.max_by(
            F.struct(F.col("status").alias("status"), F.col("object_key").alias("object_key")),
            F.struct(*[F.col(c) for c in order]),
        ).alias("_new")
    )


def apply_name_updates(ledger: DataFrame, decided: DataFrame) -> DataFrame:
    """Set status and object key on every ledger row whose name has a decision
    (``name, _new: struct<status, object_key>``).  A NULL key is written as
    NULL; rows without a decision keep their values; unknown names add nothing."""
    joined = ledger.join(decided.withColumn("_hit", F.lit(True)), "name", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col("_new.status")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(hit, F.col("_new.object_key")).otherwise(F.col("object_key")).alias("object_key")
            if c == "object_key"
            else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def update_status(ledger: DataFrame, updates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Apply status change events: per name the last event (by ``order``) sets
    status and object key on every row carrying that name."""
    return apply_name_updates(ledger, latest_event_per_name(updates, order))


def staged_files(ledger: DataFrame) -> DataFrame:
    """Rows still waiting to be published: status exactly 'staged'."""
    return ledger.where(F.col("status") == STAGED)


def filter_prefix(rows: DataFrame, prefix: str | None) -> DataFrame:
    """Rows whose name is LIKE ``prefix%``; an empty or NULL prefix keeps all."""
    return rows.where(matches_prefix(F.col("name"), prefix))


def name_exists(ledger: DataFrame, names: list[str]) -> DataFrame:
    """For each probe name, whether at least one ledger row has exactly that
    name.  The probe list is pushed into the ledger scan as an IN filter."""
    spark = ledger.sparkSession
    probes = spark.createDataFrame([(n,) for n in names], T.StructType([T.StructField("name", T.StringType())]))
    hits = ledger.where(F.col("name").isin(list(names))).select("name").distinct().withColumn("_hit", F.lit(True))
    return probes.join(hits, "name", "left").select("name", F.coalesce("_hit", F.lit(False)).alias("exists"))


def has_name(ledger: DataFrame, name: str) -> bool:
    """Whether one name is registered; stops at the first matching row."""
    return not ledger.where(F.col("name") == name).limit(1).isEmpty()
