"""Positions and neighbours of rows within a key, without one task per key.

A window partitioned by a key puts all of that key's rows in one task, so one
key holding a large share of the rows makes one task hold that share.  These
operators split such keys:

* ``number_within`` range-partitions on (key, order).  Range partitioning
  splits a large key over several partitions.  Rows are numbered inside each
  partition, and each partition adds how many rows of the same key came in
  earlier partitions: at most one small row per partition per key.  The
  partitioned rows are stored once, so both steps see the same boundaries.
* ``with_next`` joins rows to the row at position + 1 of the same key.
  (key, position) pairs are unique, so the join is not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.sources.stored import store


def number_within(
    df: DataFrame, key: list[str], order: list[str], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in
    ``order`` (which must be unique within the key)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(df.repartitionByRange(n, *key, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *key).orderBy(*order)))
    counts = ranged.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", *key, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_start"))
    joined = local.join(starts, ["_part", *key])
    return joined.select(*df.columns, (F.col("_start") + F.col("_local")).alias(name))


def with_next(df: DataFrame, key: list[str], seq: str, cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column ``c``: its value on the row one position
    later within the key (NULL on the last).  ``seq`` holds consecutive
    positions within the key."""
    following = df.select(*key, (F.col(seq) - 1).alias(seq), *[F.col(c).alias(f"next_{c}") for c in cols])
    return df.join(following, [*key, seq], "left")
