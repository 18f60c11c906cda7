"""Distributed positions and neighbours within a key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeferry.operators.ledger import running_offsets
from lakeferry.operators.sequences import number_within, with_next


def test_hot_key_is_numbered_across_partitions(spark):
    rows = [("hot", t, t * 10) for t in range(500)] + [(f"k{i}", t, t) for i in range(20) for t in range(3)]
    df = spark.createDataFrame(rows, "key string, t long, v long").repartition(6)
    numbered = number_within(df, ["key"], ["t"], "seq", partitions=9)
    got = {(r.key, r.t): r.seq for r in numbered.collect()}
    assert [got[("hot", t)] for t in range(500)] == list(range(1, 501))
    assert all(got[(f"k{i}", t)] == t + 1 for i in range(20) for t in range(3))


def test_next_within_key(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", 3, 30), ("b", 1, 5)], "key string, seq long, v long")
    got = {(r.key, r.seq): r.next_v for r in with_next(df, ["key"], "seq", ["v"]).collect()}
    assert got == {("a", 1): 20, ("a", 2): 30, ("a", 3): None, ("b", 1): None}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_large_tables_are_numbered_without_loss(spark, reuse):
    """Enough rows that range boundaries come from samples, with columns beside
    the key and the order."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(300_000).select(
            (F.xxhash64("id") % 40).alias("key"), F.xxhash64("id", F.lit(1)).alias("t"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy("t")).cast("long"))
        got = number_within(df, ["key"], ["t"], "seq").select(*expected.columns)
        assert got.count() == 300_000 and got.exceptAll(expected).isEmpty()
        counts = df.select("t", F.lit(2).alias("n"), "v")
        offsets = running_offsets(counts, ["t"], "n").agg(F.countDistinct("_offset"), F.max("_offset")).first()
        assert tuple(offsets) == (300_000, 599_998)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
