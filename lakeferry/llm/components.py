"""Connected components of a large graph by alternating star operations.

Each round points every node's neighbours at the smallest node known nearby,
first the larger neighbours, then the smaller ones, until every component is a
star around its smallest node.  Rounds grow with the logarithm of the longest
chain.  Every round is written out, so joins read stored tables: a node with a
large share of all edges can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.tables import store


def _centres(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("a").agg(F.min("b").alias("m")), "star-centres")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = _centres(both)
    return both.where("b > a").join(centres, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from larger to smaller nodes."""
    centres = _centres(edges)
    moved = edges.join(centres, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centres.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of ``edges`` (columns ``a`` and ``b`` of one ordered type).  Loops are
    ignored; no edges give no rows."""
    edges = store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        stars = store(_large_star(edges).distinct(), "large-stars")
        edges = store(_small_star(stars).distinct(), "small-stars")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
