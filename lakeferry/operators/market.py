"""The import market: what importers declare, by month, country and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKET_REPORT_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, n_name AS country, c_mktsegment AS segment,
       count(*) AS declarations, sum(o_totalprice) AS value
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY ALL
"""

MARKET = ["month", "country", "segment"]


def by_importer(declarations: DataFrame, *more: str) -> DataFrame:
    """Declarations and value per month and importer (and the columns ``more``).  An importer with
    very many declarations is reduced to one row a month before any join."""
    return declarations.groupBy(*more, F.trunc("o_orderdate", "month").alias("month"), "o_custkey").agg(
        F.count(F.lit(1)).alias("declarations"), F.sum("o_totalprice").alias("value")
    )


def by_market(totals: DataFrame, importers: DataFrame, nations: DataFrame, *more: str) -> DataFrame:
    """Totals of :func:`by_importer` per month, country and segment.  Unknown importers
    and nations count under NULL."""
    country = nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("country"))
    known = importers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey", F.col("c_mktsegment").alias("segment"))
    placed = totals.join(known, "o_custkey", "left").join(country, "c_nationkey", "left")
    return sum_markets(placed, *more)


def sum_markets(parts: DataFrame, *more: str) -> DataFrame:
    return parts.groupBy(*more, *MARKET).agg(F.sum("declarations").alias("declarations"), F.sum("value").alias("value"))


def market_report(declarations: DataFrame, importers: DataFrame, nations: DataFrame) -> DataFrame:
    """Number and value of declarations per month, importer's country and market segment."""
    return by_market(by_importer(declarations), importers, nations)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows whose number of declarations differs, with both figures; a row that one
    report lacks has none there."""
    old, new = before.alias("old"), after.alias("new")
    same = F.lit(True)
    for c in MARKET:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    both = new.join(old, same, "full").select(
        *[F.when(F.col("new.declarations").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in MARKET],
        F.coalesce("old.declarations", F.lit(0)).alias("declarations_before"), F.coalesce("new.declarations", F.lit(0)).alias("declarations"),
        F.col("old.value").alias("value_before"), F.col("new.value").alias("value"),
    )
    return both.where("declarations <> declarations_before")
