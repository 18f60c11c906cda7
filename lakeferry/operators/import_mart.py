"""One table of imported goods, and the market figures read from it.

The mart holds one row per declared line, with its importer, product and country
of origin.  Reports first add up its rows, so that a product or importer with very
many lines never sits in one task, and compare years on the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.sources.stored import store

BUILD_IMPORT_MART_SQL = """
SELECT l_orderkey AS declaration, CAST(o_orderdate AS DATE) AS declared_on, o_custkey AS importer,
       c_mktsegment AS segment, home.n_name AS country, l_partkey AS product, p_type AS product_type,
       abroad.n_name AS origin, l_quantity AS quantity, l_extendedprice AS value
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation home ON home.n_nationkey = c_nationkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation abroad ON abroad.n_nationkey = s_nationkey
"""

ORIGIN_MARKET_SHARES_SQL = f"""
WITH mart AS ({BUILD_IMPORT_MART_SQL}),
sums AS (
  SELECT product_type, CAST(year(declared_on) AS INT) AS year, origin, sum(coalesce(value, 0)) AS value
  FROM mart GROUP BY ALL
),
shares AS (
  SELECT *, value / nullif(sum(value) OVER (PARTITION BY product_type, year), 0) AS share FROM sums
)
SELECT s.*, CASE WHEN b.year IS NOT NULL THEN b.share
                 WHEN EXISTS (FROM sums t WHERE t.year = s.year - 1 AND t.product_type IS NOT DISTINCT FROM s.product_type)
                 THEN 0 END AS share_before
FROM shares s
LEFT JOIN shares b ON b.year = s.year - 1 AND b.product_type IS NOT DISTINCT FROM s.product_type
                  AND b.origin IS NOT DISTINCT FROM s.origin
"""

IMPORT_PRICE_INDEX_SQL = f"""
WITH mart AS ({BUILD_IMPORT_MART_SQL}),
sums AS (
  SELECT product_type, product, CAST(year(declared_on) AS INT) AS year, sum(quantity) AS q, sum(value) AS v
  FROM mart WHERE product IS NOT NULL AND declared_on IS NOT NULL AND quantity > 0 AND value > 0 GROUP BY ALL
),
costs AS (
  SELECT n.product_type, n.year, count(*) AS products, sum(n.v) AS now, sum(b.v) AS before,
         sum(b.q * n.v / n.q) AS old_goods_now, sum(n.q * b.v / b.q) AS new_goods_before
  FROM sums n JOIN sums b ON b.product = n.product AND b.year = n.year - 1 GROUP BY ALL
)
SELECT product_type, year, products, sqrt(old_goods_now / before * now / new_goods_before) AS price_change,
       now / before / sqrt(old_goods_now / before * now / new_goods_before) AS quantity_change
FROM costs
"""


def import_lines(
    orders: DataFrame, lines: DataFrame, importers: DataFrame, sellers: DataFrame, products: DataFrame, nations: DataFrame
) -> DataFrame:
    """One row per line of a known declaration.  What is unknown about it is NULL."""
    homes = nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("country"))
    origins = nations.select(F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("origin"))
    buyers = importers.join(homes, "c_nationkey", "left").select(
        F.col("c_custkey").alias("importer"), F.col("c_mktsegment").alias("segment"), "country")
    declared = orders.select(
        F.col("o_orderkey").alias("declaration"), F.col("o_orderdate").cast("date").alias("declared_on"),
        F.col("o_custkey").alias("importer"),
    ).join(buyers, "importer", "left")
    sources = sellers.join(origins, "s_nationkey", "left").select(F.col("s_suppkey").alias("seller"), "origin")
    types = products.select(F.col("p_partkey").alias("product"), F.col("p_type").alias("product_type"))
    goods = lines.select(
        F.col("l_orderkey").alias("declaration"), F.col("l_partkey").alias("product"), F.col("l_suppkey").alias("seller"),
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("value"))
    whole = goods.join(declared, "declaration").join(types, "product", "left").join(sources, "seller", "left")
    return whole.select(
        "declaration", "declared_on", "importer", "segment", "country", "product", "product_type", "origin", "quantity", "value")


def undeclared_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose declaration is missing, as they are."""
    return lines.join(orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_anti").select(lines.columns)


def origin_market_shares(mart: DataFrame) -> DataFrame:
    """Each origin's share of a product type's import value per year, and the year before."""
    sums = store(mart.groupBy("product_type", F.year("declared_on").alias("year"), "origin").agg(
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value")), "origin-sums")
    total = F.sum("value").over(Window.partitionBy("product_type", "year"))
    shares = sums.withColumn("total", total).select(*sums.columns, F.when(F.col("total") != 0, F.col("value") / F.col("total")).alias("share"))
    # The same figures, dated one year later.
    before = shares.select(
        F.col("product_type").alias("type_before"), (F.col("year") + 1).alias("next_year"), F.col("origin").alias("origin_before"),
        F.struct("share").alias("before"))
    traded = sums.select(F.col("product_type").alias("traded_type"), (F.col("year") + 1).alias("traded_year")).distinct()
    joined = shares.join(
        before,
        (F.col("year") == F.col("next_year")) & F.col("product_type").eqNullSafe(F.col("type_before"))
        & F.col("origin").eqNullSafe(F.col("origin_before")), "left",
    ).join(traded, (F.col("year") == F.col("traded_year")) & F.col("product_type").eqNullSafe(F.col("traded_type")), "left")
    share_before = F.when(F.col("before").isNotNull(), F.col("before.share")).when(F.col("traded_year").isNotNull(), F.lit(0.0))
    return joined.select("product_type", "year", "origin", "value", "share", share_before.alias("share_before"))


def import_price_index(mart: DataFrame) -> DataFrame:
    """The yearly change in price (Fisher's index) and in quantity per product type,
    over the products imported in both years."""
    counted = mart.where("product is not null and declared_on is not null and quantity > 0 and value > 0")
    sums = counted.groupBy("product", F.year("declared_on").alias("year"), "product_type").agg(
        F.sum("quantity").alias("q1"), F.sum("value").alias("v1"))
    before = sums.select("product", (F.col("year") + 1).alias("year"), F.col("q1").alias("q0"), F.col("v1").alias("v0"))
    costs = sums.join(before, ["product", "year"]).groupBy("product_type", "year").agg(
        F.count(F.lit(1)).alias("products"), F.sum("v1").alias("now"), F.sum("v0").alias("before"),
        F.sum(F.col("q0") * F.col("v1") / F.col("q1")).alias("old_goods_now"),
        F.sum(F.col("q1") * F.col("v0") / F.col("q0")).alias("new_goods_before"))
    price = F.sqrt(F.col("old_goods_now") / F.col("before") * F.col("now") / F.col("new_goods_before"))
    return costs.withColumn("price_change", price).select(
        "product_type", "year", "products", "price_change",
        (F.col("now") / F.col("before") / F.col("price_change")).alias("quantity_change"))
