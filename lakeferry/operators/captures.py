"""Reports over listing page captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.urls import url_host
from lakeferry.operators.links import valid_links
from lakeferry.operators.sequences import number_within


def good_captures(pages: DataFrame) -> DataFrame:
    """Captures with a 2xx status and html."""
    return pages.where(F.col("http_status").between(200, 299) & F.col("html").isNotNull())


LATEST_LISTING_SNAPSHOT_SQL = """
SELECT url, page_id, fetched_at
FROM (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM listing_pages
  WHERE http_status BETWEEN 200 AND 299 AND html IS NOT NULL
) WHERE rn = 1
"""


def latest_listing_snapshot(pages: DataFrame) -> DataFrame:
    """The current good capture of each listing URL: greatest fetched_at, ties
    by greatest page_id, whatever order captures arrived in."""
    return (
        good_captures(pages)
        .groupBy("url")
        .agg(F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_c"))
        .select("url", F.col("_c.page_id").alias("page_id"), F.col("_c.fetched_at").alias("fetched_at"))
    )


REPEATED_CAPTURES_SQL = """
SELECT min(page_id) AS kept_page_id, url, fetched_at, count(*) AS copies
FROM listing_pages
GROUP BY url, fetched_at, http_status, html
HAVING count(*) >= 2
"""


def repeated_captures(pages: DataFrame) -> DataFrame:
    """Captures stored more than once (equal url, fetched_at, status and html,
    NULL html equal to NULL html), with the smallest page_id kept.  Pages are
    grouped by a SHA-256 of the html so the markup itself is never shuffled."""
    digest = F.when(F.col("html").isNotNull(), F.sha2(F.col("html"), 256))
    return (
        pages.select("page_id", "url", "fetched_at", "http_status", digest.alias("_html"))
        .groupBy("url", "fetched_at", "http_status", "_html")
        .agg(F.min("page_id").alias("kept_page_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("kept_page_id", "url", "fetched_at", "copies")
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Between consecutive good captures of a URL (by fetched_at, then page_id),
    how many distinct names appear and disappear.

    Captures of a URL are numbered 1, 2, ... in order, with a distributed
    numbering so that a listing holding most of the captures is not numbered
    in one task.  A name in capture ``k`` is added there unless (url, name,
    k - 1) exists, and removed at ``k + 1`` unless (url, name, k + 1) exists:
    anti-joins on (url, name, capture number), which are unique triples, so
    no name or listing skews them.  Pages are scanned once.
    """
    good = good_captures(pages)
    meta = number_within(good.select("page_id", "url", "fetched_at"), ["url"], ["fetched_at", "page_id"], "k")
    last = meta.groupBy("url").agg(F.max("k").alias("last_k"))
    seq = meta.join(last, "url")
    names = valid_links(good).select("page_id", "name").distinct()
    seen = names.join(seq.select("page_id", "url", "k", "last_k"), "page_id")
    triples = seen.select("url", "name", "k")
    added = (
        seen.where(F.col("k") > 1)
        .join(triples.withColumn("k", F.col("k") + 1), ["url", "name", "k"], "left_anti")
        .groupBy("url", "k")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    removed = (
        seen.where(F.col("k") < F.col("last_k"))
        .join(triples.withColumn("k", F.col("k") - 1), ["url", "name", "k"], "left_anti")
        .groupBy("url", (F.col("k") + 1).alias("k"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    return (
        seq.where(F.col("k") > 1)
        .join(added, ["url", "k"], "left")
        .join(removed, ["url", "k"], "left")
        .select(
            "page_id",
            "url",
            "fetched_at",
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        )
    )


def name_sightings(pages: DataFrame) -> DataFrame:
    """Per linked name: first and last capture time, distinct captures and
    distinct listing URLs that contain it."""
    links = valid_links(pages, keep=["url", "fetched_at"])
    return links.groupBy("name").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("page_id").alias("captures"),
        F.count_distinct("listing_url").alias("listings"),
    )


# Extension: 1 to 5 ASCII letters or digits after the last '.', which must not
# be the first character.
EXTENSION_PATTERN = r"(?s)^.+\.([A-Za-z0-9]{1,5})$"


def file_type_mix(pages: DataFrame) -> DataFrame:
    """Linked names counted by lower-cased file extension ('' for none)."""
    links = valid_links(pages)
    ext = F.lower(F.regexp_extract(F.col("name"), EXTENSION_PATTERN, 1))
    return links.groupBy(ext.alias("ext")).agg(
        F.count_distinct("name").alias("names"), F.count(F.lit(1)).alias("links")
    )


def link_host_mix(pages: DataFrame) -> DataFrame:
    """Links and distinct names per host of the normalised URL."""
    links = valid_links(pages)
    return links.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("name").alias("names")
    )


def approx_distinct_names_per_listing(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct linked names per listing URL (HyperLogLog++, relative
    standard deviation ``rsd``); URLs without links give no row."""
    links = valid_links(pages, keep=["url"])
    return links.groupBy(F.col("listing_url").alias("url")).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate")
    )
