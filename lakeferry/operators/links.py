"""From listing pages to link records.

    pages -> anchors (numbered) -> names and URLs -> valid links
          -> id range -> first link per name

Everything after the anchor scan is built-in Column work; the only shuffle is
the per-name choice, which keeps one row per name on each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import clean_text
from lakeferry.functions.urls import normalize_href, page_origin
from lakeferry.sources.html_anchors import extract_anchors

# Inclusive range of link ids a run takes when none is configured.
DEFAULT_START_ID = 1
DEFAULT_END_ID = 1000


def anchors(pages: DataFrame, keep: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """Numbered anchors of every page with html: ``page_id, id, text, href`` plus
    the page's ``url`` and any ``keep`` columns."""
    cols = ["page_id", "url"] + [c for c in (keep or []) if c not in ("page_id", "url")]
    return extract_anchors(pages.select(*cols, "html"), keep_empty=keep_empty)


def named_anchors(pages: DataFrame, keep: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """Anchors with their cleaned ``name`` and normalised ``link_url`` (NULL when
    the anchor has no href)."""
    a = anchors(pages, keep, keep_empty)
    return a.withColumn("name", clean_text("text")).withColumn(
        "link_url",
        F.when(F.col("href").isNotNull(), normalize_href(F.col("href"), page_origin(F.col("url")))),
    )


def is_valid_link(href: Column | str = "href", name: Column | str = "name") -> Column:
    """An anchor is a link when it has an href (possibly '') and a non-empty name."""
    h = F.col(href) if isinstance(href, str) else href
    n = F.col(name) if isinstance(name, str) else name
    return h.isNotNull() & (n != "")


def valid_links(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Link records ``page_id, id, name, url`` of all pages; dropped anchors keep
    their ids, so ids have gaps.  ``keep`` adds page columns (e.g. fetched_at)."""
    extra = [c for c in (keep or []) if c not in ("page_id", "url")]
    listing_url = [F.col("url").alias("listing_url")] if "url" in (keep or []) else []
    return (
        named_anchors(pages, extra)
        .where(is_valid_link())
        .select("page_id", "id", "name", F.col("link_url").alias("url"), *listing_url, *extra)
    )


def select_id_range(links: DataFrame, start_id: int, end_id: int) -> DataFrame:
    """Links whose per-page id lies in ``[start_id, end_id]``; a reversed range
    selects nothing."""
    return links.where(F.col("id").between(int(start_id), int(end_id)))


def first_per_name(links: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The first link of each distinct name, by ``order`` (default page_id, id).

    ``row_number() == 1`` plans as a per-partition group limit before the
    shuffle, so a name repeated on every page moves one row per partition.
    """
    order = order or ["page_id", "id"]
    w = Window.partitionBy("name").orderBy(*order)
    return links.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def links_per_page(pages: DataFrame) -> DataFrame:
    """Per page with html: anchors, valid links, anchors without href and
    anchors with an href but a blank name.  Pages without anchors give zeros."""
    a = named_anchors(pages, keep_empty=True)
    anchor = F.col("id").isNotNull()
    return a.groupBy("page_id").agg(
        F.count("id").alias("anchors"),
        F.count_if(anchor & is_valid_link()).alias("links"),
        F.count_if(anchor & F.col("href").isNull()).alias("no_href"),
        F.count_if(anchor & F.col("href").isNotNull() & (F.col("name") == "")).alias("blank_name"),
    )
