"""Versions of published files, which their publishers overwrite in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.responses import ZIP_MAGIC, is_ok
from lakeferry.operators.sequences import number_within, with_next
from lakeferry.sources.storage import Area, write_payloads
from lakeferry.sources.stored import store

ARCHIVE_VERSIONS_SQL = """
WITH served AS (
  SELECT url, requested_at, response_id, body,
         lag(body) OVER w AS before
  FROM http_responses
  WHERE status_code BETWEEN 200 AND 299 AND error IS NULL AND hex(body) LIKE '504B0304%'
  WINDOW w AS (PARTITION BY url ORDER BY requested_at, response_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN before = body THEN 0 ELSE 1 END) OVER (PARTITION BY url ORDER BY requested_at, response_id) AS version
  FROM served
)
SELECT url, CAST(version AS BIGINT) AS version, sha256(any_value(body)) AS sha256, octet_length(any_value(body)) AS length,
       min(requested_at) AS valid_from, lead(min(requested_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
       count(*) AS responses
FROM numbered GROUP BY url, version
"""


def served_archives(responses: DataFrame) -> DataFrame:
    """Successful responses that carry an archive."""
    return responses.where(is_ok() & (F.substring("body", 1, 4) == F.lit(ZIP_MAGIC)))


def archive_versions(responses: DataFrame) -> DataFrame:
    """Each content that a URL served in turn, with the time it was served from and until.

    Bodies are reduced to their digests where they lie.  Only the first response of a
    version goes on, and positions tell how many followed it, so a URL with very many
    responses is spread over tasks."""
    seen = served_archives(responses).select(
        "url", "requested_at", "response_id", F.sha2("body", 256).alias("sha256"), F.octet_length("body").cast("long").alias("length"))
    placed = store(number_within(seen, ["url"], ["requested_at", "response_id"]), "served-archives")
    before = placed.select("url", (F.col("seq") + 1).alias("seq"), F.col("sha256").alias("before"))
    starts = placed.join(before, ["url", "seq"], "left").where("before is null or before <> sha256").drop("before")
    versions = store(number_within(starts, ["url"], ["seq"], name="version"), "version-starts")
    total = placed.groupBy("url").agg(F.count(F.lit(1)).alias("total"))
    ended = with_next(versions, ["url"], "version", ["requested_at", "seq"]).join(total, "url")
    return ended.select(
        "url", F.col("version").cast("long").alias("version"), "sha256", "length", F.col("requested_at").alias("valid_from"),
        F.col("next_requested_at").alias("valid_to"),
        (F.coalesce("next_seq", F.col("total") + 1) - F.col("seq")).cast("long").alias("responses"))


def keep_contents(responses: DataFrame, area: Area) -> DataFrame:
    """Write every distinct archive once, byte for byte, as ``<sha256>.zip`` in ``area``;
    ``sha256, length, written, write_error`` per file."""
    archives = served_archives(responses)
    first = store(archives.groupBy(F.sha2("body", 256).alias("digest")).agg(F.min("response_id").alias("response_id")), "first-served")
    area.ensure()
    path = F.concat(F.lit(area.root.rstrip("/") + "/"), "digest", F.lit(".zip")).alias("staging_path")
    bodies = archives.join(first, "response_id").select("digest", path, "body")
    return store(write_payloads(bodies, area, ["digest"]), "kept-contents").select("sha256", "length", "written", "write_error")
