"""Reports over the crawl archive of file responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.urls import url_host
from lakeferry.sources.stored import store

# First bytes of a ZIP local file header.
ZIP_MAGIC = bytes([0x50, 0x4B, 0x03, 0x04])


def is_ok() -> Column:
    """A response succeeded: status 200 to 299 and no transport error."""
    return F.col("status_code").between(200, 299) & F.col("error").isNull()


def outcome_class() -> Column:
    """'transport', 'ok', 'client', 'server' or 'other'."""
    code = F.col("status_code")
    return (
        F.when(code.isNull() | F.col("error").isNotNull(), F.lit("transport"))
        .when(code.between(200, 299), F.lit("ok"))
        .when(code.between(400, 499), F.lit("client"))
        .when(code.between(500, 599), F.lit("server"))
        .otherwise(F.lit("other"))
    )


_OUTCOME_SQL = """CASE WHEN status_code IS NULL OR error IS NOT NULL THEN 'transport'
            WHEN status_code BETWEEN 200 AND 299 THEN 'ok'
            WHEN status_code BETWEEN 400 AND 499 THEN 'client'
            WHEN status_code BETWEEN 500 AND 599 THEN 'server'
            ELSE 'other' END"""

FETCH_OUTCOMES_BY_HOST_SQL = f"""
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
       {_OUTCOME_SQL} AS outcome,
       count(*) AS responses, count(DISTINCT url) AS urls
FROM http_responses
GROUP BY 1, 2
"""


def fetch_outcomes_by_host(responses: DataFrame) -> DataFrame:
    """Responses and distinct URLs per host and outcome class."""
    return responses.groupBy(url_host(F.col("url")).alias("host"), outcome_class().alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("url").alias("urls")
    )


RESPONSE_RETRIES_SQL = """
WITH firsts AS (
  SELECT url, count(*) AS attempts,
         min(requested_at) FILTER (WHERE status_code BETWEEN 200 AND 299 AND error IS NULL) AS first_ok_at
  FROM http_responses GROUP BY url
)
SELECT f.url, f.attempts,
       (SELECT count(*) FROM http_responses r
         WHERE r.url = f.url
           AND NOT coalesce(r.status_code BETWEEN 200 AND 299 AND r.error IS NULL, false)
           AND (f.first_ok_at IS NULL OR r.requested_at < f.first_ok_at)) AS failed_before_ok,
       f.first_ok_at
FROM firsts f
"""


def response_retries(responses: DataFrame) -> DataFrame:
    """Per URL: attempts, failures before the first success (all failures when
    none succeeded) and the first success time.

    First successes are reduced on the map side and stored.  The join with the
    failures then reads two plain tables, so Spark can split a URL that holds a
    large share of them.
    """
    ok = F.coalesce(is_ok(), F.lit(False))
    r = responses.select("url", "requested_at", ok.alias("_ok"))
    firsts = store(
        r.groupBy("url").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min(F.when(F.col("_ok"), F.col("requested_at"))).alias("first_ok_at"),
        ),
        "first-successes",
    )
    failed = (
        r.where(~F.col("_ok"))
        .join(firsts.select("url", "first_ok_at"), "url")
        .where(F.col("first_ok_at").isNull() | (F.col("requested_at") < F.col("first_ok_at")))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("failed_before_ok"))
    )
    return firsts.join(failed, "url", "left").select(
        "url",
        "attempts",
        F.coalesce("failed_before_ok", F.lit(0)).cast("bigint").alias("failed_before_ok"),
        "first_ok_at",
    )


DUPLICATE_PAYLOADS_SQL = """
SELECT sha256(body) AS sha256, octet_length(body) AS length,
       count(DISTINCT url) AS urls, count(*) AS responses
FROM http_responses
WHERE status_code BETWEEN 200 AND 299 AND error IS NULL AND body IS NOT NULL AND octet_length(body) > 0
GROUP BY body
HAVING count(DISTINCT url) >= 2
"""


def duplicate_payloads(responses: DataFrame) -> DataFrame:
    """Identical non-empty success bodies served under two or more URLs.
    Bodies are hashed before the shuffle; only digests move."""
    good = responses.where(is_ok() & F.col("body").isNotNull() & (F.length("body") > 0))
    return (
        good.select("url", F.sha2(F.col("body"), 256).alias("sha256"), F.length("body").cast("bigint").alias("length"))
        .groupBy("sha256", "length")
        .agg(F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("responses"))
        .where(F.col("urls") >= 2)
    )


PAYLOAD_CHECKS_SQL = """
SELECT response_id, url,
       CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty'
            WHEN hex(body) NOT LIKE '504B0304%' THEN 'not_archive'
            WHEN content_length IS NOT NULL AND content_length <> octet_length(body) THEN 'length_mismatch'
       END AS reason
FROM http_responses
WHERE status_code BETWEEN 200 AND 299 AND error IS NULL
  AND (body IS NULL OR octet_length(body) = 0
       OR hex(body) NOT LIKE '504B0304%'
       OR (content_length IS NOT NULL AND content_length <> octet_length(body)))
"""


def payload_problem() -> Column:
    """Why a success body cannot be the expected archive, or NULL."""
    body = F.col("body")
    size = F.length(body)
    return (
        F.when(body.isNull() | (size == 0), F.lit("empty"))
        .when(F.substring(body, 1, 4) != F.lit(ZIP_MAGIC), F.lit("not_archive"))
        .when(F.col("content_length").isNotNull() & (F.col("content_length") != size), F.lit("length_mismatch"))
    )


def payload_checks(responses: DataFrame) -> DataFrame:
    """Success responses whose body fails a check, with the first reason."""
    return (
        responses.where(is_ok())
        .select("response_id", "url", payload_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


MOST_REQUESTED_URLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS responses
FROM http_responses
GROUP BY url
ORDER BY responses DESC, url
LIMIT 20
"""


def most_requested_urls(responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs, ranked by count then URL (binary order).
    A top-k: each partition keeps its best ``k`` before the final merge."""
    counts = responses.groupBy("url").agg(F.count(F.lit(1)).alias("responses"))
    top = counts.orderBy(F.col("responses").desc(), F.col("url").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("responses").desc(), F.col("url").asc())).alias("rank"),
        "url",
        "responses",
    )


def payload_size_quantiles(responses: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 body size of success responses per content
    type (NULL is its own group); a NULL body counts as 0 bytes."""
    size = F.coalesce(F.length("body"), F.lit(0)).cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        responses.where(is_ok())
        .groupBy("content_type")
        .agg(q.alias("_q"))
        .select(
            "content_type",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def mirror_failover(responses: DataFrame, names: DataFrame) -> DataFrame:
    """Per URL with a failure: whether a URL on another host that shares a file
    name with it was fetched after its earliest failure, and the first such
    fetch.  ``names`` holds the known (``url``, ``name``) pairs.

    Failures and fetches of a name are swept once, backwards in time, by month, so
    that the events of a busy name are many tasks' work.  The sweep carries the next
    fetch and the next one on another host than that.  For later months, the first
    fetches on two hosts are enough."""
    ok = F.coalesce(is_ok(), F.lit(False))
    named = names.where("url is not null and name is not null").distinct()
    failed = store(responses.where(~ok).groupBy("url").agg(F.min("requested_at").alias("at")), "first-failures")
    fetch = F.struct("requested_at", "response_id", "url", url_host(F.col("url")).alias("host"))
    fetched = responses.where(ok).select("url", F.col("requested_at").alias("at"), fetch.alias("fetch"))
    events = store(
        failed.withColumn("fetch", F.lit(None).cast(fetched.schema["fetch"].dataType)).unionByName(fetched).join(named, "url")
        .select("name", "url", url_host(F.col("url")).alias("host"), "at", "fetch", F.trunc("at", "month").alias("month"))
        .where("host is not null"),
        "mirror-events",
    )
    latest_first = Window.partitionBy("name", "month").orderBy(F.desc("at"), F.col("fetch").isNotNull(), F.desc("fetch.response_id"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("next", F.last("fetch", ignorenulls=True).over(later))
    elsewhere = F.when(F.col("next.host") != F.col("host"), F.col("next"))
    turns = swept.withColumn("elsewhere", elsewhere).withColumn("turn", F.when(F.col("fetch").isNotNull(), F.col("elsewhere")))
    found = F.coalesce("elsewhere", F.last("turn", ignorenulls=True).over(later)).alias("found")
    same_month = turns.select("url", "fetch", found).where("fetch is null").drop("fetch")

    hosts = events.where("fetch is not null").groupBy("name", "month", "host").agg(F.min("fetch").alias("found"))
    two = hosts.withColumn("n", F.row_number().over(Window.partitionBy("name", "month").orderBy("found"))).where("n <= 2")
    lost = events.where("fetch is null").select("url", "name", F.col("host").alias("own_host"), F.col("month").alias("own_month"))
    next_months = lost.join(two, "name").where((F.col("month") > F.col("own_month")) & (F.col("host") != F.col("own_host")))
    first = same_month.unionByName(next_months.select("url", "found")).groupBy("url").agg(F.min("found").alias("first"))
    return failed.join(first, "url", "left").select(
        "url", F.col("at").alias("failed_at"), F.col("first").isNotNull().alias("recovered"), F.col("first.url").alias("mirror_url"),
        F.col("first.requested_at").alias("recovered_at"),
    )
