"""Streaming jobs over the input tables, each drained to completion.

Each reads its table, one Parquet file or a folder of them, as a file stream, runs until
every available file is processed (``availableNow``), and returns the result
table.  Checkpoints and state live in a fresh workspace under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.settings import RECORDED_STAGING_ROOT, new_workspace
from lakeferry.sources import tables
from lakeferry.streaming.link_discovery import LinkDiscovery
from lakeferry.streaming.outcome_counts import start_outcome_counts
from lakeferry.streaming.sources import parquet_stream
from lakeferry.streaming.status_stream import StatusStream, latest_ledger, start_status_stream


def _stream_of(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    schema = tables.read_table(spark, root, name).schema
    # As a pattern, the path may name one file; a plain stream path must be a folder.
    return parquet_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, files_per_trigger)


def stream_status_updates(spark: SparkSession, root: str) -> DataFrame:
    """Status change events applied to the recorded ledger as they arrive."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "status-stream")
    handler = StatusStream(ws.ledger_root)
    handler.seed(tables.file_ledger(spark, root))
    events = _stream_of(spark, root, "status_updates")
    start_status_stream(events, handler, f"{ws.work_root}/checkpoint").awaitTermination()
    return latest_ledger(spark, ws.ledger_root)


def stream_fetch_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of download outcomes kept from the response stream."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "outcome-stream")
    result = f"{ws.work_root}/daily-outcomes"
    query = start_outcome_counts(_stream_of(spark, root, "http_responses"), result, f"{ws.work_root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(result)


def stream_link_discovery(spark: SparkSession, root: str) -> DataFrame:
    """First sighting of every linked name, kept from the capture stream."""
    ws = new_workspace(spark, RECORDED_STAGING_ROOT, "link-stream")
    handler = LinkDiscovery(f"{ws.work_root}/sightings")
    query = (
        _stream_of(spark, root, "listing_pages")
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{ws.work_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.result(spark)
