"""Applying status change events to the ledger as they arrive.

The deciding event of each name is the greatest by (updated_at, update_id).
That is a streaming aggregation: Spark keeps one state row per name in the
query's checkpoint and, in update mode, hands each micro-batch only the names
whose deciding event changed.  An event older than one already applied
cannot win the maximum, so late arrivals never override newer events, and a
duplicate delivery changes nothing.  Each batch writes those names into a
new ledger snapshot numbered from the batch id; a replayed batch whose
snapshot exists is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.ledger import apply_name_updates
from lakeferry.sources.ledger_store import LedgerStore

SEED_VERSION = 1


def deciding_events(events: DataFrame) -> DataFrame:
    """Per name, the status and key of its greatest (updated_at, update_id)
    event; works on a stream (stateful) and on a table alike."""
    latest = F.max(F.struct("updated_at", "update_id", "status", "object_key"))
    return events.groupBy("name").agg(latest.alias("_e")).select(
        "name", F.struct(F.col("_e.status").alias("status"), F.col("_e.object_key").alias("object_key")).alias("_new")
    )


class StatusStream:
    """``foreachBatch`` handler writing changed deciding events into the ledger."""

    def __init__(self, ledger_root: str):
        self.ledger_root = ledger_root

    def seed(self, ledger: DataFrame) -> None:
        store = LedgerStore(self.ledger_root)
        if not store.is_complete(SEED_VERSION):
            store.write(ledger, SEED_VERSION)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        store = LedgerStore(self.ledger_root)
        version = SEED_VERSION + 1 + int(batch_id)
        if store.is_complete(version):
            return
        ledger = store.read(changed.sparkSession, version - 1)
        store.write(apply_name_updates(ledger, changed), version)


def start_status_stream(events: DataFrame, handler: StatusStream, checkpoint: str, available_now: bool = True):
    """Start applying a stream of status events (update mode, no watermark:
    names never expire)."""
    writer = (
        deciding_events(events)
        .writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def latest_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    return LedgerStore(ledger_root).read(spark)
