"""Ingesting listing captures as they arrive.

Each micro-batch is one ingestion run over its captures, starting from the
ledger the previous batch left.  The ledger is the stream's state: a name is
taken once across all batches because every batch anti-joins against it, and
names never expire (no watermark could readmit them).  Batch ``b`` writes
ledger snapshots with numbers derived from ``b`` and its stage tables under a
folder named for ``b``; a batch whose final snapshot exists is skipped, and a
batch stopped part-way resumes from the stages it finished.  So a replay after
a restart neither registers a name twice nor repeats a finished download.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeferry.plans.ingest import RunCounts, ingest_run, publish_staged
from lakeferry.settings import RunSettings, Workspace
from lakeferry.sources.ledger_store import LedgerStore, current_version

SEED_VERSION = 1


def batch_version(batch_id: int) -> int:
    """Ledger snapshot number of a batch.  The number before it is left for a
    publish pass between batches."""
    return SEED_VERSION + 2 + 2 * int(batch_id)


class StreamIngest:
    """``foreachBatch`` handler running one ingestion per micro-batch.

    Snapshot numbers derive from batch ids, so ``ws.ledger_root`` must belong
    to this stream alone; ``seed`` copies the starting ledger into it.

    Each batch's run counts are stored with its stage tables
    (``<work_root>/batch-<id>/run_counts``).  ``on_batch(batch_id, counts)``
    is called after each batch and
    ``on_stage(batch_id, stage)`` after each of its stages, e.g. for progress
    reporting.
    """

    def __init__(
        self,
        ws: Workspace,
        settings: RunSettings,
        transport,
        on_batch: Callable[[int, RunCounts], None] | None = None,
        on_stage: Callable[[int, str], None] | None = None,
    ):
        self.ws = ws
        self.settings = settings
        self.transport = transport
        self.on_batch = on_batch
        self.on_stage = on_stage

    def seed(self, ledger: DataFrame) -> None:
        """Store the starting ledger as snapshot 1 unless the stream has state."""
        store = LedgerStore(self.ws.ledger_root)
        if not store.is_complete(SEED_VERSION):
            store.write(ledger, SEED_VERSION)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = LedgerStore(self.ws.ledger_root)
        version = batch_version(batch_id)
        if store.is_complete(version):
            return
        result = ingest_run(
            batch,
            current_version(batch.sparkSession, self.ws.ledger_root),
            self.settings,
            self.ws,
            self.transport,
            tag=f"batch-{int(batch_id):010d}",
            version=version,
            after_stage=(lambda stage: self.on_stage(int(batch_id), stage)) if self.on_stage else None,
        )
        if self.on_batch is not None:
            self.on_batch(int(batch_id), result.counts)


def start_ingest_stream(
    pages: DataFrame,
    handler: StreamIngest,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the streaming ingest of ``pages`` (a streaming DataFrame)."""
    writer = pages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def finish_ingest_stream(spark: SparkSession, handler: StreamIngest) -> DataFrame:
    """After the stream is drained, one more publish pass over the latest
    ledger handles staged rows left over; returns the final ledger."""
    version = current_version(spark, handler.ws.ledger_root)
    return publish_staged(version, handler.settings, handler.ws, tag=f"publish-{version}").ledger
