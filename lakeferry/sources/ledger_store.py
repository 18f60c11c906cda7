"""The file ledger on shared storage: numbered snapshots and the changes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.schemas import LEDGER_SCHEMA
from lakeferry.sources.change_store import ChangeStore


class LedgerStore(ChangeStore):
    """Numbered versions of the ledger under ``root``, always with the ledger schema."""

    def __init__(self, root: str):
        super().__init__(root, LEDGER_SCHEMA, ["id"])


def open_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete ledger version under ``root`` (created when absent),
    or an empty ledger."""
    return LedgerStore(root).read(spark)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the latest complete ledger version under ``root``; an empty ledger
    is stored when there is none."""
    store = LedgerStore(root)
    return store.latest_version() or store.write(store.read(spark))[0]


def seed_ledger(ledger: DataFrame, root: str) -> DataFrame:
    """Store an existing ledger table as the first snapshot under ``root`` when
    the store has none; returns the latest snapshot."""
    store = LedgerStore(root)
    if store.latest_version() is None:
        store.write(ledger)
    return store.read(ledger.sparkSession)
