"""Mirroring the ledger into a relational database table over JDBC.

The database table is a copy of a ledger snapshot: it is replaced from the
snapshot (never from a read of the same table, which Spark would read while
overwriting it), or rows whose id the table lacks are appended.  Reads are
split into id ranges so that executors read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.ledger import conform_ledger
from lakeferry.schemas import LEDGER_SCHEMA


class LedgerTable:
    """A ledger table reachable at ``url`` (with driver ``properties``)."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def read(self, partitions: int = 8) -> DataFrame:
        """The table, read in ``partitions`` id ranges, typed as the ledger."""
        bounds = (
            self.spark.read.jdbc(self.url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {self.table}) b", properties=self.properties)
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            df = self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        else:
            df = self.spark.read.jdbc(
                self.url,
                self.table,
                column="id",
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=partitions,
                properties=self.properties,
            )
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])

    def replace(self, snapshot: DataFrame) -> None:
        """Replace the table's rows with ``snapshot`` (a stored ledger snapshot).
        ``truncate`` keeps the table's definition and constraints."""
        (
            conform_ledger(snapshot)
            .write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def append_missing(self, snapshot: DataFrame) -> None:
        """Append the snapshot rows whose id the table does not hold yet.  The
        rows are checkpointed first, so the table is not read while it is being
        written."""
        have = self.read().select("id")
        new = conform_ledger(snapshot).join(have, "id", "left_anti").checkpoint(eager=True)
        new.write.mode("append").jdbc(self.url, self.table, properties=self.properties)
