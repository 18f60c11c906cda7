"""Intermediate tables in the session's shared folder, how they are written, and tables of a few given rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = "4m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark hands rows to Python workers about 4 MB at a time.
    At its usual 64 MB a worker's memory grows with the pages or payloads in its
    task, until every core holds one or two full batches."""
    before = spark.conf.get(BATCH_SETTING)
    if before == SMALL_BATCH:  # another thread's block, which also puts the setting back
        yield
        return
    spark.conf.set(BATCH_SETTING, SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A table of a few given rows, or of none.  ``createDataFrame`` would hand such rows
    to Python workers of their own, as many on each executor as it has cores, which
    then stay in memory beside those that scan pages and write files."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    values = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, row, strict=True)])
        for row in rows or [(None,) * len(fields)]
    ]
    table = spark.range(1, numPartitions=1).select(F.inline(F.array(*values)))
    return table if rows else table.where(F.lit(False))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table and read it back.  Every later read sees the
    same rows in the same partitions, and a lost executor costs no recomputing."""
    from lakeferry.settings import shared_folder

    path = f"{shared_folder(df.sparkSession)}/lakeferry-tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
