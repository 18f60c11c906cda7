"""Reading tables as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder`` (oldest first).
    ``files_per_trigger`` bounds the size of a micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)
