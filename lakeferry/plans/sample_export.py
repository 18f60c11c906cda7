"""The sample export: a small generated table written as one CSV object.

It checks that a lake bucket is writable end to end: the bucket is created
when absent and ``example/data.csv`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sources.csv_export import export_single_csv
from lakeferry.sources.storage import ensure_bucket


def generate_items(spark: SparkSession, n: int = 10) -> DataFrame:
    """Rows ``(i, 'Item i', 10 * i)`` for i = 1..n."""
    ids = spark.range(1, n + 1)
    return ids.select(
        F.col("id"),
        F.concat(F.lit("Item "), F.col("id").cast("string")).alias("name"),
        (F.col("id") * 10).alias("value"),
    )


def run_sample_export(spark: SparkSession, lake_root: str, bucket: str = "data-bucket", n: int = 10) -> str:
    """Write the sample table to ``bucket/example/data.csv``; returns its path."""
    ensure_bucket(lake_root, bucket)
    return export_single_csv(generate_items(spark, n), f"{lake_root.rstrip('/')}/{bucket}/example", "data.csv")
