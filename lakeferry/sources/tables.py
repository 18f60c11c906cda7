"""Reading the ingestion tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listing_pages",
    "file_ledger",
    "http_responses",
    "staging_listing",
    "status_updates",
    "lake_objects",
    "ingest_runs",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``root/name.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_ledger")


def http_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "http_responses")


def staging_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_listing")


def status_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_updates")


def lake_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_objects")


def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_runs")
