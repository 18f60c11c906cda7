"""Market questions over the declared imports: the mart and the reports read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import import_mart, market_outlook
from lakeferry.sources.stored import store
from lakeferry.sources.tables import read_table

# The last full year on record, and the year to come.
FORECAST_DATES = (dt.date(2000, 8, 1), dt.date(2001, 8, 1))


def import_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the mart.  A report that reads them directly joins only the columns it needs."""
    names = ("orders", "lineitem", "customer", "supplier", "part", "nation")
    return import_mart.import_lines(*[read_table(spark, root, n) for n in names])


def write_import_mart(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the mart to the lake, and the lines without a declaration to quarantine."""
    lost = import_mart.undeclared_lines(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))
    return store(import_lines(spark, root), "import-mart"), store(lost, "undeclared-lines")


def build_import_mart(spark: SparkSession, root: str) -> DataFrame:
    """Declared lines with their importers, products and countries of origin."""
    return write_import_mart(spark, root)[0]


def origin_market_shares(spark: SparkSession, root: str) -> DataFrame:
    """Where each type of product comes from, by share of its value, and how that shifts."""
    return import_mart.origin_market_shares(import_lines(spark, root))


def import_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The yearly change in import value, split into price and quantity."""
    return import_mart.import_price_index(import_lines(spark, root))


def forecast_imports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly import value per segment a year ahead, beside a forecast of the last full year."""
    return market_outlook.forecast_imports(read_table(spark, root, "orders"), read_table(spark, root, "customer"), FORECAST_DATES)


def segment_importers(spark: SparkSession, root: str) -> DataFrame:
    """Importers grouped by what they buy."""
    return market_outlook.importer_segments(import_lines(spark, root))
