"""Where the import market is heading, and who buys alike."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.sources.stored import store

# Years of history that a forecast averages: enough to even out single months.
HISTORY_YEARS = 3

# Groupings tried; the closest one is kept, since each start may end in another.
STARTS = 8


def forecast_imports(orders: DataFrame, importers: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Import value per segment for each of the 12 months from each of ``dates`` (first
    days of months, in order), from earlier orders only.

    A forecast is the segment's mean value per day over the last years, times the days of
    the month.  ``actual`` is what followed, NULL for the last date."""
    known = importers.select(F.col("c_custkey").alias("o_custkey"), F.col("c_mktsegment").alias("segment"))
    per_importer = orders.groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month")).agg(F.sum("o_totalprice").alias("value"))
    monthly = store(
        per_importer.where("month is not null and value is not null").join(known.where("segment is not null"), "o_custkey")
        .groupBy("segment", "month").agg(F.sum("value").alias("value")), "monthly-imports")
    date = F.explode(F.array(*[F.lit(d) for d in dates])).alias("date")
    earlier = monthly.select("*", date).where("month < date")
    begins = F.add_months("date", -12 * HISTORY_YEARS)
    recent = F.when(F.col("month") >= begins, F.col("value"))
    levels = earlier.groupBy("segment", "date").agg(F.sum(recent).alias("total"), F.greatest(F.min("month"), F.first(begins)).alias("begin"))
    per_day = F.coalesce(F.col("total"), F.lit(0.0)) / F.datediff("date", "begin")
    ahead = levels.select("segment", "date", per_day.alias("per_day"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("n"))
    months = ahead.select("segment", "date", "per_day", F.add_months("date", F.col("n")).alias("month"))
    forecast = (F.col("per_day") * F.dayofmonth(F.last_day("month"))).alias("forecast")
    actual = F.when(F.col("date") < F.lit(max(dates)), F.coalesce("value", F.lit(0.0))).alias("actual")
    return months.join(monthly, ["segment", "month"], "left").select("month", "segment", forecast, actual)


def importer_segments(mart: DataFrame, segments: int = 5) -> DataFrame:
    """Group importers by the shares of product types in what they buy.

    Returns each importer's segment, from 1, and the distance of its profile to the
    segment's centre.  There are fewer segments only if there are fewer profiles."""
    spark = mart.sparkSession
    bought = store(
        mart.where("importer is not null and product_type is not null and value > 0")
        .groupBy("importer", "product_type").agg(F.sum("value").alias("value")), "bought")
    types = sorted(r[0] for r in bought.select("product_type").distinct().collect())
    if not types:
        return spark.createDataFrame([], "importer long, segment int, distance double")
    by_type = F.map_from_entries(F.collect_list(F.struct("product_type", "value")))
    spent = bought.groupBy("importer").agg(by_type.alias("spent"), F.sum("value").alias("total"))
    shares = [F.coalesce(F.try_element_at("spent", F.lit(t)), F.lit(0.0)) / F.col("total") for t in types]
    profiles = store(spent.select("importer", F.array(*shares).alias("profile")), "profiles")
    count = min(segments, profiles.select("profile").distinct().limit(segments).count())
    points = profiles.withColumn("features", array_to_vector("profile"))
    if count == 1:
        grouped = points.withColumn("prediction", F.lit(0))
    else:
        fits = [KMeans(k=count, seed=seed, maxIter=300, tol=1e-7).fit(points) for seed in range(STARTS)]
        best = min(fits, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
        grouped = best.transform(points)
    placed = store(grouped.select("importer", "profile", F.col("prediction").alias("label")), "placed")
    means = F.array(*[F.avg(F.col("profile")[i]) for i in range(len(types))])
    centres = placed.groupBy("label").agg(means.alias("centre"))
    numbers = {r["label"]: i for i, r in enumerate(centres.select("label").orderBy("label").collect(), 1)}
    number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("label")]
    squares = F.transform(F.arrays_zip("profile", "centre"), lambda p: F.pow(p["profile"] - p["centre"], F.lit(2)))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))
    return placed.join(centres, "label").select("importer", number.cast("int").alias("segment"), distance.alias("distance"))
