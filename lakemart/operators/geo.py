"""Zip-prefix geography: centroids of geolocation points and their lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import pad_zip_prefix


def exact_mean(column: str):
    """Mean of a coordinate column, summed exactly (so independent of partitioning).

    Coordinates are summed as decimals with nine places (finer than the
    stored precision) and the exact sum is divided once; NULLs are skipped.
    """
    n = F.count(column)
    total = F.sum(F.col(column).cast("decimal(20,9)")).cast("double")
    return F.when(n > 0, total / n.cast("double"))


def zip_centroids(points: DataFrame) -> DataFrame:
    """One mean position per integer zip prefix, with the zip as padded text."""
    return points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        exact_mean("geolocation_lat").alias("lat"),
        exact_mean("geolocation_lng").alias("lng"),
    ).select("geolocation_zip_code_prefix", pad_zip_prefix("geolocation_zip_code_prefix").alias("zip"),
             "points", "lat", "lng")


def locate_by_zip(rows: DataFrame, zip_column: str, centroids: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` of the centroid whose padded zip equals ``zip_column``.

    Several integer prefixes can pad to one zip; the smallest one wins. The
    lookup side holds at most one row per five-character zip code - no more
    than 110,000 rows whatever the data size - so it is broadcast and the
    customer side is never shuffled or skewed by a popular zip.
    """
    per_zip = centroids.groupBy("zip").agg(
        F.min(F.struct("geolocation_zip_code_prefix", "lat", "lng")).alias("_c"))
    lookup = per_zip.select(F.col("zip").alias("_zip"), F.col("_c.lat").alias("lat"),
                            F.col("_c.lng").alias("lng"))
    joined = rows.join(F.broadcast(lookup), rows[zip_column] == lookup["_zip"], "left")
    return joined.drop("_zip")
