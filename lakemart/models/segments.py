"""Recency, frequency and monetary (RFM) segments of people by k-means.

Input is the customer profile (one row per person). Each person is
described by days since the last purchase, paid orders and total spend;
frequency and spend are log-scaled (``log1p``) because they are heavily
skewed, and all three are standardised so no unit dominates the distance.
A person whose recency is unknown gets the median recency (MLlib
``Imputer``); unknown spend or orders count as zero.

Clustering is MLlib's distributed k-means (k-means|| start, Lloyd
iterations); only the k centres reach the driver. Segments are numbered
1..k from the most to the least valuable centre (highest standardised
frequency plus spend minus recency), so numbers are stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import stored_copy

RFM_COLUMNS = ("recency", "frequency", "monetary")


def rfm_table(profile: DataFrame) -> DataFrame:
    """``(customer_unique_id, recency, frequency, monetary)`` from the customer profile."""
    return profile.select(
        "customer_unique_id",
        F.col("dias_desde_ultima_compra").cast("double").alias("recency"),
        F.coalesce(F.col("total_pedidos").cast("double"), F.lit(0.0)).alias("frequency"),
        F.coalesce(F.col("total_gasto"), F.lit(0.0)).alias("monetary"),
    )


def rfm_pipeline(k: int, seed: int, max_iter: int = 50) -> Pipeline:
    return Pipeline(stages=[
        Imputer(inputCols=["recency"], outputCols=["recency_filled"], strategy="median"),
        VectorAssembler(inputCols=["recency_filled", "log_frequency", "log_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
    ])


def rfm_segments(profile: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """One row per person: recency, frequency, monetary and ``segment`` in 1..k."""
    table = stored_copy(rfm_table(profile).withColumns({
        "log_frequency": F.log1p(F.greatest(F.col("frequency"), F.lit(0.0))),
        "log_monetary": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    }), "rfm-table")
    model = rfm_pipeline(k, seed).fit(table)
    centres = model.stages[-1].clusterCenters()
    value = {i: float(c[1] + c[2] - c[0]) for i, c in enumerate(centres)}
    order = sorted(value, key=lambda i: (-value[i], i))
    relabel = F.create_map(*[x for rank, i in enumerate(order, start=1) for x in (F.lit(i), F.lit(rank))])
    scored = model.transform(table)
    return scored.select("customer_unique_id", *RFM_COLUMNS, relabel[F.col("cluster")].alias("segment"))


def segment_centres(segments: DataFrame) -> DataFrame:
    """Per segment: people and mean recency, frequency and spend (for reading the segments)."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("people"),
        *[F.avg(c).alias(f"mean_{c}") for c in RFM_COLUMNS])
