"""What an item's freight will cost, quoted from what is known when it is bought.

Features are the item's price, its product's weight and volume, how many items
its order has, the purchase month, where seller and buyer live and how far apart.
No freight value, payment or later date is a feature; freight values of the
training items are the labels. Missing features become -1, so every item gets
a quote. The model is MLlib's gradient-boosted regression trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import pad_zip_prefix
from lakemart.models.training import in_even_parts
from lakemart.operators.geo import locate_by_zip
from lakemart.plans.analysis import great_circle_km
from lakemart.session import stored_copy

NUMERIC = ("price", "weight_g", "volume_cm3", "longest_cm", "order_items", "month", "km", "same_state")
CATEGORICAL = ("seller_state", "customer_state")


def freight_features(items: DataFrame, orders: DataFrame, customer_locations: DataFrame, products: DataFrame,
                     sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per item with a freight value: its key, ``freight_value`` and the features."""
    lines = items.where(F.col("freight_value").isNotNull()).groupBy("order_id", "order_item_id").agg(
        F.min(F.struct("product_id", "seller_id", "price", "freight_value")).alias("line"))
    lines = lines.select("order_id", "order_item_id", "line.*")
    sizes = items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("order_items"))
    sides = ("product_length_cm", "product_height_cm", "product_width_cm")
    measures = products.groupBy("product_id").agg(
        F.min("product_weight_g").alias("weight_g"), *(F.min(side).alias(side) for side in sides))
    measures = measures.select("product_id", "weight_g", F.greatest(*sides).alias("longest_cm"),
                               (F.col(sides[0]) * F.col(sides[1]) * F.col(sides[2])).alias("volume_cm3"))
    buyers = customer_locations.groupBy("customer_id").agg(
        F.min(F.struct("customer_state", "customer_zip_code_prefix", "lat", "lng")).alias("buyer"))
    places = (orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"),
                                             F.month(F.min("order_purchase_timestamp")).alias("month"))
              .join(buyers, "customer_id", "left").select("order_id", "month", "buyer"))
    origins = locate_by_zip(sellers.withColumn("seller_zip", pad_zip_prefix("seller_zip_code_prefix")),
                            "seller_zip", centroids)
    origins = origins.groupBy("seller_id").agg(F.min(F.struct("seller_state", "lat", "lng")).alias("origin"))
    rows = (lines.join(sizes, "order_id", "left").join(places, "order_id", "left")
            .join(measures, "product_id", "left").join(origins, "seller_id", "left"))
    km = great_circle_km(F.col("buyer.lat"), F.col("buyer.lng"), F.col("origin.lat"), F.col("origin.lng"))
    rows = rows.select("*", km.alias("km"), "origin.seller_state", "buyer.customer_state").withColumn(
        "same_state", F.col("seller_state") == F.col("customer_state"))
    number = lambda name: F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(-1.0)).alias(name)
    return rows.select("order_id", "order_item_id", F.col("freight_value").cast("double").alias("freight_value"),
                       *map(number, NUMERIC), *(F.coalesce(name, F.lit("?")).alias(name) for name in CATEGORICAL))


def freight_pipeline(seed: int = 11) -> Pipeline:
    indexed = [f"{name}_index" for name in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, *indexed], outputCol="features"),
        GBTRegressor(labelCol="freight_value", featuresCol="features", maxIter=30, maxDepth=5, stepSize=0.2,
                     maxBins=128, minInstancesPerNode=5, seed=seed),
    ])


def freight_quotes(features: DataFrame, holdout: Column) -> DataFrame:
    """``(order_id, order_item_id, freight_quote)`` for the items in ``holdout``, learned from all others.

    ``holdout`` is a predicate over ``order_id``. Without any item to learn from there is an error.
    """
    rows = stored_copy(features.withColumn("held_out", F.coalesce(holdout, F.lit(False))), "freight-features")
    training = rows.where("not held_out")
    if training.isEmpty():
        raise ValueError("no items with a freight value to learn from")
    quoted = freight_pipeline().fit(in_even_parts(training, "order_id", "order_item_id")).transform(rows.where("held_out"))
    return quoted.select("order_id", "order_item_id", F.greatest("prediction", F.lit(0.0)).alias("freight_quote"))
