"""A review's score predicted from its order's delivery outcome, prices and categories.

One example per distinct ``(review_id, order_id)`` of the silver reviews,
labelled with its score (1..5; a review stored with several scores counts
with the highest). Features of the order: whether it was delivered, late
(delivery day after the estimated day) or on time, days from purchase to
delivery and days late, promised days, item count, price, freight, and the
category of most items (ties to the first name). The model is MLlib's
gradient-boosted regression trees; predictions are clipped to 1..5.

Examples are split by a hash of the review id: the held-out share is never
trained on, and every example is returned with its prediction and whether it
was held out, so accuracy can be measured on unseen reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between
from lakemart.models.features import order_item_features
from lakemart.operators.ranking import first_in_group, rank_key
from lakemart.session import stored_copy

NUMERIC = ("delivered", "late", "on_time", "delivery_days", "days_late", "promised_days", "n_items",
           "items_price", "items_freight")


def order_outcomes(orders: DataFrame) -> DataFrame:
    """Per order: delivered, late and on-time flags and day counts (over its silver rows)."""
    delivered = (F.col("delivered") == 1) & F.col("order_delivered_customer_date").isNotNull()
    late = delivered & (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
    return orders.groupBy("order_id").agg(
        F.max(delivered.cast("double")).alias("delivered"),
        F.max(late.cast("double")).alias("late"),
        F.max(F.when(delivered, calendar_days_between("order_purchase_timestamp",
                                                      "order_delivered_customer_date"))).alias("delivery_days"),
        F.max(F.when(delivered, calendar_days_between("order_estimated_delivery_date",
                                                      "order_delivered_customer_date"))).alias("days_late"),
        F.min(calendar_days_between("order_purchase_timestamp", "order_estimated_delivery_date"))
        .alias("promised_days"),
    ).withColumn("on_time", F.col("delivered") * (1 - F.col("late")))


def order_main_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: the category of most of its items (ties to the first name, NULL last)."""
    counts = (items.select("order_id", "product_id")
              .join(products.select("product_id", "product_category_name"), "product_id")
              .groupBy("order_id", "product_category_name").agg(F.count(F.lit(1)).alias("n")))
    order = rank_key(F.col("n"), descending=True) + rank_key(F.col("product_category_name"))
    return first_in_group(counts, ["order_id"], order, ["product_category_name"]) \
        .withColumnRenamed("product_category_name", "main_category")


def review_examples(reviews: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                    test_share: float = 0.2) -> DataFrame:
    """One labelled, featured example per (review, order), with ``is_test`` by review-id hash."""
    labelled = reviews.groupBy("review_id", "order_id").agg(F.max("review_score").cast("double").alias("score"))
    buckets = 1000
    test = F.pmod(F.xxhash64("review_id"), F.lit(buckets)) < int(test_share * buckets)
    out = (labelled.withColumn("is_test", test)
           .join(order_outcomes(orders), "order_id", "left")
           .join(order_item_features(items, products), "order_id", "left")
           .join(order_main_category(items, products), "order_id", "left"))
    return out.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC},
        "main_category": F.coalesce(F.col("main_category"), F.lit("?")),
    })


def review_score_pipeline(seed: int = 5) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="main_category", outputCol="category_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_idx", outputCol="category_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC) + ["category_vec"], outputCol="features"),
        GBTRegressor(labelCol="score", featuresCol="features", maxIter=30, maxDepth=4,
                     minInstancesPerNode=20, seed=seed),
    ])


def review_score_model(reviews: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       test_share: float = 0.2, seed: int = 5) -> DataFrame:
    """``(review_id, order_id, review_score, predicted_score, is_test)`` for every example."""
    examples = stored_copy(review_examples(reviews, orders, items, products, test_share), "review-examples")
    model = review_score_pipeline(seed).fit(examples.where(~F.col("is_test")))
    scored = model.transform(examples)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return scored.select("review_id", "order_id", F.col("score").cast("long").alias("review_score"),
                         clipped.alias("predicted_score"), "is_test")


def held_out_rmse(scored: DataFrame) -> tuple[float, float]:
    """RMSE of the model and of predicting the training mean, over held-out examples."""
    train_mean = scored.where(~F.col("is_test")).agg(F.avg("review_score")).first()[0]
    test = scored.where(F.col("is_test")).withColumn("review_score", F.col("review_score").cast("double"))
    evaluator = RegressionEvaluator(labelCol="review_score", predictionCol="predicted_score", metricName="rmse")
    model_rmse = evaluator.evaluate(test)
    baseline = evaluator.evaluate(test.withColumn("predicted_score", F.lit(float(train_mean))))
    return model_rmse, baseline
