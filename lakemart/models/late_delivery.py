"""Will a delivered order arrive after its estimated date? Predicted at purchase.

Population: every ``order_id`` of silver orders with a row flagged delivered
whose purchase, delivery and estimated dates all parsed. Label: ``late`` is
1 when, on some such row, the delivery date falls on a later calendar day
than the estimated date.

Features use only what is known when the order is placed: the promised
delivery time and the purchase calendar, the account's state and zip
region, the items (count, distinct products and sellers, price, freight,
weight, volume), the first item's seller state and whether it is the
account's state, and the payments. Delivery, carrier and approval dates,
status, reviews and labels are never features; labels only train the model.

The model is MLlib's gradient-boosted trees classifier; ``p_late`` is its
probability of the late class, for the held-out orders only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.models.features import (
    order_customer_state,
    order_item_features,
    order_payment_features,
    purchase_calendar,
)
from lakemart.session import stored_copy

CATEGORICAL = ("customer_state", "seller_state", "zip_region")
NUMERIC = ("promised_days", "purchase_dow", "purchase_month", "purchase_hour", "n_items", "n_products",
           "n_sellers", "items_price", "items_freight", "freight_share", "items_weight_g", "items_volume_cm3",
           "paid_value", "n_payments", "max_installments", "uses_voucher", "same_state")


def late_delivery_population(orders: DataFrame) -> DataFrame:
    """``(order_id, late, purchased_at, estimated_at)`` per delivered order with all three dates."""
    usable = orders.where(
        (F.col("delivered") == 1) & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    late_row = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return usable.groupBy("order_id").agg(
        F.max(late_row.cast("int")).alias("late"),
        F.min("order_purchase_timestamp").alias("purchased_at"),
        F.min("order_estimated_delivery_date").alias("estimated_at"),
    )


def late_delivery_features(population: DataFrame, orders: DataFrame, customers: DataFrame,
                           items: DataFrame, products: DataFrame, sellers: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """One row per population order: its columns plus the purchase-time features."""
    base = population.select("*", *purchase_calendar("purchased_at", "estimated_at")) \
        .drop("purchased_at", "estimated_at")
    out = (base
           .join(order_customer_state(orders, customers), "order_id", "left")
           .join(order_item_features(items, products, sellers), "order_id", "left")
           .join(order_payment_features(payments), "order_id", "left"))
    out = out.withColumns({
        "freight_share": F.col("items_freight") / (F.col("items_price") + F.col("items_freight")),
        "same_state": (F.col("customer_state") == F.col("seller_state")).cast("double"),
    })
    numeric = {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC}
    categorical = {c: F.coalesce(F.col(c), F.lit("?")) for c in CATEGORICAL}
    return out.withColumns({**numeric, **categorical})


def late_delivery_pipeline(seed: int = 7, max_iter: int = 40, max_depth: int = 4) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC) + encoded, outputCol="features"),
        GBTClassifier(labelCol="late", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                      stepSize=0.1, subsamplingRate=0.8, seed=seed),
    ])


def late_delivery_model(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                        sellers: DataFrame, payments: DataFrame, holdout: Column, seed: int = 7) -> DataFrame:
    """Train on population orders outside ``holdout`` and score those inside.

    ``holdout`` is a predicate over ``order_id`` choosing the test orders.
    Returns ``(order_id, p_late)`` per test order.
    """
    population = late_delivery_population(orders).withColumn("is_test", holdout)
    features = late_delivery_features(population, orders, customers, items, products, sellers, payments)
    features = stored_copy(features.withColumn("late", F.col("late").cast("double")), "late-delivery-features")
    model = late_delivery_pipeline(seed).fit(features.where(~F.col("is_test")))
    scored = model.transform(features.where(F.col("is_test")))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_late"))


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_late`` against ``late`` (joined on ``order_id``)."""
    joined = scores.join(labels.select("order_id", F.col("late").cast("double").alias("late")), "order_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late", metricName="areaUnderROC")
    return evaluator.evaluate(joined)
