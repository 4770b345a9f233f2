"""Per-order features shared by the models.

Each table has one row per ``order_id`` and is built from silver tables by
aggregates keyed by order (partial aggregates first, so a very large order
or a hot product or seller never lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between


def order_item_features(items: DataFrame, products: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Per order: item count, distinct products and sellers, price, freight, weight and volume.

    With ``sellers`` also the seller state of the order's first item line.
    """
    product_cols = products.select(
        "product_id", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume_cm3"))
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value") \
        .join(product_cols, "product_id", "left")
    if sellers is not None:
        lines = lines.join(sellers.select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state")),
                           "seller_id", "left")
    aggs = [
        F.count(F.lit(1)).alias("n_items"),
        # Sketch-based distinct counts stay ordinary partial aggregates (two exact
        # distinct counts would make Spark expand every line once per count);
        # at the few lines an order holds the sketch is exact.
        F.approx_count_distinct("product_id").alias("n_products"),
        F.approx_count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("items_freight"),
        F.sum("product_weight_g").alias("items_weight_g"),
        F.sum("volume_cm3").alias("items_volume_cm3"),
    ]
    if sellers is not None:
        aggs.append(F.min(F.struct("order_item_id", "seller_state"))["seller_state"].alias("seller_state"))
    return lines.groupBy("order_id").agg(*aggs)


def order_payment_features(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, payment rows, largest instalment count, voucher use."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_value"),
        F.count(F.lit(1)).alias("n_payments"),
        F.max("payment_installments").alias("max_installments"),
        F.max((F.col("payment_type") == "voucher").cast("int")).alias("uses_voucher"),
    )


def order_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: the state of its account (smallest cleaned state among the account's rows)."""
    states = customers.groupBy("customer_id").agg(
        F.min(F.upper(F.trim("customer_state"))).alias("customer_state"),
        F.min(F.substring("customer_zip_code_prefix", 1, 1)).alias("zip_region"))
    per_order = orders.select("order_id", "customer_id").distinct().join(states, "customer_id", "left")
    return per_order.groupBy("order_id").agg(F.min("customer_state").alias("customer_state"),
                                             F.min("zip_region").alias("zip_region"))


def purchase_calendar(purchased, estimated) -> list:
    """Calendar features of the purchase and the promised delivery."""
    return [
        calendar_days_between(purchased, estimated).cast("double").alias("promised_days"),
        F.dayofweek(purchased).cast("double").alias("purchase_dow"),
        F.month(purchased).cast("double").alias("purchase_month"),
        F.hour(purchased).cast("double").alias("purchase_hour"),
    ]
