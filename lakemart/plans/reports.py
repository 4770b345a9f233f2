"""Operational reports over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between, cents_to_double, decimal_cents, wallclock_micros


def delivery_summary_by_status(orders: DataFrame) -> DataFrame:
    """Per cleaned status: orders, and orders with rows flagged delivered / not.

    Rows are first reduced to one per (status, order) with both flags, so the
    distinct counts become plain sums and need no expansion of the input.
    """
    per_order = orders.groupBy("order_status", "order_id").agg(
        F.max((F.col("delivered") == 1).cast("long")).alias("has_delivered"),
        F.max((F.col("delivered") == 0).cast("long")).alias("has_undelivered"),
    )
    return per_order.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("has_delivered").alias("delivered_orders"),
        F.sum("has_undelivered").alias("undelivered_orders"),
    )


def days_late(orders: DataFrame) -> DataFrame:
    """Delivered order rows with both dates, with calendar days after the estimate."""
    return orders.where(
        (F.col("delivered") == 1)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).withColumn("days_late", calendar_days_between("order_estimated_delivery_date",
                                                    "order_delivered_customer_date"))


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders that arrived at least one calendar day after the estimate."""
    return days_late(orders).where(F.col("days_late") >= 1).select(
        "order_id", "customer_id", "days_late").distinct()


def review_answer_delay(reviews: DataFrame) -> DataFrame:
    """Per review score: answered reviews and mean hours from creation to answer."""
    answered = reviews.where(F.col("review_creation_date").isNotNull()
                             & F.col("review_answer_timestamp").isNotNull())
    micros = wallclock_micros("review_answer_timestamp") - wallclock_micros("review_creation_date")
    answered_n = F.count(F.lit(1))
    # Exact sum of microsecond differences, divided once: independent of partitioning.
    mean_hours = F.sum(micros).cast("double") / (answered_n * F.lit(3_600_000_000.0))
    return answered.groupBy("review_score").agg(answered_n.alias("reviews"), mean_hours.alias("mean_hours"))


def order_delivery_class(orders: DataFrame) -> DataFrame:
    """Per order: ``late``, ``on_time`` or ``other`` from its delivered rows."""
    rows = days_late(orders)
    return rows.groupBy("order_id").agg(
        F.max((F.col("days_late") > 0).cast("int")).alias("any_late")
    ).select("order_id", F.when(F.col("any_late") == 1, "late").otherwise("on_time").alias("delivery_class"))


def review_scores_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review counts, mean score and share of low scores per delivery class."""
    classed = reviews.select("order_id", "review_score").join(order_delivery_class(orders), "order_id", "left")
    classed = classed.withColumn("delivery_class", F.coalesce("delivery_class", F.lit("other")))
    scored = F.col("review_score").isNotNull()
    low = F.col("review_score").isin(1, 2)
    return classed.groupBy("delivery_class").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        (F.sum(F.when(scored & low, 1).otherwise(0)) / F.nullif(F.count(F.when(scored, 1)), F.lit(0)))
        .alias("share_low"),
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per cleaned payment type: payments, distinct orders, exact total, mean installments."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        cents_to_double(F.sum(decimal_cents("payment_value"))).alias("total_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )
