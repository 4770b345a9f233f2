"""Sales reports over the silver tables: monthly sales and a seller scorecard.

Both are chains of partial aggregates keyed by the report's grain; each
distinct count is taken by first reducing to distinct keys (one shuffle on
the key pair) and then counting rows, so no aggregate expands its input and
a seller or month holding much of the data is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import cents_to_double, decimal_cents
from lakemart.plans.mart import payments_by_order
from lakemart.plans.reports import order_delivery_class


def monthly_sales(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: orders, paid orders, buying accounts, revenue and mean paid order value.

    An order counts in every month one of its rows was placed in (rows with
    an unparsed purchase time are left out). Revenue sums each paid order's
    payments once per month; buying accounts are distinct accounts with a
    paid order that month.
    """
    placed = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"), "order_id", "customer_id")
    paid = payments_by_order(payments).select("order_id", "paid_amount", F.lit(True).alias("paid"))
    per_order = (placed.select("purchase_month", "order_id").distinct()
                 .join(paid, "order_id", "left")
                 .groupBy("purchase_month").agg(
                     F.count(F.lit(1)).alias("orders"),
                     F.count("paid").alias("paid_orders"),
                     F.sum("paid_amount").alias("revenue_exact")))
    buyers = (placed.join(paid.select("order_id"), "order_id", "left_semi")
              .select("purchase_month", "customer_id").distinct()
              .groupBy("purchase_month").agg(F.count(F.lit(1)).alias("buying_accounts")))
    out = per_order.join(buyers, "purchase_month", "left")
    return out.select(
        "purchase_month", "orders", "paid_orders",
        F.coalesce(F.col("buying_accounts"), F.lit(0)).cast("long").alias("buying_accounts"),
        cents_to_double(F.col("revenue_exact")).alias("revenue"),
        (F.col("revenue_exact").cast("double") / F.nullif(F.col("paid_orders"), F.lit(0))).alias("avg_order_value"),
    )


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with item lines: volume, revenue, late deliveries and review scores.

    ``order_lines`` counts silver item rows, ``orders`` distinct orders;
    revenue and freight are exact sums of prices and freight values. Of the
    seller's orders with a delivered row and both dates, ``late_orders``
    arrived on a later day than estimated. Reviews are the distinct
    ``(review_id, order_id, score)`` rows on the seller's orders, each
    counted once per seller.
    """
    volume = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        cents_to_double(F.sum(decimal_cents("price"))).alias("items_revenue"),
        cents_to_double(F.sum(decimal_cents("freight_value"))).alias("freight"),
    )
    seller_orders = items.select("seller_id", "order_id").distinct()
    delivery = (seller_orders.join(order_delivery_class(orders), "order_id", "left")
                .groupBy("seller_id").agg(
                    F.count(F.lit(1)).alias("orders"),
                    F.count("delivery_class").alias("delivered_orders"),
                    F.count(F.when(F.col("delivery_class") == "late", 1)).alias("late_orders")))
    scored = reviews.select("review_id", "order_id", "review_score").distinct()
    review_stats = (seller_orders.join(scored, "order_id")
                    .groupBy("seller_id").agg(F.count(F.lit(1)).alias("reviews"),
                                              F.avg("review_score").alias("mean_review_score")))
    states = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    out = volume.join(delivery, "seller_id").join(review_stats, "seller_id", "left").join(states, "seller_id", "left")
    return out.select(
        "seller_id", "seller_state", "order_lines", "orders", "items_revenue", "freight", "delivered_orders",
        "late_orders", (F.col("late_orders") / F.nullif(F.col("delivered_orders"), F.lit(0))).alias("late_share"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"), "mean_review_score",
    )


def cohort_retention(customers: DataFrame, orders: DataFrame, horizons=(30, 90, 180)) -> DataFrame:
    """Per month of a person's first purchase: people, and how many bought again within each horizon.

    A person (``customer_unique_id``) owns the orders of all their accounts.
    Days are calendar days of parsed purchase times; buying again means a
    purchase on a later day, ``repeat_<h>d`` counts people whose next
    purchase day is at most ``h`` days after the first, ``repeat_any`` those
    with any later purchase day. The first and next days come from two
    aggregates per person joined on the person key (adaptive execution
    splits a very busy person's partition), never from gathering a person's
    purchases into one list.
    """
    accounts = customers.select("customer_id", "customer_unique_id").distinct()
    days = (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
            .join(accounts, "customer_id")
            .select("customer_unique_id", "day").distinct())
    first = days.groupBy("customer_unique_id").agg(F.min("day").alias("first_day"))
    later = (days.join(first, "customer_unique_id").where(F.col("day") > F.col("first_day"))
             .groupBy("customer_unique_id").agg(F.min("day").alias("next_day")))
    people = first.join(later, "customer_unique_id", "left").select(
        F.date_format("first_day", "yyyy-MM").alias("cohort_month"),
        F.datediff("next_day", "first_day").alias("gap"))
    return people.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("people"),
        *[F.count(F.when(F.col("gap") <= h, 1)).alias(f"repeat_{h}d") for h in horizons],
        F.count("gap").alias("repeat_any"),
    )
