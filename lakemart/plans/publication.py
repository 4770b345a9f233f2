"""Orders for outside analysts, in groups too large to single out a buyer.

The orders of a month start as one group. A group is split by the next
character of the buyers' zip codes as long as every part keeps enough distinct
buyers, so areas are as small as the number of buyers allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between, cents_to_double, decimal_cents

ZIP_CHARACTERS = 5
MIN_BUYERS = 10


def buyers_of_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: its first account with a zip code, as ``buyer`` and ``zip``, and its month and delivery days."""
    accounts = customers.where(F.col("customer_zip_code_prefix").isNotNull()).groupBy("customer_id").agg(
        F.min(F.struct("customer_unique_id", F.col("customer_zip_code_prefix").alias("zip"))).alias("account"))
    days = calendar_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    # Rows of one order and account are merged first, so each account is looked up once per order.
    per_account = orders.groupBy("order_id", "customer_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"),
        F.min(F.when(F.col("delivered") == 1, days)).alias("days"))
    first = F.min(F.when(F.col("account").isNotNull(), F.struct("customer_id", "account")))["account"]
    return (per_account.join(accounts, "customer_id", "left").groupBy("order_id")
            .agg(first.alias("account"), F.min("purchased").alias("purchased"), F.min("days").alias("delivery_days"))
            .select("order_id", F.col("account.customer_unique_id").alias("buyer"), F.col("account.zip").alias("zip"),
                    F.trunc("purchased", "month").alias("purchase_month"), "delivery_days")
            .where("buyer is not null and purchase_month is not null"))


def safe_areas(buyers: DataFrame, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """Per ``purchase_month`` and ``zip``: the ``area`` its orders may be published with.

    ``buyers`` has one row or more per month, zip and buyer. Months with too few
    buyers are left out. Counting runs on distinct buyers, and what is joined
    afterwards holds at most one row per month and zip code.
    """
    month, area, length = F.col("purchase_month"), F.col("area"), F.col("length")
    lengths = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last))).alias("length")
    groups = (buyers.select("purchase_month", "zip", "buyer").distinct()
              .select("purchase_month", "buyer", "zip", lengths(ZIP_CHARACTERS))
              .groupBy("purchase_month", "length", F.substring("zip", F.lit(1), length).alias("area"))
              .agg(F.count_distinct("buyer").alias("buyers")))
    # A group may be made of parts only if its smallest part is large enough; a whole month is the part of nothing.
    splits = (groups.groupBy(month, (length - 1).alias("length"),
                             F.substring(area, F.lit(1), F.greatest(length - 1, F.lit(0))).alias("area"))
              .agg((F.min("buyers") >= min_buyers).alias("split")))
    cells = buyers.select("purchase_month", "zip").distinct()
    steps = cells.select("*", F.explode(F.sequence(F.lit(-1), F.lit(ZIP_CHARACTERS - 1))).alias("length")).withColumn(
        "area", F.substring("zip", F.lit(1), F.greatest(length, F.lit(0))))
    whole = F.coalesce(F.min(F.when(~F.col("split"), length)), F.lit(ZIP_CHARACTERS))
    return (steps.join(splits, ["purchase_month", "length", "area"]).groupBy("purchase_month", "zip")
            .agg(whole.alias("length")).where(length >= 0)
            .select("purchase_month", "zip", F.substring("zip", F.lit(1), length).alias("area")))


def anonymised_orders(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                      min_buyers: int = MIN_BUYERS) -> DataFrame:
    """One row per order, without any id: purchase month, area, delivery days and amount paid.

    Every month and area has at least ``min_buyers`` distinct buyers. Orders
    without a known buyer, zip code or purchase date are left out, as are
    months with fewer buyers. Rows come in no order that tells which order is which.
    """
    known = buyers_of_orders(orders, customers)
    paid = payments.groupBy("order_id").agg(cents_to_double(F.sum(decimal_cents("payment_value"))).alias("paid"))
    return (known.join(safe_areas(known, min_buyers), ["purchase_month", "zip"]).join(paid, "order_id", "left")
            .select("purchase_month", "area", "delivery_days", "paid").orderBy("purchase_month", "area", "paid"))
