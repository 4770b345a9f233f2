"""Analyses over the silver tables: open payments, delivery lanes, products bought together, complaint words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between, cents_to_double, decimal_cents, normalize_text, pad_zip_prefix
from lakemart.operators.geo import locate_by_zip

EARTH_RADIUS_KM = 6371.0
LOW_SCORES = (1, 2)


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: what its items and freight cost, what was paid, and a verdict.

    An amount is null when the order has no such rows or one of their values
    is null. Both tables are stacked and summed once per order, so items and
    payments never multiply each other.
    """
    due = items.select("order_id", (decimal_cents("price") + decimal_cents("freight_value")).alias("due"),
                       F.lit(None).cast("decimal(18,2)").alias("paid"), F.lit(True).alias("is_item"))
    paid = payments.select("order_id", F.lit(None).cast("decimal(19,2)").alias("due"),
                           decimal_cents("payment_value").alias("paid"), F.lit(False).alias("is_item"))
    is_item = F.col("is_item")
    known = lambda amount, rows: F.when((F.col(rows) > 0) & (F.col(f"{amount}_known") == F.col(rows)), F.col(amount))
    orders = due.unionByName(paid).groupBy("order_id").agg(
        F.count_if(is_item).alias("items"), F.count_if(~is_item).alias("payments"),
        F.count("due").alias("due_known"), F.count("paid").alias("paid_known"),
        F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    orders = orders.select("order_id", "items", "payments", known("due", "items").alias("due"),
                           known("paid", "payments").alias("paid"))
    difference = F.col("paid") - F.col("due")
    verdict = (F.when(F.col("items") == 0, "no_items").when(F.col("payments") == 0, "no_payments")
               .when(difference.isNull(), "unknown").when(difference == 0, "settled")
               .when(difference > 0, "overpaid").otherwise("underpaid"))
    return orders.select("order_id", cents_to_double("due").alias("due"), cents_to_double("paid").alias("paid"),
                         cents_to_double(difference).alias("difference"), verdict.alias("verdict"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Kilometres between two positions in degrees on a sphere; null if a coordinate is missing."""
    half_sine = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lng_a, lng_b)
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def delivery_lanes(items: DataFrame, orders: DataFrame, customer_locations: DataFrame, sellers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Per route from seller state to customer state: shipments, mean distance, freight and delivery days.

    A shipment is what one seller sends for one order. An order's buyer is its
    smallest account, placed by the first of its states and zips; its delivery
    time is the shortest among its delivered rows.
    """
    shipments = items.groupBy("order_id", "seller_id").agg(F.sum(decimal_cents("freight_value")).alias("freight"))
    days = calendar_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    per_order = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"),
                                               F.min(F.when(F.col("delivered") == 1, days)).alias("days"))
    state, zip_prefix = F.col("customer_state"), F.col("customer_zip_code_prefix")
    buyers = customer_locations.groupBy("customer_id").agg(F.min(F.struct(
        state.isNull(), state, zip_prefix.isNull(), zip_prefix, "lat", "lng")).alias("buyer"))
    origins = locate_by_zip(sellers.withColumn("seller_zip", pad_zip_prefix("seller_zip_code_prefix")),
                            "seller_zip", centroids).select("seller_id", "seller_state", "lat", "lng")
    km = great_circle_km(F.col("lat"), F.col("lng"), F.col("buyer.lat"), F.col("buyer.lng"))
    lanes = (shipments.join(per_order, "order_id", "left").join(buyers, "customer_id", "left")
             .join(origins, "seller_id", "left")
             .select("seller_state", F.col("buyer.customer_state").alias("customer_state"), "freight", "days",
                     km.alias("km")))
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("km").alias("mean_km"),
        (cents_to_double(F.sum("freight")) / F.nullif(F.count("freight"), F.lit(0))).alias("mean_freight"),
        F.avg("days").alias("mean_days"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: in how many orders, and how much more often than by chance.

    The pairs of an order come from a join on the order, which never gathers
    an order's products in one value. Each product brings along in how many orders
    it is, as there are fewer of them than pairs. ``product_a`` comes first by code point.
    """
    baskets = items.select("order_id", "product_id").distinct()
    everything = baskets.select(F.count_distinct("order_id").cast("double")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("sold"))
    lines = baskets.join(sold, "product_id")
    first = lines.select("order_id", F.col("product_id").alias("product_a"), F.col("sold").alias("sold_a"))
    second = lines.select("order_id", F.col("product_id").alias("product_b"), F.col("sold").alias("sold_b"))
    pairs = (first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders"), F.max("sold_a").alias("sold_a"), F.max("sold_b").alias("sold_b")))
    return pairs.select("product_a", "product_b", "orders",
                        (F.col("orders") * everything / (F.col("sold_a") * F.col("sold_b"))).alias("lift"))


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of the review messages: reviews with it, low-scored ones, and how much it marks complaints.

    Words are runs of letters and digits of the normalised message and count
    once per review. ``lift`` compares the share of low scores among a word's
    reviews with that among all reviews that have a message.
    """
    written = reviews.where(F.col("review_comment_message").isNotNull())
    low = F.coalesce(F.col("review_score").isin(*LOW_SCORES), F.lit(False))
    share = written.select(F.avg(low.cast("int"))).scalar()
    words = F.regexp_extract_all(normalize_text("review_comment_message"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    counts = (written.select(low.alias("low"), F.explode(F.array_distinct(words)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")))
    return counts.select("word", "reviews", "low_reviews",
                         (F.col("low_reviews") / F.col("reviews") / F.nullif(share, F.lit(0.0))).alias("lift"))


def late_delivery_causes(late: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per late order and seller in it: whether the seller, the carrier or both made it late.

    ``late`` holds the late orders with their ``days_late`` (``reports.late_deliveries``).
    ``handover_delay`` is how many days after the seller's latest shipping limit the
    carrier took the order, negative if before. The seller alone is the cause if
    the order had been on time without that delay. A late order without items has
    one row without a seller.
    """
    days_late = late.groupBy("order_id").agg(F.max("days_late").alias("days_late"))
    handed_over = orders.where(F.col("delivered") == 1).groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("handed_over"))
    limits = items.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    delay = F.col("handover_delay")
    cause = (F.when(delay.isNull(), "unknown").when(delay <= 0, "carrier")
             .when(delay >= F.col("days_late"), "seller").otherwise("both"))
    return (days_late.join(handed_over, "order_id", "left").join(limits, "order_id", "left")
            .select("order_id", "seller_id", "days_late",
                    calendar_days_between("limit", "handed_over").alias("handover_delay"))
            .withColumn("cause", cause))
