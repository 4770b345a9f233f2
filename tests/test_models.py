"""Models: held-out accuracy on built rows, training isolation, and k-means fixed points.

All orders, reviews and people here are made up for the tests.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.models import late_delivery, review_score, segments
from lakemart.plans import silver

ORDERS_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                 "order_approved_at string, order_delivered_carrier_date string, "
                 "order_delivered_customer_date string, order_estimated_delivery_date string")
CUSTOMERS_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
                    "customer_city string, customer_state string")
ITEMS_SCHEMA = ("order_id string, order_item_id bigint, product_id string, seller_id string, "
                "shipping_limit_date string, price double, freight_value double")
PRODUCTS_SCHEMA = ("product_id string, product_category_name string, product_name_length bigint, "
                   "product_description_length bigint, product_photos_qty bigint, product_weight_g double, "
                   "product_length_cm double, product_height_cm double, product_width_cm double")
SELLERS_SCHEMA = "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
PAYMENTS_SCHEMA = ("order_id string, payment_sequential bigint, payment_type string, "
                   "payment_installments bigint, payment_value double")
REVIEWS_SCHEMA = ("review_id string, order_id string, review_score bigint, review_comment_title string, "
                  "review_comment_message string, review_creation_date string, review_answer_timestamp string")


def fmt(t):
    return t.strftime("%Y-%m-%d %H:%M:%S")


def built_marketplace(spark, n=1200, seed=3):
    """Orders whose lateness follows the promised delivery time, plus odd rows."""
    rnd = random.Random(seed)
    orders, items, payments, reviews = [], [], [], []
    start = dt.datetime(2022, 1, 1)
    for i in range(n):
        oid = f"{i:031x}{'0123456789abcdef'[i % 16]}"
        bought = start + dt.timedelta(hours=7 * i)
        promised = rnd.randint(8, 45)
        late = rnd.random() < (0.7 if promised < 15 else 0.05)
        taken = promised + rnd.randint(1, 10) if late else promised - rnd.randint(1, 6)
        delivered = None if i % 40 == 0 else fmt(bought + dt.timedelta(days=taken))
        orders.append((oid, f"c{i % 300}", "delivered", fmt(bought), None, None, delivered,
                       fmt(bought + dt.timedelta(days=promised))))
        items.append((oid, 1, f"p{i % 7}", f"s{i % 5}", fmt(bought), 10.0 + i % 13, 5.0))
        payments.append((oid, 1, "boleto", 1, 15.0 + i % 13))
        score = (1 if late else 5) if rnd.random() < 0.9 else rnd.randint(1, 5)
        reviews.append((f"r{i}", oid, score, None, None, fmt(bought), None))
    # Odd rows: a repeated order row, an unparseable delivery date, an order without items.
    orders.append(orders[1])
    orders.append(("x" * 31 + "e", "c1", "delivered", "2022-05-01 10:00:00", None, None, "not a date",
                   "2022-05-20 00:00:00"))
    orders.append(("y" * 31 + "f", "c2", "delivered", "2022-05-02 10:00:00", None, None, "2022-05-09 10:00:00",
                   "2022-05-20 00:00:00"))
    customers = [(f"c{j}", f"u{j}", 1000 + j, "Sao Paulo", "SP" if j % 3 else " rj") for j in range(300)]
    customers.append(("c1", "u1", None, None, None))
    products = [(f"p{j}", f"cat{j % 3}", 10, 100, 1, 100.0 * j, 10.0, 10.0, 10.0) for j in range(7)]
    sellers = [(f"s{j}", 1000 + j, "Campinas", "SP") for j in range(5)]
    return dict(
        orders=silver.silver_orders(spark.createDataFrame(orders, ORDERS_SCHEMA)),
        customers=silver.silver_customers(spark.createDataFrame(customers, CUSTOMERS_SCHEMA)),
        items=silver.silver_order_items(spark.createDataFrame(items, ITEMS_SCHEMA)),
        products=silver.silver_products(spark.createDataFrame(products, PRODUCTS_SCHEMA)),
        sellers=silver.silver_sellers(spark.createDataFrame(sellers, SELLERS_SCHEMA)),
        payments=silver.silver_payments(spark.createDataFrame(payments, PAYMENTS_SCHEMA)),
        reviews=silver.silver_reviews(spark.createDataFrame(reviews, REVIEWS_SCHEMA)),
    )


def holdout():
    return F.substring(F.col("order_id"), -1, 1).isin("e", "f")


def score_late(m):
    return late_delivery.late_delivery_model(m["orders"], m["customers"], m["items"], m["products"],
                                             m["sellers"], m["payments"], holdout())


@pytest.fixture(scope="module")
def market(spark):
    return built_marketplace(spark)


def test_late_delivery_scores_only_test_orders_and_ranks_well(market):
    scores = score_late(market)
    population = late_delivery.late_delivery_population(market["orders"])
    test_ids = {r.order_id for r in population.where(holdout()).collect()}
    got = {r.order_id: r.p_late for r in scores.collect()}
    assert set(got) == test_ids
    assert all(0.0 <= p <= 1.0 for p in got.values())
    assert late_delivery.roc_auc(scores, population) >= 0.75


def test_late_delivery_ignores_test_labels(spark, market):
    flipped = market["orders"].withColumn(
        "order_delivered_customer_date",
        F.when(holdout() & F.col("order_delivered_customer_date").isNotNull(),
               F.col("order_estimated_delivery_date") + F.expr("INTERVAL 30 DAYS"))
        .otherwise(F.col("order_delivered_customer_date")))
    first = {r.order_id: r.p_late for r in score_late(market).collect()}
    second = {r.order_id: r.p_late for r in score_late(dict(market, orders=flipped)).collect()}
    assert first.keys() == second.keys()
    assert max(abs(first[k] - second[k]) for k in first) < 1e-9


def test_review_score_beats_the_mean_on_held_out_reviews(market):
    scored = review_score.review_score_model(market["reviews"], market["orders"], market["items"],
                                             market["products"])
    assert scored.count() == market["reviews"].select("review_id", "order_id").distinct().count()
    assert scored.where((F.col("predicted_score") < 1) | (F.col("predicted_score") > 5)).count() == 0
    model_rmse, baseline = review_score.held_out_rmse(scored)
    assert model_rmse < 0.8 * baseline


def test_rfm_segments_are_a_kmeans_fixed_point(spark):
    rnd = random.Random(5)
    people = []
    for i, (rec, freq, spend) in enumerate([(30, 6, 2000.0), (400, 1, 50.0), (900, 2, 300.0)] * 40):
        people.append((f"u{i}", rec + rnd.randint(-10, 10), freq + rnd.randint(0, 1), spend * rnd.uniform(0.8, 1.2)))
    people += [("odd_null_spend", 100, 1, None), ("odd_null_orders", 50, None, 10.0)]
    profile = spark.createDataFrame(people, "customer_unique_id string, dias_desde_ultima_compra long, "
                                            "total_pedidos long, total_gasto double")
    out = segments.rfm_segments(profile, k=3, seed=3)
    rows = out.orderBy("customer_unique_id").collect()
    assert len(rows) == len(people) and {r.segment for r in rows} == {1, 2, 3}
    x = np.array([[r.recency, np.log1p(r.frequency), np.log1p(r.monetary)] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in rows])
    centres = {s: z[labels == s].mean(axis=0) for s in (1, 2, 3)}
    nearest = [min(centres, key=lambda s: float(((p - centres[s]) ** 2).sum())) for p in z]
    assert list(nearest) == list(labels)
    # Segment 1 is the most valuable: most recent, most frequent, highest spend.
    best = [r for r in rows if r.segment == 1]
    assert np.mean([r.monetary for r in best]) > np.mean([r.monetary for r in rows])


def test_late_delivery_job_ranks_held_out_exports(spark):
    from lakemart import jobs
    from lakemart.plans.silver import SilverTables
    from lakemart.sources.raw import RawTables
    from tests.conftest import data_dir

    sf = data_dir("sf0.01")
    scores = jobs.late_delivery_model(spark, sf)
    population = late_delivery.late_delivery_population(SilverTables(RawTables(spark, sf)).orders)
    test_orders = population.where(holdout())
    assert scores.count() == test_orders.count()
    assert late_delivery.roc_auc(scores, population) >= 0.75


def test_review_score_job_beats_the_mean_on_exports(spark):
    from lakemart import jobs
    from tests.conftest import data_dir

    model_rmse, baseline = review_score.held_out_rmse(jobs.review_score_model(spark, data_dir("sf0.01")))
    assert model_rmse < baseline
