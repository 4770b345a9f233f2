"""Anonymous orders, suggestions and causes of late deliveries over small made-up tables."""

from collections import defaultdict

from lakemart import jobs
from lakemart.plans import analysis, publication, recommendations
from lakemart.plans.silver import SilverTables
from lakemart.sources.raw import RawTables
from tests.conftest import data_dir


def split(group, length, k):
    """``(area, rows)`` of a group of (zip, buyer, ...) rows, split as long as each part has k buyers."""
    parts = defaultdict(list)
    for row in group:
        parts[row[0][:length + 1]].append(row)
    if length == 5 or min(len({row[1] for row in part}) for part in parts.values()) < k:
        return [(group[0][0][:length], group)]
    return [found for part in parts.values() for found in split(part, length + 1, k)]


def test_orders_are_published_in_the_smallest_safe_areas(spark):
    s = SilverTables(RawTables(spark, data_dir()))
    months = defaultdict(list)
    for r in publication.buyers_of_orders(s.orders, s.customers).collect():
        months[r.purchase_month].append((r.zip, r.buyer, r.delivery_days))
    for k in (3, 10):
        expected = [(month, area, row[2]) for month, rows in months.items() if len({row[1] for row in rows}) >= k
                    for area, part in split(rows, 0, k) for row in part]
        published = publication.anonymised_orders(s.orders, s.customers, s.payments, k)
        assert published.columns == ["purchase_month", "area", "delivery_days", "paid"]
        key = lambda row: (row[0], row[1], row[2] is None, row[2] or 0)
        assert sorted((tuple(r)[:3] for r in published.collect()), key=key) == sorted(expected, key=key)
        assert any(area for _, area, _ in expected)


def test_causes_of_late_deliveries(spark):
    late = spark.createDataFrame([("a", 3), ("a", 5), ("b", 2), ("c", 4), ("d", 1)], "order_id string, days_late long")
    orders = spark.sql("""SELECT order_id, delivered, timestamp(taken) AS order_delivered_carrier_date FROM VALUES
        ('a', 1, '2024-01-10 00:01:00'), ('a', 0, '2024-01-01 00:00:00'), ('a', 1, '2024-01-12 00:00:00'),
        ('b', 1, '2024-01-10 09:00:00'), ('c', 1, NULL), ('d', 1, '2024-01-02 00:00:00') AS t(order_id, delivered, taken)""")
    items = spark.sql("""SELECT order_id, seller_id, timestamp(due) AS shipping_limit_date FROM VALUES
        ('a', 'early', '2024-01-11 00:00:00'), ('a', 'slow', '2024-01-08 23:59:00'), ('a', 'slow', '2024-01-02 00:00:00'),
        ('b', 'slow', '2024-01-08 00:00:00'), ('c', 'early', '2024-01-08 00:00:00') AS t(order_id, seller_id, due)""")
    found = {tuple(r) for r in analysis.late_delivery_causes(late, orders, items).collect()}
    assert found == {("a", "early", 5, -1, "carrier"), ("a", "slow", 5, 2, "both"), ("b", "slow", 2, 2, "seller"),
                     ("c", "early", 4, None, "unknown"), ("d", None, 1, None, "unknown")}


def test_many_partners_of_a_bestseller_leave_the_best_ten(spark):
    """A buyer of the bestseller and its 12 strongest partners is offered the next ones."""
    partners = [f"p{i:02d}" for i in range(40)]
    items = [(f"o{i}-{n}", product) for i, partner in enumerate(partners) for n in range(40 - i)
             for product in ("best", partner)]
    items = spark.createDataFrame(items, "order_id string, product_id string")
    bought = spark.createDataFrame([("fan", p) for p in ["best", *partners[:12]]] + [("new", "best"), ("odd", "p39")],
                                   "customer_unique_id string, product_id string")
    found = defaultdict(list)
    pairs = analysis.products_bought_together(items)
    for r in recommendations.product_recommendations(bought, items, pairs).orderBy("rank").collect():
        found[r.customer_unique_id].append((r.product_id, r.strength, r.because_of))
    assert found == {"fan": [(p, 40 - i, "best") for i, p in enumerate(partners)][12:22],
                     "new": [(p, 40 - i, "best") for i, p in enumerate(partners)][:10], "odd": [("best", 1, "p39")]}


def test_nobody_is_offered_what_they_have(spark):
    s = SilverTables(RawTables(spark, data_dir("sf0.001")))
    offered = jobs.product_recommendations(spark, data_dir("sf0.001"))
    bought = recommendations.bought_products(s.customers, s.orders, s.items)
    assert offered.count() > 0
    assert offered.join(bought, ["customer_unique_id", "product_id"]).count() == 0
