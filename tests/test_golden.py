"""The hand-worked marketplace end to end: silver, mart, question, preferences."""

import pytest

from lakemart.plans import mart, preference, silver
from tests import golden


@pytest.fixture(scope="module")
def silver_tables(spark):
    raw = golden.frames(spark)
    return dict(
        customers=silver.silver_customers(raw["customers"]),
        orders=silver.silver_orders(raw["orders"]),
        items=silver.silver_order_items(raw["items"]),
        payments=silver.silver_payments(raw["payments"]),
        products=silver.silver_products(raw["products"]),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def test_silver_counts(silver_tables):
    counts = {k: v.count() for k, v in silver_tables.items()}
    assert counts == dict(customers=9, orders=10, items=11, payments=10, products=3)


def test_customer_sales_mart(silver_tables):
    s = silver_tables
    got = mart.customer_sales_mart(s["customers"], s["orders"], s["items"], s["products"], s["payments"],
                                   golden.AS_OF)
    assert list(got.columns) == list(mart.MART_COLUMNS)
    assert sorted(rows(got), key=sort_key) == sorted(golden.EXPECTED_MART, key=sort_key)


def test_top_spenders_order(silver_tables):
    s = silver_tables
    m = mart.customer_sales_mart(s["customers"], s["orders"], s["items"], s["products"], s["payments"],
                                 golden.AS_OF)
    assert rows(mart.top_spenders(m, "SP", 10)) == golden.EXPECTED_TOP_SPENDERS


def test_category_spend_and_allocation(silver_tables):
    s = silver_tables
    spend = mart.category_spend(s["orders"], s["items"], s["products"], s["payments"])
    alloc = preference.allocated_category_spend(s["orders"], s["items"], s["products"], s["payments"])
    cond = ((spend["customer_id"] == alloc["customer_id"])
            & spend["product_category_name"].eqNullSafe(alloc["product_category_name"]))
    joined = spend.join(alloc, cond, "full")
    got = rows(joined.select(spend["customer_id"], spend["product_category_name"], "valor_total", "allocated"))
    assert sorted(got, key=sort_key) == sorted(golden.EXPECTED_SPEND, key=sort_key)
    assert sorted(rows(mart.customer_categories(spend)), key=sort_key) == sorted(rows(spend), key=sort_key)


def test_favorite_category_picks_allocation_and_breaks_ties(silver_tables):
    s = silver_tables
    fav = dict((r[0], r[1]) for r in rows(preference.favorite_category(
        s["orders"], s["items"], s["products"], s["payments"])))
    assert fav["c1"] == "eletronicos"
    assert fav["c4"] == "eletronicos"
    assert fav["c2"] is None


def test_mart_top_category_keeps_one_row_per_customer_row(silver_tables):
    s = silver_tables
    m = mart.customer_sales_mart(s["customers"], s["orders"], s["items"], s["products"], s["payments"],
                                 golden.AS_OF)
    spend = mart.category_spend(s["orders"], s["items"], s["products"], s["payments"])
    got = {(r[1], r[10]) for r in rows(preference.mart_top_category(m, spend))}
    assert got == {("c1", "moveis"), ("c2", None), ("c3", "moveis"), ("c4", "eletronicos"),
                   ("c7", "eletronicos"), ("c8", "eletronicos")}


def test_profile_and_top_customers(silver_tables):
    s = silver_tables
    profile = preference.customer_profile(s["customers"], s["orders"], s["items"], s["products"],
                                          s["payments"], golden.AS_OF)
    by_person = {r[0]: r for r in rows(profile)}
    assert set(by_person) == {"u1", "u2", "u4", "u7", "u8"}
    u1 = by_person["u1"]
    assert u1[1:3] == ("SP", "campinas")
    assert u1[3:5] == (3, 330.0)
    assert rows(preference.top_customers(profile, "SP", 10)) == golden.EXPECTED_TOP_CUSTOMERS


def test_results_do_not_depend_on_partitioning(spark, silver_tables):
    s = silver_tables

    def build(n):
        return mart.customer_sales_mart(*(s[k].repartition(n) for k in
                                          ("customers", "orders", "items", "products", "payments")),
                                        golden.AS_OF)

    assert sorted(rows(build(1)), key=sort_key) == sorted(rows(build(7)), key=sort_key)


def test_rows_without_order_id_count_only_for_dates_and_delivery(spark, silver_tables):
    s = silver_tables
    # A made-up order row that lost its id: delivered three days after a later purchase.
    extra = spark.createDataFrame(
        [(None, "c1", "delivered", "2018-03-15 10:00:00", None, None, "2018-03-18 09:00:00", "2018-03-30 00:00:00")],
        golden.ORDERS_SCHEMA)
    orders = s["orders"].unionByName(silver.silver_orders(extra))
    got = mart.customer_sales_mart(s["customers"], orders, s["items"], s["products"], s["payments"], golden.AS_OF)
    c1 = {tuple(r) for r in got.where("customer_id = 'c1'").select(
        "total_pedidos", "total_gasto", "data_ultima_compra", "dias_desde_ultima_compra", "avg_delivery_time")
        .collect()}
    assert c1 == {(2, 250.0, golden.ts("2018-03-15 10:00:00"), 17, 8 / 3)}
    assert got.count() == len(golden.EXPECTED_MART)
