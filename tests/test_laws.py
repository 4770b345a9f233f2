"""Laws the answers must keep, checked on the sf0.01 exports."""

from pyspark.sql import functions as F

from lakemart import jobs
from lakemart.plans import preference
from lakemart.plans.silver import SilverTables
from lakemart.sources.raw import RawTables
from tests.conftest import data_dir


def test_mart_top_category_keeps_each_customer_row_once(spark):
    sf = data_dir("sf0.01")
    kept = jobs.mart_top_category(spark, sf)
    mart_accounts = jobs.customer_sales_mart(spark, sf).select("customer_id").distinct()
    customers = SilverTables(RawTables(spark, sf)).customers
    assert kept.count() == customers.join(mart_accounts, "customer_id", "left_semi").count()


def test_top_customers_equal_the_state_slice_of_the_per_state_ranking(spark):
    sf = data_dir("sf0.01")
    top = [tuple(r) for r in jobs.top_customers(spark, sf).collect()]
    ranked = (jobs.top_customers_by_state(spark, sf).where("estado_cliente = 'SP'").orderBy("position")
              .select("customer_unique_id", "total_gasto", "categoria_mais_comprada"))
    assert top == [tuple(r) for r in ranked.collect()]


def test_allocations_add_up_to_what_was_paid(spark):
    sf = data_dir("sf0.01")
    s = SilverTables(RawTables(spark, sf))
    shares = preference.allocated_shares(s.orders, s.items, s.products, s.payments)
    allocated = shares.agg(F.sum("allocated_micros")).first()[0]
    # Every paid order with an eligible item, once per distinct account among its rows.
    eligible_orders = s.items.join(s.products.select("product_id"), "product_id", "left_semi").select("order_id")
    accounts = s.orders.select("order_id", "customer_id").distinct().join(eligible_orders.distinct(), "order_id",
                                                                           "left_semi")
    paid = s.payments.groupBy("order_id").agg(F.sum((F.col("payment_value").cast("decimal(18,2)") * 100)
                                                     .cast("long")).alias("cents"))
    expected_micros = accounts.join(paid, "order_id").agg(F.sum(F.col("cents") * 10_000)).first()[0]
    items = eligible_orders.count()
    assert expected_micros - items * 2 <= allocated <= expected_micros


def test_profile_has_one_row_per_person_of_the_mart(spark):
    sf = data_dir("sf0.01")
    profile = jobs.customer_profile(spark, sf)
    mart_persons = jobs.customer_sales_mart(spark, sf).select("customer_unique_id").distinct()
    assert profile.count() == profile.select("customer_unique_id").distinct().count() == mart_persons.count()


def test_favorite_category_gives_each_account_its_largest_allocation(spark):
    sf = data_dir("sf0.01")
    favorite = jobs.favorite_category(spark, sf)
    allocated = jobs.allocated_category_spend(spark, sf)
    best = allocated.groupBy("customer_id").agg(F.max("allocated").alias("best"))
    joined = favorite.join(best, "customer_id", "full")
    assert joined.where(F.col("allocated").isNull() != F.col("best").isNull()).count() == 0
    assert joined.where(F.col("allocated") != F.col("best")).count() == 0
    assert favorite.count() == favorite.select("customer_id").distinct().count() == best.count()
