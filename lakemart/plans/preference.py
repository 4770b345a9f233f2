"""Preferred categories and per-person profiles.

The mart lists every category an account bought; these plans answer the
question it was built for: one preferred category per account or person.

``allocated_category_spend`` splits each order's payment equally over its
items in whole millionths, so categories add up to what was paid (short by
less than a millionth per item). Every choice of one category is an
aggregate (``min`` over an ordering struct), never a window, so no group is
ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between, cents, cents_to_double, decimal_cents, wallclock_micros
from lakemart.operators.ranking import first_in_group, rank_key, top_n_per_group
from lakemart.plans.mart import MART_COLUMNS, as_of_column, order_facts

MICROS_PER_CENT = 10_000


def _paid_cents_by_order(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid_cents"))


def _product_category(products: DataFrame) -> DataFrame:
    # One category per product id (ids are unique in the catalogue).
    return products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))


def _floor_div(numerator, denominator):
    """Exact integer division rounding down, for a positive denominator."""
    exact = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)") / denominator
    return exact.cast("long")


def allocated_shares(orders: DataFrame, items: DataFrame, products: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Per (account, category): allocated spend in whole millionths (``allocated_micros``)."""
    eligible = items.select("order_id", "product_id").join(_product_category(products), "product_id")
    # Partitioning by order alone serves both the per-(order, category) count and
    # the per-order window below, so the item rows are shuffled once.
    per_category = eligible.repartition("order_id").groupBy("order_id", "product_category_name").agg(
        F.count(F.lit(1)).alias("items_in_category"))
    per_category = per_category.withColumn(
        "eligible_items", F.sum("items_in_category").over(Window.partitionBy("order_id")))
    order_accounts = (
        orders.select("order_id", "customer_id")
        .join(_paid_cents_by_order(payments), "order_id")
        .groupBy("order_id", "customer_id")
        .agg(F.max("paid_cents").alias("paid_cents"))
    )
    micros = F.col("paid_cents") * MICROS_PER_CENT
    share = _floor_div(micros, F.col("eligible_items"))
    combined = per_category.join(order_accounts, "order_id").withColumn(
        "share_micros", F.col("items_in_category") * share)
    return combined.groupBy("customer_id", "product_category_name").agg(
        F.sum("share_micros").alias("allocated_micros"))


def allocated_category_spend(orders: DataFrame, items: DataFrame, products: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Per (account, category): each order's payment split equally over its items.

    An order's eligible items are its item rows with a known product; each
    gets ``floor(paid_cents * 10000 / eligible_items)`` millionths, credited
    to every distinct account among the order's rows.
    """
    shares = allocated_shares(orders, items, products, payments)
    return shares.select("customer_id", "product_category_name",
                         (F.col("allocated_micros") / 1_000_000).alias("allocated"))


def _favorite(shares: DataFrame, key: str, out_name: str) -> DataFrame:
    """Largest allocation per key; NULL ranks last; ties to the first name by code point."""
    order = (rank_key(F.col("allocated_micros"), descending=True)
             + rank_key(F.col("product_category_name")))
    best = first_in_group(shares, [key], order, ["product_category_name", "allocated_micros"])
    return best.select(key, F.col("product_category_name").alias(out_name),
                       (F.col("allocated_micros") / 1_000_000).alias("allocated"))


def favorite_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """One preferred category per account: the one with the largest allocated spend."""
    return _favorite(allocated_shares(orders, items, products, payments), "customer_id", "favorite_category")


def mart_top_category(mart: DataFrame, spend: DataFrame) -> DataFrame:
    """The mart with one row per customer row: only the account's top category.

    The top category is the one with the largest ``valor_total`` of
    ``category_spend`` (NULL ranks last, ties to the first name by code
    point, a NULL name after every name).
    """
    order = (rank_key(decimal_cents("valor_total"), descending=True)
             + rank_key(F.col("product_category_name")))
    chosen = first_in_group(spend, ["customer_id"], order, ["product_category_name"])
    keep = mart.join(
        chosen,
        (mart["customer_id"] == chosen["customer_id"])
        & mart["categoria_mais_comprada"].eqNullSafe(chosen["product_category_name"]),
        "left_semi",
    )
    return keep.select(*MART_COLUMNS)


def customer_profile(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     products: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """One row per person (``customer_unique_id``) merging all their accounts.

    Persons appear when one of their accounts is in the mart. Orders are
    counted once per person however many rows or accounts carry them;
    spend sums each payment row once; delivery time averages distinct
    (order, days) pairs; the preferred category is the largest allocation
    summed over the accounts; state and city come from the account with the
    latest purchase (ties to the smallest account id), its smallest
    (state, city) pair with NULLs last.
    """
    accounts = customers.select("customer_unique_id", "customer_id").distinct()

    # Accounts that make the mart: a paid order and a category of a known product.
    facts = order_facts(orders, payments)
    paid_orders = facts.where(F.col("paid")).select("order_id", "customer_id")
    mart_accounts = (
        items.select("order_id", "product_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(paid_orders, "order_id")
        .select("customer_id")
        .distinct()
    )
    persons = accounts.join(mart_accounts, "customer_id", "left_semi").select("customer_unique_id").distinct()

    # Person x order rows, with each order's payment sum.
    delivered = F.col("delivered") == 1
    person_rows = (
        accounts.join(orders.select(
            "order_id", "customer_id",
            F.col("order_purchase_timestamp").alias("purchased_at"),
            F.when(delivered, calendar_days_between("order_purchase_timestamp",
                                                    "order_delivered_customer_date")).alias("days"),
        ), "customer_id")
        .join(payments.groupBy("order_id").agg(
            F.sum(decimal_cents("payment_value")).alias("paid_amount"),
            F.count(F.lit(1)).alias("payment_rows")), "order_id", "left")
    )
    distinct_days = person_rows.groupBy("customer_unique_id", "order_id", "days").agg(
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        F.max("paid_amount").alias("paid_amount"),
        F.max(F.col("payment_rows").isNotNull()).alias("paid"),
    )
    per_order = distinct_days.groupBy("customer_unique_id", "order_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.max("paid_amount").alias("paid_amount"),
        F.max("paid").alias("paid"),
        F.sum("days").alias("days_sum"),
        F.count("days").alias("days_n"),
    )
    days_n = F.sum("days_n")
    last = F.max("last_purchase")
    totals = per_order.groupBy("customer_unique_id").agg(
        F.sum(F.col("paid").cast("long")).alias("total_pedidos"),
        cents_to_double(F.sum(F.when(F.col("paid"), F.col("paid_amount")))).alias("total_gasto"),
        F.min("first_purchase").alias("data_primeira_compra"),
        last.alias("data_ultima_compra"),
        calendar_days_between(last, as_of_column(as_of)).alias("dias_desde_ultima_compra"),
        F.when(days_n > 0, F.sum("days_sum") / days_n).alias("avg_delivery_time"),
    )

    # Preferred category over the allocations summed across the person's accounts.
    person_shares = (
        allocated_shares(orders, items, products, payments)
        .join(accounts, "customer_id")
        .groupBy("customer_unique_id", "product_category_name")
        .agg(F.sum("allocated_micros").alias("allocated_micros"))
    )
    favorite = _favorite(person_shares, "customer_unique_id", "categoria_mais_comprada").drop("allocated")

    # Home: the account with the latest purchase, then its smallest (state, city).
    account_last = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last_purchase"))
    ranked_accounts = accounts.join(account_last, "customer_id", "left")
    home_account = first_in_group(
        ranked_accounts, ["customer_unique_id"],
        rank_key(wallclock_micros("last_purchase"), descending=True), ["customer_id"])
    home = first_in_group(
        customers.join(home_account, ["customer_unique_id", "customer_id"], "left_semi"),
        ["customer_unique_id"],
        rank_key(F.col("customer_state")) + rank_key(F.col("customer_city")),
        ["customer_state", "customer_city"],
    ).select("customer_unique_id", F.col("customer_state").alias("estado_cliente"),
             F.col("customer_city").alias("cidade_cliente"))

    return (
        persons.join(home, "customer_unique_id", "left")
        .join(totals, "customer_unique_id", "left")
        .join(favorite, "customer_unique_id", "left")
        .select("customer_unique_id", "estado_cliente", "cidade_cliente", "total_pedidos", "total_gasto",
                "data_primeira_compra", "data_ultima_compra", "dias_desde_ultima_compra",
                "avg_delivery_time", "categoria_mais_comprada")
    )


def top_customers(profile: DataFrame, state: str = "SP", n: int = 10) -> DataFrame:
    """The ``n`` distinct people spending most in one state (exact text match).

    Ordered by spend descending with NULLs last, then person id.
    """
    return (
        profile.where(F.col("estado_cliente") == state)
        .orderBy(F.desc_nulls_last("total_gasto"), F.asc("customer_unique_id"))
        .limit(n)
        .select("customer_unique_id", "total_gasto", "categoria_mais_comprada")
    )


def top_customers_by_state(profile: DataFrame, n: int = 10) -> DataFrame:
    """``top_customers`` for every non-NULL state, numbered by ``position``."""
    order = [F.desc_nulls_last("total_gasto"), F.asc("customer_unique_id")]
    ranked = top_n_per_group(profile.where(F.col("estado_cliente").isNotNull()), ["estado_cliente"], order, n)
    return ranked.select("estado_cliente", "position", "customer_unique_id", "total_gasto",
                         "categoria_mais_comprada")


def category_totals_english(allocated: DataFrame, translation: DataFrame) -> DataFrame:
    """Per category: allocated spend, buying accounts and its English name.

    ``allocated`` is the output of ``allocated_shares``. The English name is
    the smallest non-NULL one among translation rows with the same cleaned
    Portuguese name; categories without one keep a NULL name.
    """
    totals = allocated.groupBy("product_category_name").agg(
        F.count_distinct("customer_id").alias("accounts"),
        (F.sum("allocated_micros") / 1_000_000).alias("allocated"),
    )
    names = translation.where(F.col("product_category_name").isNotNull()).groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    return totals.join(names, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "accounts", "allocated")
