"""The gold customer sales mart and the per-account metrics it is built from.

Grain of the mart: one row per (silver customer row, category bought by its
``customer_id``). An account with k categories gets k rows that repeat the
same totals; that is the mart as the project defines it. The preferred
category per account or per person is computed in ``plans.preference``.

Plan shape. Payments are summed per order first (exact decimals), so no
order is ever expanded into items x payments. Order rows are joined to those
sums on ``order_id`` and aggregated per ``(order_id, customer_id)``; that
aggregate reuses the join's partitioning, so it adds no shuffle. Every
per-account metric then comes from one ``groupBy("customer_id")`` with a
map-side partial step, which is also what keeps a very busy account from
overloading one task. Items join products on ``product_id`` (adaptive
execution splits a partition that one popular product makes skewed) and then
the order-level facts on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between, cents_to_double, decimal_cents

MART_COLUMNS = (
    "customer_unique_id",
    "customer_id",
    "estado_cliente",
    "cidade_cliente",
    "total_pedidos",
    "total_gasto",
    "data_primeira_compra",
    "data_ultima_compra",
    "dias_desde_ultima_compra",
    "avg_delivery_time",
    "categoria_mais_comprada",
)


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The reference date for recency: a given date, else the run date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Per ``order_id``: exact sum of payment values and number of payment rows.

    ``paid_amount`` skips NULL values and is NULL when every value is NULL;
    ``payment_rows`` counts rows, so an order whose only payment value is
    NULL still counts as paid.
    """
    return payments.groupBy("order_id").agg(
        F.sum(decimal_cents("payment_value")).alias("paid_amount"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def _order_rows(orders: DataFrame) -> DataFrame:
    delivered = F.col("delivered") == 1
    return orders.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        delivered.alias("is_delivered"),
        F.when(delivered, calendar_days_between("order_purchase_timestamp",
                                                "order_delivered_customer_date")).alias("delivery_days"),
    )


def order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per ``(order_id, customer_id)`` of the silver order rows.

    Columns: ``order_rows`` (surviving silver rows), ``paid`` (the order has
    a payment row), ``paid_amount`` (the order's payment sum),
    ``pair_spend`` (payment sum times order rows: what pairing every order
    row with every payment row adds up to), first and last purchase, and the
    sum and count of delivery days over delivered rows.
    """
    joined = _order_rows(orders).join(payments_by_order(payments), "order_id", "left")
    return joined.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.max(F.col("payment_rows").isNotNull()).alias("paid"),
        F.max("paid_amount").alias("paid_amount"),
        F.sum("paid_amount").alias("pair_spend"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        F.sum("delivery_days").alias("delivery_days_sum"),
        F.count("delivery_days").alias("delivery_days_n"),
        F.sum(F.col("is_delivered").cast("long")).alias("delivered_rows"),
    )


def unpaid_order_facts(orders: DataFrame, amount_type) -> DataFrame:
    """``order_facts`` of order rows known to have no payment (such as rows without an order id)."""
    return _order_rows(orders).groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.lit(False).alias("paid"),
        F.lit(None).cast(amount_type).alias("paid_amount"),
        F.lit(None).cast(amount_type).alias("pair_spend"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        F.sum("delivery_days").alias("delivery_days_sum"),
        F.count("delivery_days").alias("delivery_days_n"),
        F.sum(F.col("is_delivered").cast("long")).alias("delivered_rows"),
    )


def account_metrics(facts: DataFrame, as_of=None) -> DataFrame:
    """Every per-account metric of the mart from one aggregate over order facts."""
    days_n = F.sum("delivery_days_n")
    last = F.max("last_purchase")
    return facts.groupBy("customer_id").agg(
        F.sum(F.col("paid").cast("long")).alias("total_pedidos"),
        cents_to_double(F.sum("pair_spend")).alias("total_gasto"),
        F.min("first_purchase").alias("data_primeira_compra"),
        last.alias("data_ultima_compra"),
        calendar_days_between(last, as_of_column(as_of)).alias("dias_desde_ultima_compra"),
        F.when(days_n > 0, F.sum("delivery_days_sum") / days_n).alias("avg_delivery_time"),
        F.sum("delivered_rows").alias("delivered_rows"),
    )


def customer_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per account: paid orders and the sum over every (order row, payment row) pair.

    Orders without a payment row drop out; an order with two surviving
    order rows pairs twice. Money is summed exactly, returned as double.
    """
    joined = orders.select("order_id", "customer_id").join(payments_by_order(payments), "order_id")
    per_order = joined.groupBy("order_id", "customer_id").agg(F.sum("paid_amount").alias("pair_spend"))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_pedidos"),
        cents_to_double(F.sum("pair_spend")).alias("total_gasto"),
    )


def purchase_recency(orders: DataFrame, as_of=None) -> DataFrame:
    """Per account: first and last purchase, and calendar days since the last one."""
    last = F.max("order_purchase_timestamp")
    return orders.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("data_primeira_compra"),
        last.alias("data_ultima_compra"),
        calendar_days_between(last, as_of_column(as_of)).alias("dias_desde_ultima_compra"),
    )


def avg_delivery_days(orders: DataFrame) -> DataFrame:
    """Per account with a delivered row: mean calendar days purchase to delivery.

    Rows whose days are NULL (an unparsed date) are skipped; an account
    whose delivered rows all lack days gets NULL.
    """
    delivered = _order_rows(orders).where(F.col("is_delivered"))
    return delivered.groupBy("customer_id").agg(F.avg("delivery_days").alias("avg_delivery_time"))


def _item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    # Inner join keeps every matching (item row, product row) combination.
    return items.select("order_id", "product_id").join(
        products.select("product_id", "product_category_name"), "product_id")


def category_spend(orders: DataFrame, items: DataFrame, products: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """Per (account, category): payments summed over every item x payment combination.

    Each item is credited with its order's whole payment (and once per
    surviving order row), as the mart's category step defines it. The sum is
    taken per order first and multiplied out, instead of materialising the
    combinations. A NULL category is its own group.
    """
    paid = order_facts(orders, payments).where(F.col("paid")).select("order_id", "customer_id", "pair_spend")
    combos = _item_categories(items, products).join(paid, "order_id")
    return combos.groupBy("customer_id", "product_category_name").agg(
        cents_to_double(F.sum("pair_spend")).alias("valor_total"))


def customer_categories(spend: DataFrame) -> DataFrame:
    """Regroup category spend on the same keys and take the largest total.

    The groups are unchanged, so every category an account bought stays
    with its total; no single preferred category is chosen here.
    """
    return spend.groupBy("customer_id", "product_category_name").agg(
        F.max("valor_total").alias("valor_total"))


def customer_sales_mart(customers: DataFrame, orders: DataFrame, items: DataFrame,
                        products: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """The gold mart: silver customer rows x the categories their account bought.

    Only accounts with a paid order and at least one bought category of a
    known product appear. ``avg_delivery_time`` is NULL for accounts without
    a delivered order row.
    """
    # Rows without an order id can match no payment or item; they only count
    # for purchase dates and delivery time. Keeping them apart gives the two
    # uses of the per-order facts identical inputs, so Spark shares the
    # shuffles of the order rows between them.
    facts = order_facts(orders.where(F.col("order_id").isNotNull()), payments)
    unkeyed = unpaid_order_facts(orders.where(F.col("order_id").isNull()), facts.schema["paid_amount"].dataType)
    metrics = (account_metrics(facts.unionByName(unkeyed), as_of)
               .where(F.col("total_pedidos") > 0).drop("delivered_rows"))
    categories = (
        _item_categories(items, products)
        .join(facts.where(F.col("paid")).select("order_id", "customer_id"), "order_id")
        .select("customer_id", F.col("product_category_name").alias("categoria_mais_comprada"))
        .distinct()
    )
    accounts = customers.select(
        "customer_unique_id",
        "customer_id",
        F.col("customer_state").alias("estado_cliente"),
        F.col("customer_city").alias("cidade_cliente"),
    )
    return accounts.join(metrics, "customer_id").join(categories, "customer_id").select(*MART_COLUMNS)


def top_spenders(mart: DataFrame, state: str = "SP", n: int = 10) -> DataFrame:
    """The ``n`` biggest-spending mart rows of one state (exact text match).

    Ordered by spend descending with NULLs first, then person id, then
    category with NULLs last. One person may fill several rows.
    """
    return (
        mart.where(F.col("estado_cliente") == state)
        .orderBy(F.desc_nulls_first("total_gasto"), F.asc("customer_unique_id"),
                 F.asc_nulls_last("categoria_mais_comprada"))
        .limit(n)
        .select("customer_unique_id", "total_gasto", "categoria_mais_comprada")
    )


def top_spenders_by_state(mart: DataFrame, n: int = 10) -> DataFrame:
    """``top_spenders`` for every non-NULL state at once, numbered by ``position``."""
    from lakemart.operators.ranking import top_n_per_group

    order = [F.desc_nulls_first("total_gasto"), F.asc("customer_unique_id"),
             F.asc_nulls_last("categoria_mais_comprada")]
    ranked = top_n_per_group(mart.where(F.col("estado_cliente").isNotNull()), ["estado_cliente"], order, n)
    return ranked.select("estado_cliente", "position", "customer_unique_id", "total_gasto",
                         "categoria_mais_comprada")


def state_summary(mart: DataFrame) -> DataFrame:
    """Per state: rows, accounts, people, and spend counted once per account.

    Each distinct count is taken over distinct keys first (one row per
    state and account, one per state and person), so no row is expanded.
    """
    per_account = mart.groupBy("estado_cliente", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("total_gasto").alias("total_gasto"))
    accounts = per_account.groupBy("estado_cliente").agg(
        F.sum("rows").alias("mart_rows"),
        F.count(F.lit(1)).alias("accounts"),
        cents_to_double(F.sum(decimal_cents("total_gasto"))).alias("total_spend"))
    persons = (mart.select("estado_cliente", "customer_unique_id").distinct()
               .groupBy("estado_cliente").agg(F.count(F.lit(1)).alias("persons")))
    joined = accounts.join(persons, accounts["estado_cliente"].eqNullSafe(persons["estado_cliente"]))
    return joined.select(accounts["estado_cliente"], "mart_rows", "accounts", "persons", "total_spend")
