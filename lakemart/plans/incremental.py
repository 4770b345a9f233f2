"""Incremental warehouse refresh: apply a later batch of raw rows without a rebuild.

A batch holds new raw rows for any of the five tables the mart reads
(customers, orders, items, payments, products). Applying it gives exactly
the tables a full rebuild over all rows seen so far would give:

* **Silver.** A silver table is the distinct set of row-wise cleaned raw
  rows, so the silver table of old plus new rows is the stored silver table
  plus the cleaned batch rows it does not yet hold (``EXCEPT DISTINCT``,
  which compares NULLs as equal). Only those rows are appended; the stored
  rows are never rewritten.
* **Gold.** Every mart row of an account depends only on that account's
  customer rows, its orders, the items and payments of those orders and the
  products of those items. The accounts a batch can change are found from
  the batch's keys; their mart rows are recomputed from the new silver
  tables and swapped in for their old rows. The mart is then replaced as one
  new version.

Stored rows that the batch does not concern are told by marks of its keys (see
``operators.selecting``): the large tables are only scanned, and what is shuffled
grows with the batch and the accounts it touches.

Both steps go through the versioned table store, so between and during
batches readers see the previous or the new tables whole. The mart records
the silver versions and the reference date it was built from. The touched
accounts are those of all silver rows appended since then, so rows of an earlier
batch that stopped before its mart are caught up on by whichever batch runs
next, and re-applying a batch writes nothing at all. With another reference
date, the recency of untouched accounts is counted anew from their last purchase.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import calendar_days_between
from lakemart.operators.selecting import split_by_keys
from lakemart.plans.mart import MART_COLUMNS, as_of_column, customer_sales_mart
from lakemart.plans.refresh import MART_SOURCE_TABLES, MART_TABLE, mart_sources
from lakemart.plans.silver import recipe_for
from lakemart.sources.store import TableStore

MART_SOURCES = MART_SOURCE_TABLES
KEYS = {"shoppers": "customer_id", "shop_orders": "order_id", "order_lines": "order_id",
        "order_payments": "order_id", "catalog_products": "product_id"}


def new_silver_rows(stored: DataFrame, raw_batch: DataFrame, table_name: str) -> DataFrame:
    """Cleaned batch rows that the stored silver table does not hold yet."""
    recipe = recipe_for(table_name)
    cleaned = recipe(raw_batch).select(*stored.columns)
    # Only stored rows with a key of the batch can equal one of its rows.
    alike, _ = split_by_keys(stored, recipe(raw_batch, drop_repeats=False), KEYS[table_name])
    return cleaned.subtract(alike)


def affected_accounts(silver: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``customer_id`` whose mart rows the batch can change.

    ``silver`` holds the silver tables after the batch; ``batch`` the new
    rows per table, raw or cleaned (absent tables hold no rows).
    """
    orders = silver["shop_orders"].select("order_id", "customer_id")
    touched_orders = [batch[t].select("order_id") for t in ("shop_orders", "order_lines", "order_payments")
                      if t in batch]
    if "catalog_products" in batch:
        products = batch["catalog_products"].select("product_id")
        items, _ = split_by_keys(silver["order_lines"].select("order_id", "product_id"), products, "product_id")
        touched_orders.append(items.join(products, "product_id", "left_semi").select("order_id"))
    parts = []
    if touched_orders:
        keys = touched_orders[0]
        for more in touched_orders[1:]:
            keys = keys.unionByName(more)
        touched, _ = split_by_keys(orders, keys, "order_id")
        parts.append(touched.join(keys.distinct(), "order_id", "left_semi").select("customer_id"))
    if "shoppers" in batch:
        parts.append(batch["shoppers"].select("customer_id"))
    if not parts:
        return orders.select("customer_id").limit(0)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.where(F.col("customer_id").isNotNull()).distinct()


def mart_for_accounts(silver: Mapping[str, DataFrame], accounts: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """The mart rows of the given accounts, computed from silver tables.

    ``orders`` holds all silver orders of these accounts; a few others do no harm.
    """
    # The mart starts from the customer rows, so only these must be the accounts' own and no others.
    customers, _ = split_by_keys(silver["shoppers"], accounts, "customer_id")
    customers = customers.join(accounts, "customer_id", "left_semi")
    items, _ = split_by_keys(silver["order_lines"], orders, "order_id")
    payments, _ = split_by_keys(silver["order_payments"], orders, "order_id")
    return customer_sales_mart(customers, orders, items, silver["catalog_products"], payments, as_of)


def apply_batch(store: TableStore, batch: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Apply a batch of raw rows to the stored silver tables and mart; returns the new mart.

    ``batch`` maps raw table names (a subset of ``MART_SOURCES``) to their new
    raw rows. The store must already hold the five silver tables and the mart.
    """
    unknown = set(batch) - set(MART_SOURCES)
    if unknown:
        raise ValueError(f"batch holds tables the mart does not read: {sorted(unknown)}")

    def updated(name: str) -> tuple[DataFrame, int]:
        stored = store.read("dw_silver", name)
        if name not in batch:
            return stored, 0
        return store.append_rows("dw_silver", name, new_silver_rows(stored, batch[name], name))

    # The silver tables are independent: their appends run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(MART_SOURCES)) as pool:
        results = dict(zip(MART_SOURCES, pool.map(updated, MART_SOURCES)))
    silver = {name: df for name, (df, _) in results.items()}
    sources = mart_sources(store, as_of)
    known = store.built_from("dw_gold", MART_TABLE) or []
    if known == sources:
        # The mart was built from exactly these silver versions (nothing new was
        # appended and no earlier run stopped between its appends and the mart),
        # so no mart row can change: leave every table as it is.
        return store.read("dw_gold", MART_TABLE)
    versions = dict(line.split("=", 1) for line in known)
    accounts = affected_accounts(silver, {name: store.read_since("dw_silver", name, versions.get(name))
                                          for name in MART_SOURCES}).persist()
    orders = split_by_keys(silver["shop_orders"], accounts, "customer_id")[0].persist()
    try:
        perhaps, untouched = split_by_keys(store.read("dw_gold", MART_TABLE), accounts, "customer_id")
        recency = calendar_days_between(F.col("data_ultima_compra"), as_of_column(as_of))
        kept = (untouched.unionByName(perhaps.join(accounts, "customer_id", "left_anti"))
                .withColumn("dias_desde_ultima_compra", recency).select(*MART_COLUMNS))
        recomputed = mart_for_accounts(silver, accounts, orders, as_of).select(*MART_COLUMNS)
        return store.replace("dw_gold", MART_TABLE, kept.unionByName(recomputed), built_from=sources)
    finally:
        orders.unpersist()
        accounts.unpersist()

