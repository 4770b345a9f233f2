"""Per-account paid orders and spend, kept current while orders and payments stream in.

Raw orders and payments arrive as two streams, in any relative order. Each
micro-batch is cleaned as its silver recipe cleans it and only its rows not
stored yet are appended to its silver table (the comparison reads just the
stored rows of the batch's orders), so repeated rows count once, a replayed
batch adds nothing, and no streaming state grows with the data.

After each batch only the accounts the batch can change are recomputed: the
accounts owning the batch's orders (for payments, the orders they pay). Their
totals are computed as ``customer_totals`` defines them from their stored
orders and payments, and merged into the published totals by account. A
payment that arrives before its order changes no account until the order
arrives; the order's batch then picks the payment up. Every table goes
through the versioned store, so readers always see one complete set of totals.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.cleaning import clean_table
from lakemart.plans.mart import customer_totals
from lakemart.session import stored_copy
from lakemart.sources.buckets import add_new_rows, merge_by_key
from lakemart.sources.store import TableStore
from lakemart.streaming.orders import clean_order_rows
from lakemart.streaming.sources import RAW_ORDERS_SCHEMA, RAW_PAYMENTS_SCHEMA, read_parquet_stream, start

TOTALS_TABLE = "customer_totals"
ORDERS_TABLE = "stream_orders"
PAYMENTS_TABLE = "stream_payments"


def store_new_rows(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Add the distinct batch rows the stored table lacks; returns the batch's order keys."""
    add_new_rows(store, "dw_silver", table, batch, ["order_id"])
    return batch.select("order_id").distinct()


def refresh_accounts(store: TableStore, order_keys: DataFrame) -> None:
    """Recompute the totals of the accounts owning ``order_keys`` and merge them in."""
    if not (store.exists("dw_silver", ORDERS_TABLE) and store.exists("dw_silver", PAYMENTS_TABLE)):
        return
    orders = store.read("dw_silver", ORDERS_TABLE)
    payments = store.read("dw_silver", PAYMENTS_TABLE)
    accounts = orders.join(order_keys, "order_id", "left_semi").select("customer_id").distinct()
    account_orders = stored_copy(orders.select("order_id", "customer_id").join(accounts, "customer_id", "left_semi"),
                                 "account-orders")
    account_payments = payments.join(account_orders.select("order_id").distinct(), "order_id", "left_semi")
    fresh = stored_copy(customer_totals(account_orders, account_payments), "account-totals")
    if store.exists("dw_gold", TOTALS_TABLE):
        merge_by_key(store, "dw_gold", TOTALS_TABLE, fresh, ["customer_id"])
    else:
        store.replace("dw_gold", TOTALS_TABLE, fresh)


def start_customer_totals(spark: SparkSession, orders_dir: str, payments_dir: str, store: TableStore,
                          checkpoint_dir: str, continuous: bool = False) -> list[StreamingQuery]:
    """Start both streams; each finished micro-batch updates the totals of its accounts."""
    store.create_layers()
    # Both queries update the same tables from the driver; one batch at a time.
    lock = threading.Lock()

    def sink(table: str):
        def write(batch: DataFrame, epoch_id: int) -> None:
            with lock:
                # The batch is read several times; stored, it is cleaned only once.
                refresh_accounts(store, store_new_rows(store, table, stored_copy(batch, "stream-batch")))
        return write

    orders = clean_order_rows(read_parquet_stream(spark, orders_dir, RAW_ORDERS_SCHEMA))
    payments = clean_table(read_parquet_stream(spark, payments_dir, RAW_PAYMENTS_SCHEMA),
                           text_columns=["payment_type"])
    return [
        start(orders.writeStream.foreachBatch(sink(ORDERS_TABLE)), f"{checkpoint_dir}/orders", continuous),
        start(payments.writeStream.foreachBatch(sink(PAYMENTS_TABLE)), f"{checkpoint_dir}/payments", continuous),
    ]


def current_totals(store: TableStore) -> DataFrame:
    return store.read("dw_gold", TOTALS_TABLE)
