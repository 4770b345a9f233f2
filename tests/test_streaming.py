"""Streaming jobs over built order and payment files give the batch answers, across restarts.

All orders and payments here are made up for the tests.
"""

import time
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lakemart.plans import mart, silver
from lakemart.sources.store import TableStore
from lakemart.streaming import daily_counts, orders, totals

ORDER_FIELDS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
ORDER_SCHEMA = pa.schema([(f, pa.string()) for f in ORDER_FIELDS])
PAYMENT_SCHEMA = pa.schema([("order_id", pa.string()), ("payment_sequential", pa.int64()),
                            ("payment_type", pa.string()), ("payment_installments", pa.int64()),
                            ("payment_value", pa.float64())])


def order(oid, cid, bought, status="delivered", delivered="2023-01-20 10:00:00"):
    return (oid, cid, status, bought, None, None, delivered, "2023-02-01 00:00:00")


BATCHES = [
    [order("o1", "c1", "2023-01-01 10:00:00"), order("o2", "c2", "2023-01-01 11:00:00"),
     # An exact copy of a much later order arrives early.
     order("o9", "c1", "2023-06-30 09:00:00")],
    [order("o3", "c1", "2023-06-30 08:00:00"), order("o1", "c1", "2023-01-01 10:00:00"),
     order("o4", "c3", "not a date")],
    # Rows months behind the newest one, a status spelling variant and the late copy.
    [order("o5", "c2", "2023-01-02 12:00:00"), order("o2", "c2", "2023-01-01 11:00:00", status=" Delivered"),
     order("o9", "c1", "2023-06-30 09:00:00")],
]
PAYMENT_BATCHES = [
    [("o1", 1, "boleto", 1, 10.0), ("o9", 1, "voucher", 1, 5.5)],
    [("o1", 1, "boleto", 1, 10.0), ("o2", 1, "credit_card", 2, 20.25), ("o7", 1, "boleto", 1, 1.0)],
    [("o2", 2, "Voucher ", 1, None), ("o5", 1, "boleto", 1, 7.0)],
]


def drop_file(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/{name}.tmp")
    os.rename(f"{folder}/{name}.tmp", f"{folder}/{name}")


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def all_orders(spark):
    rows = [r for b in BATCHES for r in b]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in ORDER_FIELDS))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_daily_counts_keep_rows_behind_an_early_copy(spark, scratch):
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/days", f"{scratch}/cp"
    for i, batch in enumerate(BATCHES):
        drop_file(source, f"orders-{i}.parquet", batch, ORDER_SCHEMA)
        run(daily_counts.start_daily_order_days(spark, source, sink, checkpoint))
    got = daily_counts.daily_counts(spark.read.parquet(sink))
    expected = (silver.silver_orders(all_orders(spark))
                .where(F.col("order_purchase_timestamp").isNotNull())
                .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
                .agg(F.count_distinct("order_id").alias("orders")))
    assert rows(got) == rows(expected)


def test_orders_stream_fills_the_silver_table_once(spark, scratch):
    source, checkpoint = f"{scratch}/in", f"{scratch}/cp"
    store = TableStore(spark, f"{scratch}/wh")
    for i, batch in enumerate(BATCHES):
        drop_file(source, f"orders-{i}.parquet", batch, ORDER_SCHEMA)
        run(orders.start_orders_silver(spark, source, store, checkpoint))
    assert rows(store.read("dw_silver", "shop_orders")) == rows(silver.silver_orders(all_orders(spark)))
    # A batch that is replayed after a stop is known by its number and is not even read.
    version = store.version_of("dw_silver", "shop_orders")
    unreadable = spark.range(1).select(F.raise_error(F.lit("read")).alias("order_id"))
    orders.add_order_batch(TableStore(spark, f"{scratch}/wh"), unreadable, 2, checkpoint)
    assert store.version_of("dw_silver", "shop_orders") == version


def test_totals_follow_orders_and_payments_in_any_order(spark, scratch):
    orders_in, payments_in, checkpoint = f"{scratch}/orders", f"{scratch}/payments", f"{scratch}/cp"
    store = TableStore(spark, f"{scratch}/wh")
    os.makedirs(orders_in)
    os.makedirs(payments_in)
    # Payments for o1 and o9 arrive before any order; later ones after theirs.
    schedule = [([], [0]), ([0], [1]), ([1, 2], [2])]
    for order_batches, payment_batches in schedule:
        for i in order_batches:
            drop_file(orders_in, f"orders-{i}.parquet", BATCHES[i], ORDER_SCHEMA)
        for i in payment_batches:
            drop_file(payments_in, f"payments-{i}.parquet", PAYMENT_BATCHES[i], PAYMENT_SCHEMA)
        run(totals.start_customer_totals(spark, orders_in, payments_in, store, checkpoint))
    payments = spark.createDataFrame([r for b in PAYMENT_BATCHES for r in b],
                                     "order_id string, payment_sequential long, payment_type string, "
                                     "payment_installments long, payment_value double")
    expected = mart.customer_totals(silver.silver_orders(all_orders(spark)), silver.silver_payments(payments))
    assert rows(totals.current_totals(store)) == rows(expected)


def test_totals_read_each_batch_cleaned_and_stored(spark, scratch, monkeypatch):
    orders_in, payments_in, read, store_new_rows = f"{scratch}/orders", f"{scratch}/payments", [], totals.store_new_rows
    monkeypatch.setattr(totals, "store_new_rows", lambda store, table, batch: (
        read.extend(batch.inputFiles()), store_new_rows(store, table, batch))[1])
    os.makedirs(payments_in)
    drop_file(orders_in, "orders-0.parquet", BATCHES[0], ORDER_SCHEMA)
    run(totals.start_customer_totals(spark, orders_in, payments_in, TableStore(spark, f"{scratch}/wh"), f"{scratch}/cp"))
    assert read and all("/lakemart/stream-batch-" in name for name in read)
