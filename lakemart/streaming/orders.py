"""Orders cleaned continuously into the silver order table of the warehouse.

Each arriving raw order row is cleaned exactly as the batch recipe cleans it
(delivered flag, five parsed timestamps, normalised status). A micro-batch adds
only rows that the table does not hold yet, and reads only the buckets of the
table that its orders fall into, so no streaming state grows with the stream. The
number of the batch is committed together with its rows: a batch that is
replayed after a stop adds nothing. The mart reads the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions import delivered_flag
from lakemart.operators.cleaning import clean_table
from lakemart.plans.silver import ORDER_TIMESTAMPS
from lakemart.sources.buckets import add_new_rows
from lakemart.sources.store import TableStore
from lakemart.streaming.sources import RAW_ORDERS_SCHEMA, read_parquet_stream, start

ORDERS_TABLE = "shop_orders"


def clean_order_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning of raw orders (the silver recipe without the dedup)."""
    flagged = raw.withColumn("delivered", delivered_flag("order_delivered_customer_date"))
    return clean_table(flagged, text_columns=["order_status"], timestamp_columns=ORDER_TIMESTAMPS)


def add_order_batch(store: TableStore, batch: DataFrame, number: int, stream: str) -> None:
    """Add the new rows of a stream's micro-batch to the silver orders, unless the batch is there already."""
    note = "batch of " + hashlib.sha256(stream.encode()).hexdigest()[:16]
    if int(store.notes("dw_silver", ORDERS_TABLE).get(note, -1)) >= number:
        return
    batch = batch.persist()
    try:
        add_new_rows(store, "dw_silver", ORDERS_TABLE, batch, ["order_id"], {note: str(number)})
    finally:
        batch.unpersist()


def start_orders_silver(spark: SparkSession, source_dir: str, store: TableStore, checkpoint_dir: str,
                        continuous: bool = False) -> StreamingQuery:
    """Add each new distinct cleaned order row of the files arriving in ``source_dir`` to the silver orders.

    ``checkpoint_dir`` holds the stream's progress and names it.
    """
    store.create_layers()
    rows = clean_order_rows(read_parquet_stream(spark, source_dir, RAW_ORDERS_SCHEMA))
    writer = rows.writeStream.foreachBatch(lambda batch, number: add_order_batch(store, batch, number, checkpoint_dir))
    return start(writer, checkpoint_dir, continuous)
