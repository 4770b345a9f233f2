"""Distinct orders per purchase day from the order stream, late rows included.

Event time is the parsed purchase timestamp. An event-time watermark is
deliberately not used: a watermark trails the *latest* purchase seen, and
exports re-send exact copies of recent orders at any point of the stream,
so one early copy would move the watermark far ahead and every older row
arriving after it would be dropped. Instead the query is stateless: each
micro-batch appends its (purchase day, order) pairs to a Parquet sink, whose
commit log makes every batch visible exactly once, also across restarts.
Rows are therefore counted however late they arrive, and no state store
grows with the stream.

``daily_counts`` turns the sink into distinct orders per day at any time;
it is a two-stage aggregate, so its cost grows with the sink, not with one
day or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions import coerce_timestamp
from lakemart.streaming.sources import RAW_ORDERS_SCHEMA, read_parquet_stream, start


def order_days_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """(purchase_date, order_id) of every arriving order row with a parseable purchase time."""
    raw = read_parquet_stream(spark, source_dir, RAW_ORDERS_SCHEMA)
    purchased = coerce_timestamp("order_purchase_timestamp")
    return raw.select(F.to_date(purchased).alias("purchase_date"), "order_id") \
        .where(F.col("purchase_date").isNotNull())


def start_daily_order_days(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                           continuous: bool = False) -> StreamingQuery:
    """Append the (day, order) pairs of new order files to the Parquet table at ``sink_dir``."""
    writer = order_days_stream(spark, source_dir).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint_dir, continuous, path=sink_dir)


def daily_counts(order_days: DataFrame) -> DataFrame:
    """Distinct orders per purchase day of the (day, order) pairs stored so far."""
    return order_days.groupBy("purchase_date").agg(F.count_distinct("order_id").alias("orders"))
