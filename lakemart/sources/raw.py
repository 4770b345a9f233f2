"""Raw order exports stored as Parquet, one file or folder per table.

The nine raw tables and what each holds:

* ``shoppers`` - customer accounts (``customer_id``) of people
  (``customer_unique_id``) with zip prefix, city and state.
* ``shop_orders`` - orders with status and five text timestamps.
* ``order_lines`` - order items with product, seller, shipping limit, price.
* ``order_payments`` - payments of orders.
* ``order_reviews`` - reviews of orders.
* ``catalog_products`` - products and their category.
* ``merchants`` - sellers.
* ``zip_geo`` - geolocation points per zip prefix.
* ``category_names`` - category translations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "shoppers",
    "shop_orders",
    "order_lines",
    "order_payments",
    "order_reviews",
    "catalog_products",
    "merchants",
    "zip_geo",
    "category_names",
)


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from a folder of Parquet exports."""
    return spark.read.parquet(raw_path(data_dir, name))


class RawTables:
    """Lazy access to the raw tables of one export folder, by attribute."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return read_raw(self.spark, self.data_dir, name)
