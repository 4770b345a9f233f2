"""Silver recipes: one cleaning recipe per raw table.

Each recipe is a pure ``DataFrame -> DataFrame`` function: per-row cleaning
(normalised text, parsed timestamps, padded zip codes, the delivered flag)
followed by whole-row deduplication, unless ``drop_repeats`` is off. Cleaning
runs before deduplication, so rows that differ only in spelling merge. Silver
tables keep the raw table names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakemart.functions import delivered_flag, pad_zip_prefix
from lakemart.operators.cleaning import clean_table

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMESTAMPS = ("review_creation_date", "review_answer_timestamp")


def silver_customers(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Pad zip prefixes, normalise city spelling, drop repeated rows.

    State is not normalised, so ``'sp'`` and ``' SP'`` stay as they are.
    """
    padded = raw.withColumn("customer_zip_code_prefix", pad_zip_prefix("customer_zip_code_prefix"))
    return clean_table(padded, text_columns=["customer_city"], drop_repeats=drop_repeats)


def silver_orders(raw: DataFrame, date_layout: str | None = None, drop_repeats: bool = True) -> DataFrame:
    """Flag delivery, parse the five dates, normalise status, drop repeated rows.

    The flag is set from the raw delivery text before any parsing, so a
    recorded but unparseable date still counts as delivered.
    """
    flagged = raw.withColumn("delivered", delivered_flag("order_delivered_customer_date"))
    return clean_table(flagged, text_columns=["order_status"],
                       timestamp_columns=ORDER_TIMESTAMPS, drop_repeats=drop_repeats, date_layout=date_layout)


def silver_order_items(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Parse the shipping limit and drop repeated rows."""
    return clean_table(raw, timestamp_columns=["shipping_limit_date"], drop_repeats=drop_repeats)


def silver_payments(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Normalise the payment type and drop repeated rows."""
    return clean_table(raw, text_columns=["payment_type"], drop_repeats=drop_repeats)


def silver_reviews(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Parse creation and answer timestamps and drop repeated rows.

    Titles and messages pass through byte for byte.
    """
    return clean_table(raw, timestamp_columns=REVIEW_TIMESTAMPS, drop_repeats=drop_repeats)


def silver_products(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Normalise category names and drop repeated rows."""
    return clean_table(raw, text_columns=["product_category_name"], drop_repeats=drop_repeats)


def silver_sellers(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Normalise city spelling and drop repeated rows (zip stays an integer)."""
    return clean_table(raw, text_columns=["seller_city"], drop_repeats=drop_repeats)


def silver_geolocation(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Normalise city spelling and drop repeated rows (points merge)."""
    return clean_table(raw, text_columns=["geolocation_city"], drop_repeats=drop_repeats)


def silver_category_translation(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Normalise both names and drop repeated rows."""
    return clean_table(raw, text_columns=["product_category_name", "product_category_name_english"],
                       drop_repeats=drop_repeats)


# Raw table name -> recipe. Silver tables are stored under the raw name.
RECIPES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shoppers": silver_customers,
    "shop_orders": silver_orders,
    "order_lines": silver_order_items,
    "order_payments": silver_payments,
    "order_reviews": silver_reviews,
    "catalog_products": silver_products,
    "merchants": silver_sellers,
    "zip_geo": silver_geolocation,
    "category_names": silver_category_translation,
}


def recipe_for(table_name: str) -> Callable[[DataFrame], DataFrame]:
    """The recipe of a raw table; an unknown name is an error naming it."""
    try:
        return RECIPES[table_name]
    except KeyError:
        raise ValueError(f"no silver recipe for table {table_name!r}; "
                         f"expected one of {', '.join(RECIPES)}") from None


class SilverTables:
    """Silver tables derived lazily from a source of raw tables.

    ``source`` is anything with a ``table(name)`` method returning the raw
    table (raw exports, or the bronze layer of a store).
    """

    def __init__(self, source):
        self.source = source

    def table(self, raw_name: str) -> DataFrame:
        return recipe_for(raw_name)(self.source.table(raw_name))

    @property
    def customers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("catalog_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("merchants")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("zip_geo")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("category_names")


class StoredSilverTables(SilverTables):
    """Silver tables derived from raw tables, with chosen ones computed once and stored.

    A plan that reads one silver table several times (the customer profile
    reads orders four times) would otherwise repeat that table's cleaning and
    deduplication shuffle in every branch. Each table named in ``reuse`` is
    written once to ``store`` on first use and read back from Parquet (so
    later plans keep column pruning and filter pushdown); the others stay
    lazy.
    """

    def __init__(self, source, store, reuse=(), parallel_tables: int = 4):
        super().__init__(source)
        self.store = store
        self.reuse = set(reuse)
        self._stored: dict[str, DataFrame] = {}
        self.parallel_tables = parallel_tables

    def prepare(self) -> "StoredSilverTables":
        """Store every ``reuse`` table now, several at once as concurrent Spark jobs."""
        from concurrent.futures import ThreadPoolExecutor

        todo = sorted(self.reuse - set(self._stored))
        with ThreadPoolExecutor(max_workers=max(1, self.parallel_tables)) as pool:
            done = dict(zip(todo, pool.map(lambda name: self.store.replace(
                "dw_silver", name, SilverTables.table(self, name)), todo)))
        self._stored.update(done)
        return self

    def table(self, raw_name: str) -> DataFrame:
        if raw_name not in self.reuse:
            return super().table(raw_name)
        if raw_name not in self._stored:
            self._stored[raw_name] = self.store.replace("dw_silver", raw_name, super().table(raw_name))
        return self._stored[raw_name]
