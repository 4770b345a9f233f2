"""Entry functions: one per report or table, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of raw Parquet exports (see ``sources.raw``). Each
function builds its answer lazily from the raw tables through the silver
recipes; nothing is collected. Jobs that store tables write them to a fresh
folder below the shared scratch root the session names
(``spark.checkpoint.dir``) and return the stored rows read back.

Recency metrics use the date given as ``as_of``, else the default set with
``lakemart.config.set_default_as_of``, else the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart import functions as lf
from lakemart.config import resolve_as_of
from lakemart.operators import audits, geo, sketches
from lakemart.operators.cleaning import clean_table as clean_table_op
from lakemart.operators.cleaning import dedup_rows as dedup_rows_op
from lakemart.plans import analysis, mart, preference, publication, recommendations, refresh, reports
from lakemart.plans.silver import RECIPES, SilverTables, StoredSilverTables
from lakemart.session import new_run_folder, stored_copy
from lakemart.sources.raw import RawTables, read_raw
from lakemart.sources.store import TableStore


def _silver(spark: SparkSession, data_dir: str) -> SilverTables:
    return SilverTables(RawTables(spark, data_dir))


# Silver tables the per-person plans read more than once.
PROFILE_INPUTS = ("shoppers", "shop_orders", "order_lines", "order_payments", "catalog_products")


def _silver_reused(spark: SparkSession, data_dir: str, reuse=PROFILE_INPUTS) -> SilverTables:
    """Silver tables with the ``reuse`` ones computed once per job and stored."""
    return StoredSilverTables(RawTables(spark, data_dir), _store(spark, "silver-inputs"), reuse).prepare()


def _store(spark: SparkSession, purpose: str) -> TableStore:
    store = TableStore(spark, new_run_folder(spark, purpose))
    store.create_layers()
    return store


def _distinct_values(spark, data_dir, table, column) -> DataFrame:
    return read_raw(spark, data_dir, table).select(F.col(column).alias("raw_value")).distinct()


# -- column functions over every distinct raw value ---------------------------

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw customer city and its normalised spelling."""
    values = _distinct_values(spark, data_dir, "shoppers", "customer_city")
    return values.select("raw_value", lf.normalize_text("raw_value").alias("clean_value"))


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review message with its white space squeezed."""
    values = _distinct_values(spark, data_dir, "order_reviews", "review_comment_message")
    return values.select("raw_value", lf.squeeze_whitespace("raw_value").alias("squeezed"))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review message with its accents folded."""
    values = _distinct_values(spark, data_dir, "order_reviews", "review_comment_message")
    return values.select("raw_value", lf.fold_accents("raw_value").alias("folded"))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw purchase timestamp text and its parsed value."""
    values = _distinct_values(spark, data_dir, "shop_orders", "order_purchase_timestamp")
    return values.select("raw_value", lf.coerce_timestamp("raw_value").alias("parsed"))


def pad_zip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw customer zip prefix and its padded text."""
    values = _distinct_values(spark, data_dir, "shoppers", "customer_zip_code_prefix")
    return values.select("raw_value", lf.pad_zip_prefix("raw_value").alias("zip"))


def delivered_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order row with its delivered flag."""
    return read_raw(spark, data_dir, "shop_orders").select(
        "order_id", "order_status", "order_delivered_customer_date",
        lf.delivered_flag("order_delivered_customer_date").alias("delivered"))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows without exact repeats."""
    return dedup_rows_op(read_raw(spark, data_dir, "shoppers"))


def clean_table(spark: SparkSession, data_dir: str,
                table: str = "order_reviews",
                text_columns=("review_comment_title", "no_such_column"),
                timestamp_columns=("review_creation_date", "review_answer_timestamp"),
                drop_repeats: bool = True) -> DataFrame:
    """The generic cleaning chain on one raw table (by default the reviews).

    The default list names a column that the table lacks: it is skipped with a warning.
    """
    return clean_table_op(read_raw(spark, data_dir, table), text_columns, timestamp_columns, drop_repeats)


# -- audits ---------------------------------------------------------------------

TIMESTAMP_COLUMNS = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_lines": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw timestamp column: recorded values and those that fail to parse."""
    parts = [audits.timestamp_parse_failures(read_raw(spark, data_dir, t), t, cols)
             for t, cols in TIMESTAMP_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and rows after silver cleaning."""
    raw = RawTables(spark, data_dir)
    return audits.duplicate_audit({n: raw.table(n) for n in RECIPES}, RECIPES)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned customer city: distinct raw spellings and raw rows folding into it.

    Raw rows are counted per spelling first, so the text is normalised once
    per distinct spelling rather than once per row.
    """
    spellings = read_raw(spark, data_dir, "shoppers").groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("rows"))
    cleaned = spellings.withColumn("clean_city", lf.normalize_text("customer_city"))
    return cleaned.groupBy("clean_city").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("raw_rows"))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relationship the mart relies on: child rows and orphaned child rows."""
    raw = RawTables(spark, data_dir)
    relations = [
        ("shop_orders", "customer_id", "shoppers", "customer_id"),
        ("order_lines", "order_id", "shop_orders", "order_id"),
        ("order_lines", "product_id", "catalog_products", "product_id"),
        ("order_lines", "seller_id", "merchants", "seller_id"),
        ("order_payments", "order_id", "shop_orders", "order_id"),
        ("order_reviews", "order_id", "shop_orders", "order_id"),
    ]
    parts = [audits.orphan_rows(raw.table(c), cc, raw.table(p), pc, f"{c}.{cc}->{p}.{pc}")
             for c, cc, p, pc in relations]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- silver tables, stored --------------------------------------------------------

def _stored_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = _store(spark, "silver")
    return refresh.silver_table_refresh(store, RawTables(spark, data_dir), table)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer accounts and store the silver table."""
    return _stored_silver(spark, data_dir, "shoppers")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders and store the silver table."""
    return _stored_silver(spark, data_dir, "shop_orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order items and store the silver table."""
    return _stored_silver(spark, data_dir, "order_lines")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments and store the silver table."""
    return _stored_silver(spark, data_dir, "order_payments")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and store the silver table."""
    return _stored_silver(spark, data_dir, "order_reviews")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the product catalogue and store the silver table."""
    return _stored_silver(spark, data_dir, "catalog_products")


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sellers and store the silver table."""
    return _stored_silver(spark, data_dir, "merchants")


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean zip geolocation points and store the silver table."""
    return _stored_silver(spark, data_dir, "zip_geo")


def silver_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the category translations and store the silver table."""
    return _stored_silver(spark, data_dir, "category_names")


def silver_table_refresh(spark: SparkSession, data_dir: str, table: str = "order_payments") -> DataFrame:
    """Refresh one silver table chosen by raw table name (unknown names raise)."""
    return _stored_silver(spark, data_dir, table)


def silver_layer_refresh(spark: SparkSession, data_dir: str, parallel_tables: int = 4) -> DataFrame:
    """Rebuild all nine silver tables, a few at a time; ``(table_name, row_count)`` per table."""
    store = _store(spark, "silver-layer")
    names = refresh.silver_layer_refresh(store, RawTables(spark, data_dir), parallel_tables=parallel_tables)
    counts = refresh.stored_row_counts(store, [("dw_silver", n) for n in names])
    return counts.select("table_name", "row_count")


# -- silver reports -------------------------------------------------------------------

def delivery_summary_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned order status: orders, delivered orders, undelivered orders."""
    return reports.delivery_summary_by_status(_silver(spark, data_dir).orders)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders that arrived after the estimated date, with days late."""
    return reports.late_deliveries(_silver(spark, data_dir).orders)


def review_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review score: answered reviews and mean hours to the answer."""
    return reports.review_answer_delay(_silver(spark, data_dir).reviews)


def review_scores_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores of late, on-time and other orders."""
    silver = _silver(spark, data_dir)
    return reports.review_scores_by_delivery(silver.reviews, silver.orders)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean position per zip prefix of the cleaned geolocation points."""
    return geo.zip_centroids(_silver(spark, data_dir).geolocation)


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned customer row with the centroid of its zip."""
    silver = _silver(spark, data_dir)
    return geo.locate_by_zip(silver.customers, "customer_zip_code_prefix", geo.zip_centroids(silver.geolocation))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned payment type: payments, orders, exact total, mean installments."""
    return reports.payment_type_summary(_silver(spark, data_dir).payments)


# -- gold ---------------------------------------------------------------------------------

def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: paid orders and total paid."""
    silver = _silver(spark, data_dir)
    return mart.customer_totals(silver.orders, silver.payments)


def purchase_recency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per account: first and last purchase and days since the last one."""
    return mart.purchase_recency(_silver(spark, data_dir).orders, resolve_as_of(as_of))


def avg_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: mean calendar days from purchase to delivery."""
    return mart.avg_delivery_days(_silver(spark, data_dir).orders)


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, category): spend as the mart's category step computes it."""
    s = _silver(spark, data_dir)
    return mart.category_spend(s.orders, s.items, s.products, s.payments)


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: every category with its spend, as the mart's category step returns them."""
    return mart.customer_categories(category_spend(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = _silver(spark, data_dir)
    return mart.customer_sales_mart(s.customers, s.orders, s.items, s.products, s.payments,
                                    resolve_as_of(as_of))


def customer_sales_mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Build the customer sales mart and store it as the gold table."""
    store = _store(spark, "gold")
    return refresh.materialize_query(store, _mart(spark, data_dir, as_of), refresh.MART_TABLE)


def materialize_query(spark: SparkSession, data_dir: str, as_of=None,
                      name: str = refresh.MART_TABLE) -> DataFrame:
    """Store the mart query's result as a gold table and read it back."""
    store = _store(spark, "gold")
    return refresh.materialize_query(store, _mart(spark, data_dir, as_of), name)


def top_spenders(spark: SparkSession, data_dir: str, state: str = "SP", n: int = 10, as_of=None) -> DataFrame:
    """The project's question: the ten biggest-spending mart rows of state SP."""
    return mart.top_spenders(_mart(spark, data_dir, as_of), state, n)


def top_spenders_by_state(spark: SparkSession, data_dir: str, n: int = 10, as_of=None) -> DataFrame:
    """The ten biggest-spending mart rows of every state."""
    return mart.top_spenders_by_state(_mart(spark, data_dir, as_of), n)


def state_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per state: mart rows, accounts, people and spend once per account."""
    return mart.state_summary(_mart(spark, data_dir, as_of))


def mart_top_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The mart with only each account's highest-spend category."""
    s = _silver_reused(spark, data_dir, ("shop_orders", "order_lines", "order_payments", "catalog_products"))
    built = mart.customer_sales_mart(s.customers, s.orders, s.items, s.products, s.payments, resolve_as_of(as_of))
    return preference.mart_top_category(built, mart.category_spend(s.orders, s.items, s.products, s.payments))


def allocated_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, category): payments split equally over items."""
    s = _silver(spark, data_dir)
    return preference.allocated_category_spend(s.orders, s.items, s.products, s.payments)


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preferred category per account."""
    s = _silver(spark, data_dir)
    return preference.favorite_category(s.orders, s.items, s.products, s.payments)


def customer_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per person, merging their accounts."""
    s = _silver_reused(spark, data_dir)
    return preference.customer_profile(s.customers, s.orders, s.items, s.products, s.payments,
                                       resolve_as_of(as_of))


def top_customers(spark: SparkSession, data_dir: str, state: str = "SP", n: int = 10, as_of=None) -> DataFrame:
    """The ten distinct people spending most in state SP, with their preferred category."""
    return preference.top_customers(customer_profile(spark, data_dir, as_of), state, n)


def top_customers_by_state(spark: SparkSession, data_dir: str, n: int = 10, as_of=None) -> DataFrame:
    """The ten biggest-spending people of every state."""
    return preference.top_customers_by_state(customer_profile(spark, data_dir, as_of), n)


def category_totals_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned category: allocated spend, buying accounts and English name."""
    s = _silver(spark, data_dir)
    shares = preference.allocated_shares(s.orders, s.items, s.products, s.payments)
    return preference.category_totals_english(shares, s.category_translation)


# -- approximate aggregates --------------------------------------------------------------

def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people per customer state."""
    return sketches.approx_distinct(_silver(spark, data_dir).customers, ["customer_state"],
                                    "customer_unique_id", "approx_persons")


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of delivery days per purchase month."""
    orders = _silver(spark, data_dir).orders
    days = lf.calendar_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    rows = orders.where(F.col("delivered") == 1).select(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"), days.alias("days")
    ).where(F.col("days").isNotNull())
    return sketches.approx_quantiles(rows, ["purchase_month"], "days", {"p50": 0.5, "p90": 0.9})


def approx_category_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.02) -> DataFrame:
    """Product categories holding at least ``support`` of sold items."""
    s = _silver(spark, data_dir)
    joined = s.items.select("product_id").join(s.products.select("product_id", "product_category_name"),
                                               "product_id")
    return sketches.heavy_hitters(joined, "product_category_name", support, "approx_items")


# -- storage round trips -------------------------------------------------------------------

def table_replace(spark: SparkSession, data_dir: str, name: str = "replaced_table") -> DataFrame:
    """Store cleaned sellers under ``name``, then replace it with cleaned customers.

    The second write changes the schema; readers see one table or the other
    whole, and the first version is removed once the second is committed.
    """
    silver = _silver(spark, data_dir)
    store = _store(spark, "replace")
    store.replace("dw_silver", name, silver.sellers)
    return store.replace("dw_silver", name, silver.customers)


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                   properties: dict[str, str] | None = None, table: str = "silver_customers",
                   ranges: int = 8) -> DataFrame:
    """Write cleaned customers to a database over JDBC and read them back in ranges.

    Without a ``url`` an embedded in-memory Derby database private to this
    process is used (no server is started).
    """
    import uuid

    from lakemart.sources import jdbc

    if url is None:
        url = f"jdbc:derby:memory:lakemart_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    properties = dict(properties or {})
    customers = _silver(spark, data_dir).customers
    staged = _store(spark, "jdbc").replace("dw_silver", "shoppers", customers)
    jdbc.write_table(staged, url, table, properties)
    bounds = jdbc.sample_bounds(staged, "customer_id", ranges)
    return jdbc.read_table_in_ranges(spark, url, table, properties, "customer_id", bounds)


# -- models --------------------------------------------------------------------------------

def late_delivery_model(spark: SparkSession, data_dir: str, test_suffixes: str = "ef") -> DataFrame:
    """Chance of a late delivery for held-out delivered orders, learned from the others.

    Test orders are those whose id ends in one of ``test_suffixes``.
    """
    from lakemart.models import late_delivery

    s = _silver_reused(spark, data_dir, ("shop_orders", "order_lines"))
    holdout = F.substring(F.col("order_id"), -1, 1).isin(list(test_suffixes))
    return late_delivery.late_delivery_model(s.orders, s.customers, s.items, s.products, s.sellers,
                                             s.payments, holdout)


def rfm_segments(spark: SparkSession, data_dir: str, k: int = 4, as_of=None) -> DataFrame:
    """Recency, frequency and monetary segments of people (k-means on the profile)."""
    from lakemart.models import segments

    return segments.rfm_segments(customer_profile(spark, data_dir, as_of), k)


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted review scores from delivery outcome, prices and categories."""
    from lakemart.models import review_score

    s = _silver_reused(spark, data_dir, ("order_lines", "catalog_products"))
    return review_score.review_score_model(s.reviews, s.orders, s.items, s.products)


def freight_quotes(spark: SparkSession, data_dir: str, test_suffixes: str = "ef") -> DataFrame:
    """Freight quotes for held-out items, learned from the others.

    Held-out items are those of orders whose id ends in one of ``test_suffixes``.
    """
    from lakemart.models import freight

    s = _silver(spark, data_dir)
    features = freight.freight_features(s.items, s.orders, customer_locations(spark, data_dir), s.products, s.sellers,
                                        geo.zip_centroids(s.geolocation))
    return freight.freight_quotes(features, F.substring("order_id", -1, 1).isin(list(test_suffixes)))


def demand_forecast(spark: SparkSession, data_dir: str, first_week: str = "2023-07-31", weeks: int = 8) -> DataFrame:
    """Items expected to sell per category in each of the ``weeks`` weeks from ``first_week`` on."""
    from lakemart.models import demand

    s = _silver(spark, data_dir)
    return demand.demand_forecast(demand.weekly_sales(s.orders, s.items, s.products), first_week, weeks)


# -- sales reports -----------------------------------------------------------------------

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: orders, paid orders, buying accounts, revenue, mean paid order value."""
    from lakemart.plans import sales

    s = _silver(spark, data_dir)
    return sales.monthly_sales(s.orders, s.payments)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue, freight, late deliveries and review scores."""
    from lakemart.plans import sales

    s = _silver(spark, data_dir)
    return sales.seller_scorecard(s.items, s.orders, s.reviews, s.sellers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month: people and repeat buyers within 30, 90 and 180 days."""
    from lakemart.plans import sales

    s = _silver(spark, data_dir)
    return sales.cohort_retention(s.customers, s.orders)


# -- analyses ----------------------------------------------------------------------------

def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: whether the payments cover its items and freight."""
    s = _silver(spark, data_dir)
    return analysis.payment_reconciliation(s.items, s.payments)


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller state and customer state: shipments, distance, freight and delivery days."""
    s = _silver(spark, data_dir)
    return analysis.delivery_lanes(s.items, s.orders, customer_locations(spark, data_dir), s.sellers,
                                   geo.zip_centroids(s.geolocation))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance."""
    return analysis.products_bought_together(_silver(spark, data_dir).items)


def review_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review messages and how much they mark low scores."""
    return analysis.review_complaint_words(_silver(spark, data_dir).reviews)


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per late order and seller: whether the seller, the carrier or both made it late."""
    s = _silver(spark, data_dir)
    return analysis.late_delivery_causes(reports.late_deliveries(s.orders), s.orders, s.items)


def anonymised_orders(spark: SparkSession, data_dir: str, min_buyers: int = 10) -> DataFrame:
    """Orders without ids, by month and an area that at least ``min_buyers`` buyers share."""
    s = _silver(spark, data_dir)
    return publication.anonymised_orders(s.orders, s.customers, s.payments, min_buyers)


def product_recommendations(spark: SparkSession, data_dir: str, suggestions: int = 10) -> DataFrame:
    """Per person the products to suggest, from what is bought together with their past products."""
    s = _silver_reused(spark, data_dir, ("order_lines",))
    bought = stored_copy(recommendations.bought_products(s.customers, s.orders, s.items), "bought-products")
    pairs = analysis.products_bought_together(s.items)
    return recommendations.product_recommendations(bought, s.items, pairs, suggestions)
