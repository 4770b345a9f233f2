"""Each report equals its plain SQL restatement, exactly, on the sf0.01 tables."""

import pytest

from lakemart import jobs
from lakemart import report_sql as sql
from tests.conftest import data_dir
from tests.sqlcompare import assert_same

CASES = {
    "normalize_text": (jobs.normalize_text, sql.NORMALIZE_TEXT),
    "squeeze_whitespace": (jobs.squeeze_whitespace, sql.SQUEEZE_WHITESPACE),
    "fold_accents": (jobs.fold_accents, sql.FOLD_ACCENTS),
    "coerce_timestamps": (jobs.coerce_timestamps, sql.COERCE_TIMESTAMPS),
    "clean_table": (jobs.clean_table, sql.CLEAN_TABLE),
    "delivered_flag": (jobs.delivered_flag, sql.DELIVERED_FLAG),
    "pad_zip_prefix": (jobs.pad_zip_prefix, sql.PAD_ZIP_PREFIX),
    "dedup_rows": (jobs.dedup_rows, sql.DEDUP_ROWS),
    "timestamp_parse_audit": (jobs.timestamp_parse_audit, sql.TIMESTAMP_PARSE_AUDIT),
    "duplicate_audit": (jobs.duplicate_audit, sql.DUPLICATE_AUDIT),
    "city_spelling_variants": (jobs.city_spelling_variants, sql.CITY_SPELLING_VARIANTS),
    "delivery_summary_by_status": (jobs.delivery_summary_by_status, sql.DELIVERY_SUMMARY_BY_STATUS),
    "late_deliveries": (jobs.late_deliveries, sql.LATE_DELIVERIES),
    "review_answer_delay": (jobs.review_answer_delay, sql.REVIEW_ANSWER_DELAY),
    "review_scores_by_delivery": (jobs.review_scores_by_delivery, sql.REVIEW_SCORES_BY_DELIVERY),
    "zip_centroids": (jobs.zip_centroids, sql.ZIP_CENTROIDS),
    "customer_locations": (jobs.customer_locations, sql.CUSTOMER_LOCATIONS),
    "referential_integrity_report": (jobs.referential_integrity_report, sql.REFERENTIAL_INTEGRITY_REPORT),
    "payment_type_summary": (jobs.payment_type_summary, sql.PAYMENT_TYPE_SUMMARY),
    "allocated_category_spend": (jobs.allocated_category_spend, sql.ALLOCATED_CATEGORY_SPEND),
    "favorite_category": (jobs.favorite_category, sql.FAVORITE_CATEGORY),
    "customer_profile": (jobs.customer_profile, sql.CUSTOMER_PROFILE),
    "top_customers_by_state": (jobs.top_customers_by_state, sql.TOP_CUSTOMERS_BY_STATE),
    "category_totals_english": (jobs.category_totals_english, sql.CATEGORY_TOTALS_ENGLISH),
    "approx_category_heavy_hitters": (jobs.approx_category_heavy_hitters, sql.APPROX_CATEGORY_HEAVY_HITTERS),
    "silver_layer_refresh": (jobs.silver_layer_refresh, sql.SILVER_LAYER_REFRESH),
    "table_replace": (jobs.table_replace, sql.SILVER_TABLES["silver_customers"]),
    "jdbc_roundtrip": (jobs.jdbc_roundtrip, sql.SILVER_TABLES["silver_customers"]),
    "monthly_sales": (jobs.monthly_sales, sql.MONTHLY_SALES),
    "seller_scorecard": (jobs.seller_scorecard, sql.SELLER_SCORECARD),
    "late_delivery_causes": (jobs.late_delivery_causes, sql.LATE_DELIVERY_CAUSES),
    "product_recommendations": (jobs.product_recommendations, sql.PRODUCT_RECOMMENDATIONS),
    "cohort_retention": (jobs.cohort_retention, sql.COHORT_RETENTION),
}
SILVER = {
    "silver_customers": jobs.silver_customers,
    "silver_orders": jobs.silver_orders,
    "silver_order_items": jobs.silver_order_items,
    "silver_payments": jobs.silver_payments,
    "silver_reviews": jobs.silver_reviews,
    "silver_products": jobs.silver_products,
    "silver_sellers": jobs.silver_sellers,
    "silver_geolocation": jobs.silver_geolocation,
    "silver_category_translation": jobs.silver_category_translation,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, name):
    job, statement = CASES[name]
    assert_same(job(spark, data_dir()), statement, data_dir())


@pytest.mark.parametrize("name", sorted(SILVER))
def test_silver_table_equals_sql(spark, name):
    assert_same(SILVER[name](spark, data_dir()), sql.SILVER_TABLES[name], data_dir())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ordered_answers(spark, scale):
    assert_same(jobs.top_customers(spark, data_dir(scale)), sql.TOP_CUSTOMERS, data_dir(scale), ordered=True)
