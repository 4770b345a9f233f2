"""Physical plans stay in the JVM, push filters to the scans and avoid pair explosions."""

from pyspark.sql import functions as F

from lakemart import jobs
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_mart_has_no_python_and_no_cartesian_products(spark):
    text = plan(jobs.category_spend(spark, data_dir()))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_state_filter_reaches_the_customer_scan(spark):
    text = plan(jobs.top_spenders(spark, data_dir()))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(customer_state), EqualTo(customer_state,SP)" in text


def test_top_n_per_state_limits_rows_before_the_shuffle(spark):
    text = plan(jobs.top_spenders_by_state(spark, data_dir()))
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.customer_totals(spark, data_dir()))
    assert "ReadSchema: struct<order_id:string,payment_sequential:bigint,payment_type:string" in text
    assert "order_delivered_carrier_date" in text  # order rows are deduplicated on all columns
    assert "review" not in text


def test_hot_product_partition_is_split_in_the_category_join(spark, scratch):
    from lakemart.plans import mart

    # Made-up items where one product holds a third of all lines.
    items = spark.range(30000).selectExpr(
        "md5(cast(id AS string)) AS order_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('p', cast(id % 5000 AS string)) END AS product_id")
    products = spark.range(5000).selectExpr("concat('p', cast(id AS string)) AS product_id",
                                            "concat('c', cast(id % 40 AS string)) AS product_category_name")
    products = products.unionByName(spark.createDataFrame([("hot", "c_hot")], products.schema))
    # Stored first, so the join inputs are real shuffles of files rather than local ranges.
    items.write.parquet(f"{scratch}/items")
    products.write.parquet(f"{scratch}/products")
    settings = {"spark.sql.adaptive.enabled": "true", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = mart._item_categories(spark.read.parquet(f"{scratch}/items"),
                                       spark.read.parquet(f"{scratch}/products"))
        counts = joined.groupBy("product_category_name").agg(F.count_distinct("order_id").alias("orders"))
        assert dict(counts.collect())["c_hot"] == 10000
        assert "SortMergeJoin(skew=true)" in plan(counts)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_mart_shares_the_order_shuffle_between_metrics_and_categories(spark):
    df = jobs.top_spenders(spark, data_dir())
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("ReusedExchange") >= 2


def test_offers_to_a_person_travel_once(spark):
    text = plan(jobs.product_recommendations(spark, data_dir()))
    by_person = [line for line in text.splitlines() if "hashpartitioning(customer_unique_id" in line]
    assert by_person and not any("product_id" in line for line in by_person)
