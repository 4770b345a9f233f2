"""Approximate aggregates stay within their error bounds of the exact answers."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakemart import jobs
from lakemart.operators import sketches
from lakemart.plans.silver import SilverTables
from lakemart.sources.raw import RawTables
from tests.conftest import data_dir


def test_distinct_estimate_per_group_within_bound(spark):
    rnd = random.Random(1)
    rows = [("hot", f"p{rnd.randrange(20000)}") for _ in range(30000)]
    rows += [("small", f"q{i % 37}") for i in range(500)]
    rows += [(None, "x"), ("small", None)]
    df = spark.createDataFrame(rows, "g string, person string")
    got = {r.g: r.n for r in sketches.approx_distinct(df, ["g"], "person", "n").collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("person").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(got[g] - n) <= max(1.0, 0.05 * n)


def test_quantiles_are_values_within_rank_error(spark):
    rnd = random.Random(2)
    values = [rnd.randint(-5, 60) for _ in range(20000)] + [400]
    df = spark.createDataFrame([("m", v) for v in values], "month string, days long")
    out = sketches.approx_quantiles(df, ["month"], "days", {"p50": 0.5, "p90": 0.9}).first()
    data = np.sort(np.array(values))
    slack = len(values) / sketches.QUANTILE_ACCURACY + 1
    for q, got in (("p50", out.p50), ("p90", out.p90)):
        share = 0.5 if q == "p50" else 0.9
        target = share * len(values)
        lo, hi = np.searchsorted(data, got, "left"), np.searchsorted(data, got, "right")
        assert got in values and lo - slack <= target <= hi + slack
    assert out.n == len(values)


def test_heavy_hitters_find_every_frequent_value(spark):
    rows = [("a",)] * 500 + [("b",)] * 60 + [(f"r{i}",) for i in range(440)] + [(None,)] * 30
    df = spark.createDataFrame(rows, "c string")
    got = {r.c: r.n for r in sketches.heavy_hitters(df, "c", 0.05, "n").collect()}
    assert got == {"a": 500.0, "b": 60.0}


def test_buyers_by_state_job_close_to_exact(spark):
    sf = data_dir("sf0.01")
    got = {r.customer_state: r.approx_persons for r in jobs.approx_distinct_buyers_by_state(spark, sf).collect()}
    customers = SilverTables(RawTables(spark, sf)).customers
    exact = {r.customer_state: r.n for r in
             customers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[s] - n) <= max(1.0, 0.05 * n) for s, n in exact.items())


def test_delivery_quantiles_job_within_rank_error(spark):
    from lakemart import functions as lf

    sf = data_dir("sf0.01")
    got = {r.purchase_month: r for r in jobs.approx_delivery_days_quantiles(spark, sf).collect()}
    orders = SilverTables(RawTables(spark, sf)).orders
    days = (orders.where(F.col("delivered") == 1)
            .select(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"),
                    lf.calendar_days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("d"))
            .where(F.col("d").isNotNull()))
    by_month = {}
    for r in days.collect():
        by_month.setdefault(r.m, []).append(r.d)
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        n = len(values)
        assert got[month].n == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values and below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
