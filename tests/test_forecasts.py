"""Freight quotes and demand forecasts: accuracy on held-out rows, and what they must not look at."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakemart import jobs
from lakemart.models import demand
from lakemart.models.training import in_even_parts
from lakemart.plans.silver import SilverTables
from lakemart.sources.raw import RawTables
from tests.conftest import data_dir


def test_freight_quotes_beat_the_median(spark):
    items = SilverTables(RawTables(spark, data_dir())).items.where("freight_value is not null")
    held_out = items.where(F.substring("order_id", -1, 1).isin("e", "f"))
    quotes = jobs.freight_quotes(spark, data_dir())
    rows = held_out.join(quotes, ["order_id", "order_item_id"]).select("freight_value", "freight_quote").collect()
    assert quotes.count() == held_out.select("order_id", "order_item_id").distinct().count() == len(rows)
    median = sorted(r[0] for r in rows)[len(rows) // 2]
    assert sum(abs(r[0] - r[1]) for r in rows) <= 0.8 * sum(abs(r[0] - median) for r in rows)
    assert all(r[1] >= 0 for r in rows)


def test_forecast_looks_only_at_earlier_weeks(spark):
    first = date(2024, 1, 1)
    week = lambda i: first + timedelta(weeks=i)
    past = [("steady", week(-i), 6) for i in range(1, 60)] + [(None, week(-2), 8), ("old", week(-90), 5)]
    later = [("steady", week(0), 1000), ("new", week(1), 7)]
    sales = spark.createDataFrame(past + later, "product_category_name string, week_start date, sold long")
    found = {(r[0], r[1]): r[2] for r in demand.demand_forecast(sales, "2024-01-01", 3).collect()}
    assert set(found) == {(name, week(i)) for name in ("steady", None, "old") for i in range(3)}
    assert found["steady", first] == 6.0 and found["old", first] == 0.0
    span = demand.best_span(sales.where(F.col("week_start") < F.lit(first)), first, 3)
    assert found[None, first] == pytest.approx(8 / span)
    with pytest.raises(ValueError, match="Monday"):
        demand.demand_forecast(sales, "2024-01-02")


def test_forecast_beats_repeating_the_last_week(spark):
    s = SilverTables(RawTables(spark, data_dir()))
    sold = {(r[0], r[1]): r[2] for r in demand.weekly_sales(s.orders, s.items, s.products).collect()}
    forecast = jobs.demand_forecast(spark, data_dir(), "2023-07-31").collect()
    error = sum(abs(r[2] - sold.get((r[0], r[1]), 0)) for r in forecast)
    repeated = sum(abs(sold.get((r[0], date(2023, 7, 24)), 0) - sold.get((r[0], r[1]), 0)) for r in forecast)
    assert error <= 0.9 * repeated


def test_many_examples_are_dealt_into_parts_of_bounded_size(spark):
    examples = spark.range(10_000).coalesce(1)
    parts = in_even_parts(examples, "id", rows_per_part=1_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in parts) == 10_000 and max(row["count"] for row in parts) < 1_500
    assert in_even_parts(examples, "id") is examples
