"""How many items of each category will sell per week, forecast from past weeks.

A category is expected to go on selling at the mean of its last weeks. How many
weeks to look back is learned: several spans are tried on the latest weeks
before the forecast, each knowing only what came before those, and the one
with the smallest total error is used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import stored_copy

SPANS = (4, 8, 13, 26, 52)  # weeks to look back


def weekly_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold per ``product_category_name`` and week, which starts on Monday ``week_start``."""
    purchased = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased"))
    # Lines are counted per product and week before the catalogue is joined, so a hot product is a few rows there.
    per_product = (items.join(purchased.where("purchased is not null"), "order_id")
                   .groupBy("product_id", F.to_date(F.date_trunc("week", "purchased")).alias("week_start"))
                   .agg(F.count(F.lit(1)).alias("sold")))
    return (per_product.join(products.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name", "week_start").agg(F.sum("sold").alias("sold")))


def _mean(first: date, weeks: int):
    """A category's mean weekly sales over the ``weeks`` before ``first``."""
    week = F.col("week_start")
    inside = (week >= F.lit(first - timedelta(weeks=weeks))) & (week < F.lit(first))
    return F.sum(F.when(inside, F.col("sold")).otherwise(0)) / F.lit(float(weeks))


def best_span(sales: DataFrame, first: date, weeks: int) -> int:
    """The number of past weeks whose mean would have forecast the ``weeks`` before ``first`` best."""
    start = first - timedelta(weeks=weeks)
    actual = [F.sum(F.when(F.col("week_start") == F.lit(start + timedelta(weeks=i)), F.col("sold")).otherwise(0))
              .alias(f"week_{i}") for i in range(weeks)]
    means = [_mean(start, span).alias(f"mean_{span}") for span in SPANS]
    per_category = sales.groupBy("product_category_name").agg(*actual, *means)
    error = lambda span: sum((F.abs(F.col(f"mean_{span}") - F.col(f"week_{i}")) for i in range(weeks)), F.lit(0.0))
    errors = per_category.agg(*(F.sum(error(span)).alias(str(span)) for span in SPANS)).head()
    return min(SPANS, key=lambda span: errors[str(span)] or 0.0)


def demand_forecast(sales: DataFrame, first_week: str | date, weeks: int = 8) -> DataFrame:
    """Per category sold before ``first_week``, and for each of ``weeks`` weeks from then: ``items_forecast``.

    ``first_week`` must be a Monday. Sales from that day on are not looked at.
    """
    first = date.fromisoformat(str(first_week))
    if first.weekday() != 0 or weeks < 1:
        raise ValueError(f"a forecast starts on a Monday and spans at least one week: {first_week}, {weeks}")
    past = stored_copy(sales.where(F.col("week_start") < F.lit(first)), "weekly-sales")
    coming = F.explode(F.array(*(F.lit(first + timedelta(weeks=i)) for i in range(weeks))))
    expected = past.groupBy("product_category_name").agg(_mean(first, best_span(past, first, weeks)).alias("items_forecast"))
    return expected.select("product_category_name", coming.alias("week_start"), "items_forecast")
