"""Approximate aggregates with bounded error, cheap at any scale.

They map to Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both
run as partial aggregates, so only small sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1% keeps the
# estimate within a few percent with overwhelming probability).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str) -> DataFrame:
    """Estimated distinct ``column`` values per group (double)."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     quantiles: dict[str, float]) -> DataFrame:
    """Exact group size ``n`` and approximate quantiles that are actual values."""
    probs = list(quantiles.values())
    q = F.percentile_approx(column, probs, QUANTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, F.col("n").cast("long").alias("n"),
                      *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, column: str, support: float, out: str) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows, with counts.

    The per-value counts come from a partial aggregate (map-side combine), so
    only one row per value and map task is shuffled; the share threshold is
    a scalar subquery over the total. Counts are exact, which is within any
    error bound.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(support) * total).select(
        column, F.col("_n").cast("double").alias(out))
