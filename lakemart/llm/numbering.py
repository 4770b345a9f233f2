"""Gapless numbers and running sums within groups of any size.

A plain window over a group puts the whole group into one task. Here rows are
dealt into buckets by a hash of their key; a small table of bucket totals gives
each bucket its start, and windows run within single buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def bucket_count(rows: int) -> int:
    """Buckets for groups of up to ``rows`` rows; grows with the rows."""
    return max(16, -(-rows // ROWS_PER_BUCKET))


def running_sum(rows: DataFrame, groups: Sequence[str], key: Column, size: Column,
                buckets: int, name: str, order: Column | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``size`` over all rows before this one in its group.

    The order is fixed by a hash of ``key``, which must tell the rows of a group
    apart for reruns to agree. Null groups form a group of their own. Where ``order``
    is given, numbers from 0 to about the count of rows, it comes before the key, and
    buckets are ranges of it.
    """
    rows = rows.withColumn("_size", size).withColumn("_order", F.xxhash64(key) if order is None else order)
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)) if order is None
                           else F.floor(F.col("_order") / ROWS_PER_BUCKET))
    by_bucket = [*groups, "_bucket"]
    starts = rows.groupBy(*by_bucket).agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    starts = starts.select(*(F.col(c).alias(f"_{c}_at") for c in by_bucket), "_start")
    within = (Window.partitionBy(*by_bucket).orderBy("_order", key)
              .rowsBetween(Window.unboundedPreceding, -1))
    matches = [F.col(c).eqNullSafe(F.col(f"_{c}_at")) for c in by_bucket]
    return (rows.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .join(starts, reduce(and_, matches), "left")
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_size", "_order", "_bucket", "_within", "_start", *(f"_{c}_at" for c in by_bucket)))
