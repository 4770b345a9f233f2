"""Choosing rows by rank within groups.

``first_in_group`` picks one row per group with an ordinary aggregate
(``min`` over a struct whose fields encode the ordering), so it runs with a
map-side partial aggregate and never gathers a group into one task.

``top_n_per_group`` keeps the first ``n`` rows of each group with a
``row_number`` window filtered to ``<= n``; Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so at most ``n`` rows per group leave
each map task even when one group holds most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_key(value: Column, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that sort ``value`` as asked under ascending ``min``.

    Descending order is only defined for numbers (it negates the value).
    """
    null_flag = value.isNull() if nulls_last else value.isNotNull()
    return [null_flag, -value if descending else value]


def first_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row smallest by ``order``.

    ``order`` is a list of sortable columns (see ``rank_key``); the payload
    columns also break remaining ties, so the choice is deterministic.
    """
    fields = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``position``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(window)).where(F.col(position) <= n)
