"""Joins whose keys may be very unevenly spread.

One key may hold a large share of all rows, and a shuffle would send them all to
one task. Such keys are measured first. There are few of them by definition, so
their lookup rows are broadcast and their many rows stay where they are; all
other rows take an ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 0.001  # of all rows; at most 1,000 keys can exceed it


def frequent_keys(rows: DataFrame, on: Sequence[str], share: float = FREQUENT_SHARE) -> DataFrame:
    """The keys that more than ``share`` of the rows hold, at most ``1 / share`` of them."""
    total = rows.agg(F.count("*").alias("total")).scalar()
    counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
    return counts.where(F.col("_rows") > total * F.lit(share)).select(*on)


def join_spread(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """``rows`` joined to ``lookup``, an ``inner`` or ``left`` join, without one task per frequent key.

    ``lookup`` must hold at most one row per key. ``rows`` is read three times:
    to count its keys, for the frequent ones and for the rest, so pass stored or
    cheap rows. Null keys match nothing.
    """
    on = list(on)
    frequent = F.broadcast(frequent_keys(rows, on, share))
    apart = (rows.join(frequent, on, "left_semi")
             .join(F.broadcast(lookup.join(frequent, on, "left_semi")), on, how))
    rest = rows.join(frequent, on, "left_anti").join(lookup, on, how)
    return apart.unionByName(rest)
