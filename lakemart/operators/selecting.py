"""Find the rows of a large table that belong to a small set of keys.

A join would shuffle the whole table as soon as the keys are too many to be
broadcast. So the keys are first condensed into marks of a fixed greatest size,
one bit per hash value, which are broadcast instead. Rows without a mark have
none of the keys for certain, and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # hash values told apart; their bits fill at most a million rows of 64


def split_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a key of ``keys``, and those that have none.

    The first part holds every row with such a key (null counts as one) and a few
    others whose hash is the same, so a join with ``keys`` must follow where these
    matter. Column ``on`` must have the same type in both tables and is text or a
    whole number. Each part reads ``rows`` anew.
    """
    slot = F.pmod(F.xxhash64(on), F.lit(SLOTS))
    marks = (keys.select(slot.alias("_slot"))
             .groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(_slot & 63 as int)))").alias("_bits")))
    marked = (F.shiftright(slot, 6) == F.col("_word")) & (F.getbit("_bits", slot.bitwiseAND(F.lit(63))) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi"), rows.join(F.broadcast(marks), marked, "left_anti")
