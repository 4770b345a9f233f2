"""Money arithmetic.

Payment values arrive as doubles with two decimals. Sums of doubles change
with the order of addition, so with the partitioning; every sum of money is
therefore taken over exact decimals (or whole cents) and turned back into a
double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column

from lakemart.functions._cols import as_column

MONEY = "decimal(18,2)"


def decimal_cents(col) -> Column:
    """A money double as an exact ``decimal(18,2)`` (rounded to the cent)."""
    return as_column(col).cast(MONEY)


def cents(col) -> Column:
    """A money double as whole cents (``bigint``)."""
    return (decimal_cents(col) * 100).cast("long")


def cents_to_double(col) -> Column:
    """An exact decimal sum back to ``double``."""
    return as_column(col).cast("double")
