"""Code and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_column


def pad_zip_prefix(col) -> Column:
    """Integer zip prefix to five-character text with leading zeros.

    The decimal digits are left-padded with ``0`` to five characters and cut
    to the first five: 1006 gives ``"01006"``, 1234567 gives ``"12345"``.
    NULL stays NULL.
    """
    return F.lpad(as_column(col).cast("string"), 5, "0")


def delivered_flag(col) -> Column:
    """1 when a delivery date was recorded at all (any text), else 0."""
    return as_column(col).isNotNull().cast("long")
