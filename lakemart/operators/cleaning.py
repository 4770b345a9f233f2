"""The generic cleaning chain applied to raw tables.

A recipe names text columns to normalise, timestamp columns to parse and
whether to drop repeated rows. Steps always run in that order. A listed
column that the table lacks is skipped with a warning naming it; columns that
are not listed pass through untouched, in their original order.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakemart.functions import coerce_timestamp, normalize_text

log = logging.getLogger(__name__)


def _present(df: DataFrame, columns: Iterable[str], step: str) -> list[str]:
    present = []
    for name in columns:
        if name in df.columns:
            present.append(name)
        else:
            log.warning("%s: column '%s' not found, skipped", step, name)
    return present


def normalize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each listed text column by its normalised text."""
    present = _present(df, columns, "normalize_columns")
    return df.withColumns({c: normalize_text(c) for c in present}) if present else df


def coerce_timestamp_columns(df: DataFrame, columns: Iterable[str], date_layout: str | None = None) -> DataFrame:
    """Replace each listed text column by its parsed ``timestamp_ntz``."""
    present = _present(df, columns, "coerce_timestamp_columns")
    return df.withColumns({c: coerce_timestamp(c, date_layout) for c in present}) if present else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (NULLs equal).

    Planned as a hash aggregate over all columns with a map-side partial
    step, so a row repeated many times is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def clean_table(df: DataFrame, text_columns: Iterable[str] = (),
                timestamp_columns: Iterable[str] = (),
                drop_repeats: bool = False, date_layout: str | None = None) -> DataFrame:
    """Normalise text columns, parse timestamp columns, then optionally dedup.

    With every step off the input is returned unchanged. Timestamps are ISO
    text unless ``date_layout`` names another form (see ``coerce_timestamp``).
    """
    out = normalize_columns(df, text_columns)
    out = coerce_timestamp_columns(out, timestamp_columns, date_layout)
    return dedup_rows(out) if drop_repeats else out
