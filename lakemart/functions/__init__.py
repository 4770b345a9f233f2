"""Column expressions: each takes and returns a ``Column``."""

from lakemart.functions.codes import delivered_flag, pad_zip_prefix
from lakemart.functions.money import cents, cents_to_double, decimal_cents
from lakemart.functions.text import fold_accents, normalize_text, squeeze_whitespace, strip_whitespace
from lakemart.functions.timestamps import (
    calendar_days_between,
    coerce_timestamp,
    wallclock_micros,
    wallclock_seconds_between,
)

__all__ = [
    "calendar_days_between",
    "cents",
    "cents_to_double",
    "coerce_timestamp",
    "decimal_cents",
    "delivered_flag",
    "fold_accents",
    "normalize_text",
    "pad_zip_prefix",
    "squeeze_whitespace",
    "strip_whitespace",
    "wallclock_micros",
    "wallclock_seconds_between",
]
