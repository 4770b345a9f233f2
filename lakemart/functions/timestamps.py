"""Timestamp parsing and wall-clock arithmetic.

Exported timestamps are text. ``coerce_timestamp`` accepts exactly the ISO
forms ``YYYY-MM-DD``, optionally followed by a space or ``T`` and
``HH:MM:SS`` with an optional ``.`` and 1 to 6 fraction digits, after trimming
white space. Each value is parsed on its own; anything else (other layouts,
junk, impossible dates such as February 30 or month 13) becomes NULL and never
raises, also under ANSI mode.

All results are ``timestamp_ntz`` (wall-clock values without a zone). The
difference helpers work from calendar fields so that they never depend on the
session time zone or its daylight-saving rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_column
from lakemart.functions.text import strip_whitespace

# Accepted layout: date, or date and time with up to microsecond fraction.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"
_LAYOUT_FIELDS = ("YYYY", "MM", "DD", "HH", "SS")


def coerce_timestamp(col, layout: str | None = None) -> Column:
    """Parse exported timestamp text to ``timestamp_ntz``; invalid text gives NULL.

    ``layout`` names another form than ISO, such as ``DD/MM/YYYY HH:MM:SS``:
    a year, a month and a day, then optionally a time. Only text in that form
    is read then.
    """
    text = strip_whitespace(col)
    if layout is not None:
        pattern, iso = _layout_pattern(layout)
        text = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso))
    parsed = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if layout is not None:
        return parsed
    # Nearly all values have nothing to trim, and trimming costs more than parsing.
    raw = as_column(col).cast("string")
    return F.when(raw.rlike(ISO_TIMESTAMP_PATTERN[:-1] + r"\z"), raw.try_cast("timestamp_ntz")).otherwise(parsed)


def _layout_pattern(layout: str) -> tuple[str, str]:
    """The regular expression of a layout, and the replacement that puts its fields into ISO order."""
    date, clock, time = layout.partition("HH")
    pieces = re.split("(YYYY|MM|DD)", date) + (re.split("(HH|MM|SS)", clock + time) if clock else [])
    fields = [piece for piece in pieces if piece in _LAYOUT_FIELDS]
    if sorted(fields[:3]) != ["DD", "MM", "YYYY"] or fields[3:] not in ([], ["HH", "MM", "SS"]):
        raise ValueError(f"a date layout needs YYYY, MM and DD, then nothing or HH, MM and SS: {layout!r}")
    pattern = "".join(rf"(\d{{{len(p)}}})" if p in _LAYOUT_FIELDS else re.escape(p) for p in pieces)
    year, month, day = (f"${fields.index(name) + 1}" for name in ("YYYY", "MM", "DD"))
    return f"^{pattern}$", f"{year}-{month}-{day}" + (" $4:$5:$6" if clock else "")


def calendar_days_between(start, end) -> Column:
    """Whole calendar days from the date part of ``start`` to that of ``end``.

    A purchase at 23:59 and a delivery at 00:01 the next day are 1 day apart;
    negative values are kept. Returns ``bigint``.
    """
    return F.datediff(F.to_date(as_column(end)), F.to_date(as_column(start))).cast("long")


def wallclock_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, zone-free."""
    ts = as_column(col)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (days * 86_400 + seconds) * 1_000_000 + fraction


def wallclock_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (double, microsecond exact, zone-free)."""
    return (wallclock_micros(end) - wallclock_micros(start)) / F.lit(1_000_000.0)
