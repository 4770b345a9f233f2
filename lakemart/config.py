"""Process-wide defaults of the jobs.

``as_of`` is the reference date of recency metrics. Jobs use the value they
are given, else the default set here, else the run date.
"""

from __future__ import annotations

import datetime as dt

_DEFAULTS: dict[str, object] = {"as_of": None}


def set_default_as_of(value: dt.date | str | None) -> None:
    """Fix the reference date used by jobs that are not given one."""
    _DEFAULTS["as_of"] = None if value is None else str(value)


def resolve_as_of(value: dt.date | str | None = None) -> str | None:
    """The given date, else the configured default, else None (the run date)."""
    if value is not None:
        return str(value)
    return _DEFAULTS["as_of"]
