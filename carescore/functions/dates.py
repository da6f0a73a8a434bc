"""Date-range defaults shared by the history views."""

from __future__ import annotations

import datetime as _dt

from carescore import DEFAULT_AS_OF

DEFAULT_SPAN_DAYS = 90


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def default_end(as_of=DEFAULT_AS_OF) -> _dt.date:
    return as_date(as_of)


def resolve_range(d1=None, d2=None, as_of=DEFAULT_AS_OF):
    """(d1, d2) as dates; if either is missing both become the 90 days ending on as_of's date."""
    if d1 is None or d2 is None:
        end = default_end(as_of)
        return end - _dt.timedelta(days=DEFAULT_SPAN_DAYS), end
    return as_date(d1), as_date(d2)
