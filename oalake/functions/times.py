"""Run-time literals and time arithmetic.

Jobs receive their run time as ``as_of`` instead of reading the clock, so a run
can be repeated.  Bounds are computed once here and enter the plan as literals,
which Catalyst folds and pushes to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y-%m-%dT%H%M%S"


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or an ISO text and return a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    return dt.datetime.fromisoformat(text)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ts(value) -> Column:
    """A ``timestamp_ntz`` literal."""
    moment = as_datetime(value)
    return F.lit(moment.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def day(value) -> Column:
    """A ``date`` literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def minus(value, **delta) -> dt.datetime:
    return as_datetime(value) - dt.timedelta(**delta)


def stamp(value) -> str:
    """Feed file time stamp, ``yyyy-MM-dd'T'HHmmss`` in UTC."""
    return as_datetime(value).strftime(STAMP_FORMAT)


def next_weekly_export(as_of, weekday: int = 3, hour: int = 8) -> dt.datetime:
    """First export slot strictly after ``as_of``: Thursday (weekday 3) at 08:00 UTC.

    At exactly the slot time the next week's slot is returned.
    """
    now = as_datetime(as_of)
    candidate = dt.datetime(now.year, now.month, now.day, hour) + dt.timedelta(
        days=(weekday - now.weekday()) % 7)
    if candidate <= now:
        candidate += dt.timedelta(days=7)
    return candidate


def within(col: Column, start, end, *, include_start: bool = False) -> Column:
    """``start < col <= end`` (or ``start <= col <= end``) with literal bounds."""
    lower = col >= ts(start) if include_start else col > ts(start)
    return lower & (col <= ts(end))


def between(col: Column, start, end) -> Column:
    """Inclusive ``BETWEEN`` with literal bounds."""
    return (col >= ts(start)) & (col <= ts(end))
