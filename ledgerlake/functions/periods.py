"""Day arithmetic on naive timestamps.

A day is the calendar date written in a TIMESTAMP_NTZ value; nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.date(1970, 1, 1)


def as_datetime(value) -> _dt.datetime:
    """Accept a datetime, a date (midnight) or ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime.combine(value, _dt.time())
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def ts_lit(value) -> Column:
    """A naive timestamp literal.

    Built from text: a Python datetime literal would be read in the process's
    zone and shifted by the session zone on its way to TIMESTAMP_NTZ.
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def to_day(c="dt") -> Column:
    """``DATE(dt)``: the calendar day of a naive timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def midnight(day) -> _dt.datetime:
    return _dt.datetime.combine(as_date(day), _dt.time())


def whole_day_bounds(start, end) -> tuple[_dt.date, _dt.date]:
    """``lo`` = ``start`` rounded up to a day, ``hi`` = ``end`` rounded down to a day.

    Whole days of the range are ``lo <= day < hi``; the range has none when
    ``lo >= hi``.
    """
    s, e = as_datetime(start), as_datetime(end)
    lo = s.date() if s == midnight(s) else s.date() + _dt.timedelta(days=1)
    return lo, e.date()


def epoch_seconds_of_midnight(day: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to the midnight starting ``day``, read as UTC."""
    return F.datediff(day, F.lit(EPOCH)).cast("bigint") * F.lit(86400)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a naive timestamp read as UTC, zone-independent."""
    return (epoch_seconds_of_midnight(F.to_date(ts))
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def day_offset(c="dt", today=None) -> Column:
    """Whole days from ``today`` (default: the current date) to the day of ``c``;
    negative in the past."""
    base = F.current_date() if today is None else date_lit(today)
    return F.datediff(to_day(c), base)
