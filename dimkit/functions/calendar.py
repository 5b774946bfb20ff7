"""Calendar keys and day arithmetic used by the date dimension and fact loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """The calendar day of a timestamp (time of day dropped)."""
    return F.to_date(_col(ts))


def date_key_of_day(day: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date, computed arithmetically.

    Works on dates and on ``timestamp_ntz`` values alike and never consults
    the session time zone.
    """
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` key of the day of a timestamp without time zone."""
    return date_key_of_day(ts)


def sunday_based_weekday(day: str | Column) -> Column:
    """Weekday numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(day)) - 1).cast("int")


def hour_minute_key(ts: str | Column) -> Column:
    """Minute of the day (hour * 60 + minute), seconds dropped."""
    t = _col(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def in_calendar(day: str | Column, start: dt.date, days: int) -> Column:
    """True when the day lies in ``[start, start + days)``; NULL days are outside."""
    end = start + dt.timedelta(days=days - 1)
    d = _col(day)
    return F.coalesce(d.between(F.lit(start), F.lit(end)), F.lit(False))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the wall-clock value given.

    Going through text keeps the session time zone out of the conversion.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
