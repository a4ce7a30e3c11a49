"""Calendar and epoch helpers.

Days are calendar days in the session time zone; sessions built by
:func:`quarry.session.build_session` use UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC of a timestamp."""
    return F.unix_timestamp(_col(ts))


def epoch_text(seconds: Column | str) -> Column:
    """Whole epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    s = _col(seconds)
    part = lambda unit, size: F.lpad(F.pmod(F.floor(s / unit), F.lit(size)).cast("string"), 2, "0")
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int")).cast("string")
    return F.concat(day, F.lit(" "), part(3600, 24), F.lit(":"), part(60, 60), F.lit(":"), part(1, 60))


def date_parts(ts: Column | str, names: tuple[str, str, str] = ("year", "month", "day")) -> list[Column]:
    """Year, month and day of month of a timestamp or date, as INT columns."""
    c = _col(ts)
    return [F.year(c).alias(names[0]), F.month(c).alias(names[1]), F.dayofmonth(c).alias(names[2])]


def utc_day(ts: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates, timestamps or date text); NULL when either is NULL."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
