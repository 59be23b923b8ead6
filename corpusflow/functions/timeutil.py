"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1_000_000).cast("long")


def later_than(start: str | Column, end: str | Column, seconds: int) -> Column:
    """True when ``end`` is more than ``seconds`` after ``start``, compared to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) > F.lit(int(seconds) * 1_000_000)
