"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``year``/``to_date`` follow ``spark.sql.session.timeZone``.  Load dates
and partitions here are defined in UTC, so the day is derived from the epoch
microseconds instead, which is exact and zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(col: Column) -> Column:
    return F.year(utc_date(col))


def utc_month(col: Column) -> Column:
    return F.month(utc_date(col))


def utc_day(col: Column) -> Column:
    return F.dayofmonth(utc_date(col))
