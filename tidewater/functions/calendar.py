"""Calendar arithmetic and date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(as_date(value)).cast("date")


def lit_timestamp(value) -> Column:
    """A wall-clock timestamp literal, read in the session zone (UTC for all jobs)."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_key(c) -> Column:
    """yyyymmdd integer key of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return F.trunc(d, "month")


def sunday_week(c) -> Column:
    """Week of year with weeks starting on Sunday; January 1 is always in week 1."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def same_day_last_year(d: dt.date) -> dt.date:
    """The same calendar day a year earlier; February 29 maps to February 28."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def date_spine(spark: SparkSession, start, end, name: str = "d") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive (a bounded, data-independent range)."""
    s, e = as_date(start), as_date(end)
    days = (e - s).days + 1
    return spark.range(max(days, 0)).select(F.date_add(lit_date(s), F.col("id").cast("int")).alias(name))


def month_spine(spark: SparkSession, start, end, name: str = "month_start") -> DataFrame:
    """Month starts from ``start``'s month to ``end``'s month inclusive."""
    s, e = as_date(start).replace(day=1), as_date(end).replace(day=1)
    n = (e.year - s.year) * 12 + (e.month - s.month) + 1
    return spark.range(max(n, 0)).select(F.add_months(lit_date(s), F.col("id").cast("int")).alias(name))
