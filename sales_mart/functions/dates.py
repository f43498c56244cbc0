"""Calendar attributes of timestamps and dates, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """Eight-character day key, ``yyyyMMdd``."""
    return F.date_format(c, "yyyyMMdd")


def month_key(c: Column) -> Column:
    """Month as ``yyyy-MM`` text."""
    return F.date_format(c, "yyyy-MM")


def iso_week(c: Column) -> Column:
    """ISO 8601 week number, 1-53 (weeks start on Monday)."""
    return F.weekofyear(c)


def iso_weekday(c: Column) -> Column:
    """ISO day number: 1 Monday ... 7 Sunday."""
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def iso_year(c: Column) -> Column:
    """Week-based year of ISO 8601: the calendar year of the week's Thursday."""
    d = F.to_date(c)
    thursday = F.date_add(d, (F.lit(4) - iso_weekday(d)).cast("int"))
    return F.year(thursday)


def is_weekend(c: Column) -> Column:
    """1 on Saturday or Sunday, 0 otherwise and for NULL."""
    return F.when(F.dayofweek(c).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(c: Column) -> list[Column]:
    """date_id, day, month, year, quarter, week_number and is_weekend of a timestamp or date."""
    return [
        date_key(c).alias("date_id"),
        F.dayofmonth(c).alias("day"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        iso_week(c).alias("week_number"),
        is_weekend(c).alias("is_weekend"),
    ]


def day_range_predicate(c: Column, day) -> Column:
    """Rows whose timestamp falls on ``day`` (a date), as a half-open range.

    A range on the raw column is pushed into Parquet and JDBC scans, unlike a text prefix.
    """
    start = F.lit(day).cast("timestamp_ntz")
    end = F.date_add(F.lit(day), 1).cast("timestamp_ntz")
    return (c >= start) & (c < end)


def before_day_predicate(c: Column, day) -> Column:
    """Rows whose timestamp is earlier than the start of ``day``."""
    return c < F.lit(day).cast("timestamp_ntz")


def _seconds_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c).cast("double")


def _micros_between(later: Column, earlier: Column) -> Column:
    # Calendar days plus the difference of the wall-clock times: no daylight-saving shift
    # whatever the session zone (a zone-aware difference would move by an hour across one).
    days = F.datediff(F.to_date(later), F.to_date(earlier))
    return (days * 86400 + (_seconds_of_day(later) - _seconds_of_day(earlier))) * F.lit(1e6)


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``; NULL if either is NULL."""
    return _micros_between(later, earlier) / F.lit(3.6e9)


def days_between_ts(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``; NULL if either is NULL."""
    return _micros_between(later, earlier) / F.lit(8.64e10)
