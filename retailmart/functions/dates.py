"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    month,
    to_date,
    trunc,
    when,
    year,
)

from retailmart.functions.columns import ColumnOrName, as_column
from retailmart.schema import TIMESTAMP

# Sentinel value that source systems send for a missing date.
PLACEHOLDER_TIMESTAMP = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"


def placeholder_to_null(timestamp: ColumnOrName) -> Column:
    """Replace ``PLACEHOLDER_TIMESTAMP`` with null."""
    timestamp = as_column(timestamp)
    return when(timestamp != expr(PLACEHOLDER_TIMESTAMP), timestamp)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries from ``start`` to ``end``: 23:59:59 to 00:00:01 is one day."""
    return datediff(end, start)


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``: January 31 to February 1 is one month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def date_key(date: ColumnOrName) -> Column:
    """Return the date as an integer in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def sunday_week_of_year(date: ColumnOrName) -> Column:
    """Return the week of the year, with weeks starting on Sunday and January 1 in week 1."""
    return floor((dayofyear(date) - dayofweek(date) + 13) / 7)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return date_format(as_column(date).cast(TIMESTAMP), "EEEE")


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name."""
    return date_format(as_column(date).cast(TIMESTAMP), "MMMM")
