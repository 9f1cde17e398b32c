"""Exact arithmetic on monetary amounts and integers, and feature scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, least, lit, log1p

from retailmart.functions.columns import ColumnOrName, as_column
from retailmart.schema import DOUBLE, INT, MONEY, MONEY_SUM


def fits_money(amount: ColumnOrName) -> Column:
    """Return whether a non-null ``amount`` fits in decimal(18,2)."""
    return as_column(amount).try_cast(MONEY).isNotNull()


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, keeping the result type stable across repeated aggregations."""
    return F.sum(amount).cast(MONEY_SUM)


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def truncated_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the integer mean, truncated toward zero: 1, 2, 2 give 1 and -1, -2, -2 give -1."""
    return call_function("div", total, count).cast(INT)


def clamp(number: ColumnOrName, low: int, high: int) -> Column:
    """Clamp ``number`` to ``[low, high]``, returning ``low`` for null."""
    return least(greatest(number, lit(low)), lit(high))


def log_scale(number: ColumnOrName) -> Column:
    """Return ln(1 + x), treating null and negative values as 0."""
    return log1p(greatest(as_column(number).cast(DOUBLE), lit(0.0)))
