"""Calculated order item measures: total price, margin, delivery days and installments."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import DecimalType

from retailmart import tables
from retailmart.functions.columns import any_null, any_of
from retailmart.functions.dates import days_between
from retailmart.functions.numbers import fits_money
from retailmart.operators.joins import lookup_join, semi_join
from retailmart.plans import cleaning
from retailmart.plans.cleaning import BaseTableReader
from retailmart.schema import WIDE_MONEY, Table
from retailmart.storage.scratch import materialize

# The sum or difference of two amounts up to this magnitude never overflows the money type.
_MAX_SAFE_AMOUNT = Decimal("4999999999999999.99")


@cache
def total_price() -> Column:
    """Return price plus freight, which is exact because Spark widens the precision by one digit."""
    return col("price") + col("freight_value")


@cache
def profit_margin() -> Column:
    """Return price minus freight, which is exact like :func:`total_price`."""
    return col("price") - col("freight_value")


@cache
def amounts_fit() -> Column:
    """Return whether an item's total price and margin both fit the money type."""
    return fits_money(total_price()) & fits_money(profit_margin())


@cache
def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, or null if undelivered."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


@cache
def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery, negative if early."""
    return days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )


def with_amounts(items: DataFrame, money_type: DecimalType = WIDE_MONEY) -> DataFrame:
    """Add ``total_price`` and ``profit_margin``, and rename ``price`` to ``product_price``.

    If ``money_type`` is narrower than the default, amounts that overflow it become null.
    """
    return items.select(
        *tables.ITEM_KEY,
        "product_id",
        "seller_id",
        "shipping_limit_date",
        col("price").alias("product_price"),
        "freight_value",
        total_price().try_cast(money_type).alias("total_price"),
        profit_margin().try_cast(money_type).alias("profit_margin"),
    )


def delivered_orders(orders: DataFrame, name: str = "delivery_time_days") -> DataFrame:
    """Return the delivery time in days for each delivered order."""
    delivered = orders.filter("order_delivered_customer_date IS NOT NULL")
    return delivered.select("order_id", delivery_days().alias(name))


def installments(payments: DataFrame, name: str = "payment_count") -> DataFrame:
    """Sum the installments of each order that has payments."""
    return payments.groupBy("order_id").agg(F.sum("payment_installments").alias(name))


def calculated_items(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    money_type: DecimalType = WIDE_MONEY,
) -> DataFrame:
    """Add all four measures to each item. Delivery days and installments are null if unknown."""
    order_measures = delivered_orders(orders).join(
        installments(payments), "order_id", "full"
    )
    return lookup_join(
        with_amounts(items, money_type), order_measures, "order_id", "left"
    )


def preview_calculated_items(
    staged_items: DataFrame,
    staged_orders: DataFrame,
    staged_payments: DataFrame,
    n: int = 100,
) -> DataFrame:
    """Return the first ``n`` items in key order, with their calculated measures.

    Keys are cleaned independently, so only the staged rows for these items need cleaning.
    """
    key = list(tables.ITEM_KEY)
    eligible = staged_items.filter(cleaning.RULES[tables.ORDER_ITEMS].eligible)
    preview_keys = broadcast(eligible.select(key).distinct().orderBy(key).limit(n))

    def clean_preview_rows(
        staged: DataFrame, table: Table, join_key: str | list[str]
    ) -> DataFrame:
        return cleaning.clean(staged.join(preview_keys, join_key, "left_semi"), table)

    result = calculated_items(
        clean_preview_rows(staged_items, tables.ORDER_ITEMS, key),
        clean_preview_rows(staged_orders, tables.ORDERS, "order_id"),
        clean_preview_rows(staged_payments, tables.ORDER_PAYMENTS, "order_id"),
    )
    return result.orderBy(key).limit(n)


def with_calculated_amounts(items: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add the ``calc_*`` columns listed in ``columns`` that require no join."""
    amount_fns = {"calc_total_price": total_price, "calc_profit_margin": profit_margin}
    return items.withColumns(
        {name: amount_fns[name]() for name in amount_fns if name in columns}
    )


def with_calculated_columns(
    items: DataFrame, columns: Collection[str], base: BaseTableReader
) -> DataFrame:
    """Add the ``calc_*`` columns listed in ``columns``, reading only the tables they need."""
    items = with_calculated_amounts(items, columns)
    for name, table, measure_fn in (
        ("calc_delivery_time_days", tables.ORDERS, delivered_orders),
        ("calc_payment_count", tables.ORDER_PAYMENTS, installments),
    ):
        if name in columns:
            items = lookup_join(
                items, measure_fn(base(table), name), "order_id", "left"
            )
    return items


def build_price_view(items: DataFrame) -> DataFrame:
    """Return items with their calculated total price and margin, which require no join."""
    renames = {name: f"calculated_{name}" for name in ("total_price", "profit_margin")}
    return with_amounts(items).withColumnsRenamed(renames).drop("shipping_limit_date")


@cache
def overflowed() -> Column:
    """Return whether an item's amounts overflowed the type passed to :func:`with_amounts`."""
    return any_null(["total_price", "profit_margin"])


def filter_overflowing_items(items: DataFrame) -> DataFrame:
    """Return the items whose total price or margin overflows the money type."""
    return items.filter(_may_overflow() & ~amounts_fit())


def to_quarantine_rows(overflowing_items: DataFrame) -> DataFrame:
    """Restore the source column names of overflowing items and add the quarantine reason."""
    items = overflowing_items.withColumnRenamed("product_price", "price")
    return cleaning.with_quarantine_reason(items, "amount_out_of_range")


def find_out_of_range_items(staged_items: DataFrame) -> DataFrame:
    """Return cleaned items matching :func:`filter_overflowing_items`, with both exact amounts.

    Only items with a version that may overflow need cleaning. Their keys are materialized first
    so that Spark knows how few there are and can avoid shuffling all items.
    """
    keys = materialize(staged_items.filter(_may_overflow()).select(*tables.ITEM_KEY))
    candidates = semi_join(staged_items, keys, tables.ITEM_KEY)
    return filter_overflowing_items(
        cleaning.clean(candidates, tables.ORDER_ITEMS)
    ).select(
        *tables.ITEM_KEY,
        "price",
        "freight_value",
        total_price().alias("total_price"),
        profit_margin().alias("profit_margin"),
    )


@cache
def _may_overflow() -> Column:
    """Return a prefilter that matches all overflowing items and lets Parquet skip row groups."""
    bounds = -_MAX_SAFE_AMOUNT, _MAX_SAFE_AMOUNT
    return any_of(~col(name).between(*bounds) for name in ("price", "freight_value"))
