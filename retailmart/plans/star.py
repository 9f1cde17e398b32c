"""Star schema rows: the date dimension, sold items, and items excluded from the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    sequence,
    to_date,
    year,
)

from retailmart import tables
from retailmart.functions import dates
from retailmart.functions.columns import any_null, any_of
from retailmart.operators.joins import lookup_join, rejoin_preserving_partitioning
from retailmart.plans.item_measures import (
    amounts_fit,
    delivery_days,
    overflowed,
    total_price,
    with_amounts,
)
from retailmart.schema import MONEY

UNKNOWN_CATEGORY = "Unknown"

SUNDAY, SATURDAY = 1, 7


def category_or_unknown() -> Column:
    """Return the product category for reports, replacing null with ``UNKNOWN_CATEGORY``."""
    return coalesce("product_category_name", lit(UNKNOWN_CATEGORY))


def purchase_day() -> Column:
    """Return the date on which an order was placed."""
    return to_date("order_purchase_timestamp")


def calendar(orders: DataFrame) -> DataFrame:
    """Build the date dimension from first purchase to last delivery (estimated if undelivered)."""
    end_date = coalesce(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    day = col("full_date")
    days = (
        orders.select(
            F.min(purchase_day()).alias("first"), F.max(to_date(end_date)).alias("last")
        )
        .filter("first <= last")
        .select(explode(sequence("first", "last")).alias("full_date"))
        .select(
            dates.date_key(day).alias("date_key"),
            day,
            dayofweek(day).alias("day_of_week"),
            dates.day_name(day).alias("day_name"),
            dayofmonth(day).alias("day_of_month"),
            dayofyear(day).alias("day_of_year"),
            dates.sunday_week_of_year(day).alias("week_of_year"),
            month(day).alias("month_number"),
            dates.month_name(day).alias("month_name"),
            quarter(day).alias("quarter"),
            year(day).alias("year"),
            dayofweek(day).isin(SUNDAY, SATURDAY).alias("is_weekend"),
        )
    )
    return tables.DIM_DATE.conform(days)


def sold_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return the fact table's items, joined to their order, customer, product and seller.

    An item qualifies if all four joins match and its amounts do not overflow. If dimensions are
    passed instead of base tables, the result includes their surrogate keys. Spark prunes any
    columns that the caller does not use.
    """
    return join_sold_items(
        join_orders_to_customers(orders, customers), items, products, sellers
    )


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers and add ``delivery_time_days``."""
    enriched_orders = orders.withColumn("delivery_time_days", delivery_days())
    return lookup_join(enriched_orders, customers, "customer_id")


def join_sold_items(
    customer_orders: DataFrame, items: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Build :func:`sold_items` from :func:`join_orders_to_customers`, items, products and sellers."""
    return _join_dimensions(
        with_amounts(items, MONEY).filter(~overflowed()),
        customer_orders,
        *dimensions,
        "inner",
    )


def with_sold_flag(
    customer_orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Join like :func:`join_sold_items`, but keep all items and flag qualifying ones ``is_sold``."""
    lookups = {
        "has_order": customer_orders,
        "has_product": products,
        "has_seller": sellers,
    }
    flagged_lookups = (
        df.withColumn(flag_col, lit(True)) for flag_col, df in lookups.items()
    )
    joined = _join_dimensions(with_amounts(items, MONEY), *flagged_lookups, "left")
    return joined.withColumn("is_sold", ~any_null(tuple(lookups)) & ~overflowed()).drop(
        *lookups
    )


def build_fact_candidates(
    items: DataFrame, orders: DataFrame, customers: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Return fact rows before surrogate key assignment, plus all items whose amounts overflowed."""
    fact = tables.FACT_ORDER_ITEMS
    customer_orders = join_orders_to_customers(orders, customers)
    items = with_amounts(items, MONEY)
    joined = rejoin_preserving_partitioning(
        items, _join_dimensions(items, customer_orders, *dimensions, "left"), fact.key
    )
    has_foreign_keys = ~any_null(fk.column for fk in fact.foreign_keys)
    return joined.filter(has_foreign_keys | overflowed()).select(
        *fact.key, *fact.attributes
    )


def find_excluded_items(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return the items excluded by :func:`sold_items`, with a flag for each exclusion reason."""

    def with_match_flag(df: DataFrame, parents: DataFrame, entity: str) -> DataFrame:
        parent_keys = parents.select(f"{entity}_id", lit(True).alias(f"has_{entity}"))
        return lookup_join(df, parent_keys, f"{entity}_id", "left")

    joined = with_match_flag(
        with_match_flag(items, sellers, "seller"), products, "product"
    )
    joined = lookup_join(
        joined, with_match_flag(orders, customers, "customer"), "order_id", "left"
    )
    reasons = {
        "missing_order": isnull("customer_id"),
        "missing_customer": isnotnull("customer_id") & isnull("has_customer"),
        "missing_product": isnull("has_product"),
        "missing_seller": isnull("has_seller"),
        "out_of_range": ~amounts_fit(),
    }
    excluded = joined.withColumns(reasons).filter(any_of(reasons.values()))
    return excluded.select(
        *tables.ITEM_KEY, *reasons, total_price().alias("total_price")
    )


def _join_dimensions(
    df: DataFrame,
    customer_orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    how: str,
) -> DataFrame:
    df = lookup_join(
        lookup_join(df, sellers, "seller_id", how), products, "product_id", how
    )
    # Join orders last so that downstream order counts can reuse the partitioning.
    return lookup_join(df, customer_orders, "order_id", how)
