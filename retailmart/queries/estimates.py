"""Approximate aggregations for tables too large to aggregate exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.plans import estimates
from retailmart.queries.common import open_warehouse
from retailmart.schema import Table
from retailmart.sources.extracts import Extracts


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by state with approximate order and customer counts."""
    return estimates.estimate_sales_by_state(Extracts(spark, data_dir).sold_items())


def delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of delivery days per category."""
    read_clean = Extracts(spark, data_dir).clean
    items = read_clean(tables.ORDER_ITEMS, through="product_id")
    return estimates.estimate_delivery_percentiles(
        items, read_clean(tables.ORDERS), read_clean(tables.PRODUCTS)
    )


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products by share of units sold, with approximate unit counts."""
    items = Extracts(spark, data_dir).clean(tables.ORDER_ITEMS, through="product_id")
    return estimates.estimate_best_selling_products(items)


def active_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches and use them to estimate monthly and 12-month active buyers."""
    read_clean = Extracts(spark, data_dir).clean
    warehouse = open_warehouse(spark, output_dir)
    sketches = estimates.build_monthly_buyer_sketches(
        read_clean(tables.ORDERS), read_clean(tables.CUSTOMERS)
    )
    table = Table.like("derived", "monthly_buyers", sketches.schema)
    warehouse.replace(table, sketches)
    return estimates.estimate_active_buyers(warehouse.read(table))
