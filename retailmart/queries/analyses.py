"""Running and rolling metrics per customer and per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.concurrency import map_concurrently
from retailmart.jobs import analyses
from retailmart.plans import cleaning, customer_sales
from retailmart.plans.cleaning import BaseTableReader
from retailmart.queries.common import open_warehouse
from retailmart.sources.extracts import Extracts
from retailmart.storage.scratch import materialize


def customer_running_sales_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 purchases by customer, with running total, price rank and sequence."""
    extracts = Extracts(spark, data_dir)
    items_table = tables.ORDER_ITEMS
    return customer_sales.running_sales_top(
        extracts.staged(items_table).filter(cleaning.RULES[items_table].eligible),
        extracts.clean(tables.ORDERS),
        clean_items=lambda staged: cleaning.clean(staged, items_table, through="price"),
    )


def customer_sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with customer totals, location and category.

    Also publishes the result as a view with the same name as this function.
    """
    read_base = _make_base_reader(spark, data_dir, items_through="price")
    return analyses.publish_view(analyses.CUSTOMER_VIEW, read_base)


def customer_running_total_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its customer's running total; tied timestamps share the same total."""
    read_base = _make_base_reader(spark, data_dir, items_through="price")
    return customer_sales.totals_to_date(
        read_base(tables.ORDER_ITEMS), read_base(tables.ORDERS)
    )


def category_delivery_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 deliveries by category.

    Includes the overall, rolling and cumulative averages of delivery days.
    """
    return analyses.CATEGORY_TOP.rows(
        _make_base_reader(spark, data_dir, items_through="product_id")
    )


def category_delivery_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery with its category averages and percent rank.

    Also publishes the result as a view with the same name as this function.
    """
    read_base = _make_base_reader(spark, data_dir, items_through="product_id")
    return analyses.publish_view(analyses.CATEGORY_VIEW, read_base)


def publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the inputs once, publish both views and top-N lists, and return row and group counts."""
    read_base = _make_base_reader(spark, data_dir, "price")
    warehouse = open_warehouse(spark, output_dir)
    cleaned = dict(
        map_concurrently(
            spark, analyses.ANALYSED_TABLES, lambda t: (t, materialize(read_base(t)))
        )
    )
    analyses.publish(warehouse, lambda table: cleaned[table])
    return analyses.output_sizes(warehouse)


def _make_base_reader(
    spark: SparkSession, data_dir: str, items_through: str
) -> BaseTableReader:
    """Return a reader of cleaned extracts that omits the item columns after ``items_through``."""
    extracts = Extracts(spark, data_dir)
    return lambda t: extracts.clean(
        t, items_through if t == tables.ORDER_ITEMS else None
    )
