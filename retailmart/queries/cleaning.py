"""Build the base tables and account for the rows excluded from them.

Each function named after a table builds it and returns the stored result. Rejected rows are written
to the ``quarantine`` layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.jobs import base_layer
from retailmart.plans import cleaning, quality
from retailmart.queries.common import open_warehouse, build_base_warehouse
from retailmart.schema import Table
from retailmart.sources.extracts import Extracts


def orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build orders with a default status and no placeholder dates; quarantine conflicting rows."""
    return _build_base_table(spark, data_dir, output_dir, tables.ORDERS)


def customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build customers with a default city; quarantine rows that conflict or lack a zip prefix."""
    return _build_base_table(spark, data_dir, output_dir, tables.CUSTOMERS)


def products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build products with missing measurements set to 0; quarantine conflicting rows."""
    return _build_base_table(spark, data_dir, output_dir, tables.PRODUCTS)


def sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build sellers with a default city; quarantine rows that conflict or lack a zip prefix."""
    return _build_base_table(spark, data_dir, output_dir, tables.SELLERS)


def order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build order items, deduplicated by latest shipping limit, with missing amounts set to 0."""
    return _build_base_table(spark, data_dir, output_dir, tables.ORDER_ITEMS)


def order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build payments, deduplicated by highest value, with defaults for missing fields."""
    return _build_base_table(spark, data_dir, output_dir, tables.ORDER_PAYMENTS)


def order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reviews, deduplicated to the latest version, with blank comments set to null."""
    return _build_base_table(spark, data_dir, output_dir, tables.ORDER_REVIEWS)


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops, quarantines, deduplicates and keeps per staged table."""
    return quality.check_staged_tables(
        Extracts(spark, data_dir).staging(), cleaning.row_accounting
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base layer and count quarantined rows by table and reason."""
    return base_layer.summarize_quarantine(
        build_base_warehouse(spark, data_dir, output_dir)
    )


def constraint_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each base table only if it has no constraint violations; return a status per table."""
    staged = Extracts(spark, data_dir).staging()
    return base_layer.build_tables_strict(open_warehouse(spark, output_dir), staged)


def _build_base_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    return build_base_warehouse(spark, data_dir, output_dir, table).read(table)
