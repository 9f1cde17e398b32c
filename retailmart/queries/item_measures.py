"""Order item measures (total price, margin, delivery days, installments) as views and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.jobs import measures
from retailmart.plans.item_measures import preview_calculated_items
from retailmart.queries.common import open_warehouse, build_base_warehouse
from retailmart.sources.extracts import Extracts


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``calculated_items`` view of all items with their measures."""
    measures.publish_view(Extracts(spark, data_dir).clean)
    return spark.table(measures.CALCULATED_VIEW)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of :func:`view`, ordered by key."""
    return preview_calculated_items(
        *map(Extracts(spark, data_dir).staged, tables.MEASURE_SOURCE_TABLES)
    )


def table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measures to a keyed table with load timestamps and return it."""
    warehouse = open_warehouse(spark, output_dir)
    measures.build_table(warehouse, Extracts(spark, data_dir).clean)
    return warehouse.read(tables.CALCULATED_ITEMS)


def in_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the four ``calc_*`` columns to the base items table and return it."""
    warehouse = build_base_warehouse(spark, data_dir, output_dir, tables.ORDER_ITEMS)
    measures.add_columns(warehouse, Extracts(spark, data_dir).clean)
    return warehouse.read(warehouse.as_stored(tables.ORDER_ITEMS))


def price_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize total price and margin per item, with its product, seller, price and freight."""
    warehouse = open_warehouse(spark, output_dir)
    measures.build_price_view(warehouse, Extracts(spark, data_dir).clean)
    return warehouse.read(tables.PRICE_VIEW)


def margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ``item_margins`` view: the key, total price and margin from :func:`price_view`."""
    price_view(spark, data_dir, output_dir)
    return spark.table(measures.SHORT_PRICE_VIEW)


def all_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all four representations of the measures and return the row count of each."""
    warehouse = build_base_warehouse(
        spark, data_dir, output_dir, *tables.MEASURE_SOURCE_TABLES
    )
    measures.build(warehouse)
    return measures.form_sizes(warehouse)
