"""Data quality checks that report violations without modifying any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.operators.constraints import length_profile, null_profile
from retailmart.plans import item_measures, quality, star
from retailmart.schema import Table
from retailmart.sources.extracts import Extracts


def unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging; a ``version_count`` of 1 indicates exact duplicates."""
    staged = Extracts(spark, data_dir).staging()
    return quality.check_staged_tables(staged, quality.repeated_key_values)


def not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each staged column that the base layer requires."""
    return quality.check_staged_tables(
        Extracts(spark, data_dir).staging(), null_profile
    )


def max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged strings against each column's maximum length, in UTF-16 code units."""
    return quality.check_staged_tables(
        Extracts(spark, data_dir).staging(), length_profile
    )


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per combination of constraint violations, to show which ones co-occur."""
    return quality.check_staged_tables(
        Extracts(spark, data_dir).staging(), quality.violation_patterns
    )


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the base tables."""
    return quality.check_foreign_keys(
        _read_base_ids(spark, data_dir), quality.missing_ids
    )


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find :func:`foreign_keys` orphans that match a parent when ignoring case and trailing spaces."""
    return quality.check_foreign_keys(
        _read_base_ids(spark, data_dir), quality.near_misses
    )


def money_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose total price or margin overflows the stored money type."""
    return item_measures.find_out_of_range_items(
        Extracts(spark, data_dir).staged(tables.ORDER_ITEMS)
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with out-of-sequence timestamps, which would distort delivery times."""
    return quality.find_timeline_violations(
        Extracts(spark, data_dir).clean(tables.ORDERS)
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items excluded from the fact table, with all reasons and the excluded amount."""
    return star.find_excluded_items(
        *map(Extracts(spark, data_dir).clean, tables.SALES_TABLES)
    )


def _read_base_ids(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    extracts = Extracts(spark, data_dir)
    last_id_columns = {
        tables.ORDER_ITEMS: "seller_id",
        tables.ORDER_REVIEWS: "order_id",
    }
    return {
        table: extracts.clean(table, last_id_columns.get(table))
        for table in tables.BASE_TABLES
    }
