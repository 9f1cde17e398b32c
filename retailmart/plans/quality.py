"""Data quality reports across the tables of a layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, struct

from retailmart import tables
from retailmart.functions.columns import any_null
from retailmart.functions.dates import days_between
from retailmart.functions.text import fold_case
from retailmart.operators.constraints import (
    count_key_versions,
    find_orphan_keys,
    with_violations,
)
from retailmart.operators.frames import union_with_label
from retailmart.operators.joins import lookup_join
from retailmart.schema import Table

# Maps each rule name to (order event column, column of the event it must not precede).
TIMELINE_RULES = {
    "approved_before_purchase": ("order_approved_at", "order_purchase_timestamp"),
    "carrier_before_purchase": (
        "order_delivered_carrier_date",
        "order_purchase_timestamp",
    ),
    "delivered_before_purchase": (
        "order_delivered_customer_date",
        "order_purchase_timestamp",
    ),
    "delivered_before_carrier": (
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
    ),
    "estimate_before_purchase": (
        "order_estimated_delivery_date",
        "order_purchase_timestamp",
    ),
}


def get_staging_name(table: Table) -> str:
    """Return the staging table name used for ``table`` in reports."""
    return f"stg_{table.name}"


def check_staged_tables(
    staged: Mapping[Table, DataFrame], check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Run ``check`` on each staged table and union the results, labelled by ``table_name``."""
    results = {
        get_staging_name(table): check(rows, table) for table, rows in staged.items()
    }
    return union_with_label(results, "table_name")


def check_foreign_keys(
    base: Mapping[Table, DataFrame],
    check: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Run ``check(children, parents, column)`` per base table foreign key, labelled by ``link``."""
    results = {
        f"{child.name}.{fk.column}": check(base[child], base[fk.parent], fk.column)
        for child, fk in tables.BASE_FOREIGN_KEYS
    }
    return union_with_label(results, "link")


def repeated_key_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return duplicate non-null keys as strings, with their row and version counts."""
    duplicates = count_key_versions(rows.filter(~any_null(table.key)), table.key)
    key_value = concat_ws("/", *table.key).alias("key_value")
    return duplicates.select(key_value, "row_count", "version_count")


def violation_patterns(rows: DataFrame, table: Table) -> DataFrame:
    """Count rows per set of violated constraints. The empty set counts the valid rows."""
    return (
        with_violations(rows, table)
        .groupBy("violations")
        .agg(count("*").alias("row_count"))
    )


def missing_ids(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the foreign key values missing from ``parents``, with their ``child_rows`` count."""
    return find_orphan_keys(children, parents, column).withColumnRenamed(
        column, "missing_id"
    )


def near_misses(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the :func:`missing_ids` that match a parent id, ignoring case and trailing spaces.

    ``candidate_count`` is the number of matching parents and ``likely_id`` is their lowest id.
    """
    orphans = missing_ids(children, parents, column).withColumn(
        "folded", fold_case("missing_id")
    )
    candidates = parents.groupBy(fold_case(column).alias("folded")).agg(
        F.min(column).alias("likely_id"), count("*").alias("candidate_count")
    )
    return lookup_join(orphans, candidates, "folded").drop("folded")


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated timeline rule, with the event's calendar days early."""
    rules = [
        struct(
            lit(rule).alias("rule"),
            col(event_col).alias("step"),
            col(prior_col).alias("prior"),
        )
        for rule, (event_col, prior_col) in TIMELINE_RULES.items()
    ]
    return (
        orders.select("order_id", inline(array(rules)))
        .filter("step < prior")
        .select("order_id", "rule", days_between("step", "prior").alias("days_early"))
    )
