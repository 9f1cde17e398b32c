"""Incremental loads: build a table from the staged extracts, then apply the next batch.

Each function returns the updated table, with one or two extra columns showing what changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull

from retailmart import tables
from retailmart.functions.numbers import or_zero
from retailmart.jobs import (
    analyses,
    catalog,
    measures,
    merging,
    refreshing,
    star_schema,
)
from retailmart.operators.frames import union_with_label
from retailmart.operators.joins import lookup_join, semi_join
from retailmart.operators.merge import ACTION, UNCHANGED
from retailmart.plans import cleaning, item_measures
from retailmart.queries.common import open_warehouse, build_base_warehouse
from retailmart.schema import Table
from retailmart.sources.extracts import Extracts
from retailmart.storage.scratch import materialize
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse

NEXT_BATCH = Batch("next extracts")

_ITEM_KEY = list(tables.ITEM_KEY)

# Maps each control total label to (view name, column to count distinct, column to sum).
_CONTROL_TOTAL_SPECS = {
    "calculated_items_view": (measures.CALCULATED_VIEW, "order_id", "payment_count"),
    "customer_sales_analysis": (
        analyses.CUSTOMER_VIEW.name,
        "customer_id",
        "running_total_sales",
    ),
    "category_delivery_analysis": (
        analyses.CATEGORY_VIEW.name,
        "product_category_name",
        "rolling_avg_10_deliveries",
    ),
}


def append_staged_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    submissions: int = 2,
) -> DataFrame:
    """Append the next batch to the staged items idempotently; resubmissions have no effect."""
    extracts = Extracts(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    staging_table = tables.staging(tables.ORDER_ITEMS)
    warehouse.replace(staging_table, extracts.staged(tables.ORDER_ITEMS))
    for _ in range(submissions):
        warehouse.append(
            staging_table, extracts.next_batch(tables.ORDER_ITEMS), NEXT_BATCH
        )
    return warehouse.read(staging_table)


def merge_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch of items, keeping the row with the latest shipping limit per key."""
    return _build_and_merge_table(spark, data_dir, output_dir, tables.ORDER_ITEMS)


def merge_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch of orders, keeping the row from the latest batch per key."""
    return _build_and_merge_table(spark, data_dir, output_dir, tables.ORDERS)


def merge_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch of payments, keeping the row with the highest value per key."""
    return _build_and_merge_table(spark, data_dir, output_dir, tables.ORDER_PAYMENTS)


def update_delivery_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the next batch of orders and return each item's delivery days before and after."""
    extracts = Extracts(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    orders = cleaning.clean(extracts.next_batch(tables.ORDERS), tables.ORDERS)
    return _compare_before_after_update(
        warehouse,
        extracts,
        lambda: merging.update_delivery_days(warehouse, orders),
        column="calc_delivery_time_days",
        earlier_name="previous_days",
    )


def update_payment_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the next batch of payments and return each item's installments before and after."""
    extracts = Extracts(spark, data_dir)
    table = tables.ORDER_PAYMENTS
    warehouse = build_base_warehouse(spark, data_dir, output_dir, table)
    _merge_next_batch(warehouse, data_dir, table)
    payments = semi_join(warehouse.read(table), extracts.next_batch(table), "order_id")
    return _compare_before_after_update(
        warehouse,
        extracts,
        lambda: merging.update_payment_counts(warehouse, payments),
        column="calc_payment_count",
        earlier_name="previous_count",
    )


def refresh_price_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the materialized price view after an item merge; ``refreshed`` flags changed rows."""
    warehouse = build_base_warehouse(spark, data_dir, output_dir, tables.ORDER_ITEMS)
    measures.build_price_view(warehouse, warehouse.read)
    initial_revision = warehouse.version(tables.PRICE_VIEW).revision
    _merge_next_batch(warehouse, data_dir, tables.ORDER_ITEMS)
    refreshing.refresh_price_view(warehouse)
    prices_with_actions = warehouse.read_with_actions(
        tables.PRICE_VIEW, since=initial_revision
    )
    return prices_with_actions.withColumn("refreshed", col(ACTION) != UNCHANGED).drop(
        ACTION
    )


def refresh_calculated_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the calculated items after merging the next batch of items, orders and payments.

    Updated items keep their ``created_at`` and get a new ``updated_at``.
    """
    warehouse = build_base_warehouse(
        spark, data_dir, output_dir, *tables.MEASURE_SOURCE_TABLES
    )
    measures.build_table(warehouse, warehouse.read_by_key)
    _merge_next_batch(warehouse, data_dir, *tables.MEASURE_SOURCE_TABLES)
    refreshing.refresh_calculated_items(warehouse)
    return warehouse.read(tables.CALCULATED_ITEMS)


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch into the customer dimension; return it with previous surrogate keys."""
    return _build_and_upsert_dimension(
        spark, data_dir, output_dir, tables.DIM_CUSTOMERS
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch into the product dimension.

    Only changes to category, weight or size trigger an update.
    """
    return _build_and_upsert_dimension(spark, data_dir, output_dir, tables.DIM_PRODUCTS)


def merge_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the fact table after merging the next batch of items, orders and customers.

    The result includes each row's previous surrogate key.
    """
    fact = tables.FACT_ORDER_ITEMS
    warehouse = build_base_warehouse(spark, data_dir, output_dir, *tables.SALES_TABLES)
    star_schema.build(warehouse, warehouse.read_by_key)
    before = warehouse.read_by_key(fact).selectExpr(
        *_ITEM_KEY, "order_item_key AS previous_key"
    )
    _merge_next_batch(
        warehouse, data_dir, tables.ORDER_ITEMS, tables.ORDERS, tables.CUSTOMERS
    )
    refreshing.refresh_star_schema(warehouse)
    after = warehouse.read_by_key(fact).join(before, _ITEM_KEY, "left")
    return lookup_join(
        after, warehouse.read(tables.DIM_CUSTOMERS), "customer_key"
    ).select(
        "order_item_key",
        "previous_key",
        *_ITEM_KEY,
        "customer_id",
        *(name for name in fact.attributes if not name.endswith("_key")),
        isnull("previous_key").alias("is_new"),
    )


def views_around_merges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish three views once and return their control totals before and after the next batch."""
    source_tables = (*analyses.ANALYSED_TABLES, tables.ORDER_PAYMENTS)
    warehouse = build_base_warehouse(spark, data_dir, output_dir, *source_tables)
    for view, _, _ in _CONTROL_TOTAL_SPECS.values():
        catalog.publish_view(warehouse, view)

    def compute_totals(view: str, group_column: str, measure_column: str) -> DataFrame:
        return spark.table(view).select(
            count("*").alias("row_count"),
            count_distinct(group_column).alias("group_count"),
            or_zero(F.sum(measure_column)).cast("decimal(38,2)").alias("measure_sum"),
        )

    def compute_all_totals() -> DataFrame:
        return union_with_label(
            {
                name: compute_totals(*_CONTROL_TOTAL_SPECS[name])
                for name in _CONTROL_TOTAL_SPECS
            },
            "view_name",
        )

    before = materialize(compute_all_totals())
    _merge_next_batch(warehouse, data_dir, *source_tables)
    totals_by_phase = union_with_label(
        {"before": before, "after": compute_all_totals()}, "phase"
    )
    return totals_by_phase.select(
        "view_name", "phase", "row_count", "group_count", "measure_sum"
    )


def _merge_next_batch(
    warehouse: Warehouse, data_dir: str, *target_tables: Table
) -> None:
    staged = Extracts(warehouse.spark, data_dir).next_batches(*target_tables)
    merging.merge_tables(warehouse, staged, NEXT_BATCH)


def _build_and_merge_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    warehouse = build_base_warehouse(spark, data_dir, output_dir, table)
    initial_revision = warehouse.version(table).revision
    _merge_next_batch(warehouse, data_dir, table)
    return warehouse.read_with_actions(table, since=initial_revision)


def _build_and_upsert_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Table
) -> DataFrame:
    warehouse = build_base_warehouse(spark, data_dir, output_dir, *dimension.sources)
    star_schema.build_dimension(warehouse, dimension, warehouse.read)
    surrogate_key = dimension.surrogate_key
    initial_revision = warehouse.version(dimension).revision
    before = warehouse.read_by_key(dimension).selectExpr(
        *dimension.key, f"{surrogate_key} AS previous_key"
    )
    _merge_next_batch(warehouse, data_dir, *dimension.sources)
    refreshing.refresh_dimension(warehouse, dimension)
    return (
        warehouse.read_with_actions(dimension, since=initial_revision)
        .join(before, list(dimension.key), "left")
        .select(
            surrogate_key, "previous_key", *dimension.key, *dimension.attributes, ACTION
        )
    )


def _compare_before_after_update(
    warehouse: Warehouse,
    extracts: Extracts,
    apply_update: Callable[[], None],
    column: str,
    earlier_name: str,
) -> DataFrame:
    """Store the items with a calculated column and return its values before and after an update."""
    table = tables.ORDER_ITEMS.extended(
        *(f for f in tables.CALCULATED_FIELDS if f.name == column)
    )
    items = extracts.clean(tables.ORDER_ITEMS)
    warehouse.replace(
        table, item_measures.with_calculated_columns(items, [column], extracts.clean)
    )
    before = warehouse.read_by_key(table).select(
        *_ITEM_KEY, col(column).alias(earlier_name)
    )
    apply_update()
    return before.join(
        warehouse.read_by_key(table).select(*_ITEM_KEY, column), _ITEM_KEY
    )
