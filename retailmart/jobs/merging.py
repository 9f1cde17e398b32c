"""Merge incremental batches into the base tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from retailmart import tables
from retailmart.concurrency import map_concurrently, run_concurrently
from retailmart.operators.frames import union_with_label
from retailmart.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    compute_merge_changes,
    compute_update_changes,
)
from retailmart.plans import cleaning, item_measures
from retailmart.schema import Table, with_collation
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse


def merge_tables(
    warehouse: Warehouse, staged_dfs: Mapping[Table, DataFrame], batch: Batch
) -> None:
    """Merge a batch into multiple base tables concurrently."""
    map_concurrently(
        warehouse.spark,
        staged_dfs,
        lambda t: merge_table(warehouse, t, staged_dfs[t], batch),
    )


def merge_table(
    warehouse: Warehouse, table: Table, staged_df: DataFrame, batch: Batch
) -> None:
    """Clean a batch in isolation and upsert it into a base table without deleting any rows.

    For payments, the result is equivalent to cleaning all batches together. Items and reviews are
    updated only by strictly newer records. For other tables, the latest batch takes precedence.
    Any calculated columns in the table are populated.
    """
    rule = cleaning.RULES[table]
    stored_table = warehouse.as_stored(table)
    staged_df = with_collation(staged_df, warehouse.version(table).collation)

    def upsert_batch() -> None:
        target_df = warehouse.read_by_key(rule.stored)
        if rule.remembers_defaults:
            changes_df = cleaning.compute_version_upserts(target_df, staged_df, table)
        else:
            changes_df = compute_merge_changes(
                target_df, cleaning.clean(staged_df, table), table, rule.highest
            )
        changes_df = item_measures.with_calculated_columns(
            changes_df, stored_table.columns, warehouse.read
        )
        warehouse.upsert(stored_table, changes_df, batch)

    def write_quarantine() -> None:
        if rule.can_quarantine:
            warehouse.append(
                tables.quarantine_table(table),
                cleaning.get_quarantined_rows(staged_df, table),
                batch,
            )

    run_concurrently(warehouse.spark, upsert_batch, write_quarantine)


def merge_and_count(
    warehouse: Warehouse, staged_dfs: Mapping[Table, DataFrame], batch: Batch
) -> DataFrame:
    """Merge a batch and return inserted, updated, unchanged and total row counts per table."""
    prev_revisions = {table: warehouse.version(table).revision for table in staged_dfs}
    merge_tables(warehouse, staged_dfs, batch)
    count_exprs = [
        count_if(col(ACTION) == a).alias(f"{a}_rows")
        for a in (INSERTED, UPDATED, UNCHANGED)
    ]
    count_exprs.append(count("*").alias("row_count"))
    count_dfs = {
        t.title: warehouse.read_with_actions(t, prev_revisions[t]).select(count_exprs)
        for t in staged_dfs
    }
    return union_with_label(count_dfs, "table_name")


def update_delivery_days(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Update delivery days on order items from cleaned orders, ignoring undelivered orders."""
    delivery_days_df = item_measures.delivered_orders(orders_df, "new_value")
    _update_items(warehouse, "calc_delivery_time_days", delivery_days_df)


def update_payment_counts(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Update item installment counts. Requires all cleaned payments for each affected order."""
    installments_df = item_measures.installments(payments_df, "new_value")
    _update_items(warehouse, "calc_payment_count", installments_df)


def _update_items(
    warehouse: Warehouse, column: str, order_values_df: DataFrame
) -> None:
    table = warehouse.as_stored(tables.ORDER_ITEMS)
    items_df = warehouse.read(table)
    assignment = {column: col("new_value")}
    warehouse.upsert(
        table, compute_update_changes(items_df, order_values_df, "order_id", assignment)
    )
