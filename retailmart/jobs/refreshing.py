"""Incrementally refresh derived tables, recomputing only the affected rows.

Each table tracks the source revisions it reflects, and each source row records the revision in
which it last changed. The next refresh therefore catches up after a missed or interrupted one.
Unchanged sources are not scanned for changes. If a source was rebuilt or had rows deleted, the
refresh falls back to a full-table diff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, localtimestamp

from retailmart.concurrency import run_concurrently
from retailmart.functions.numbers import or_zero
from retailmart.jobs import measures, star_schema
from retailmart.operators.bloom import bloom_semi_join
from retailmart.operators.frames import union_all
from retailmart.operators.joins import semi_join
from retailmart.operators.keys import with_dense_key
from retailmart.operators.merge import ACTION, INSERTED, with_merge_action, compute_diff
from retailmart.plans import item_measures, star
from retailmart.schema import MONEY, Table
from retailmart.storage.scratch import temporary_copy, temporary_split
from retailmart.storage.warehouse import Warehouse
from retailmart.tables import (
    CALCULATED_ITEMS,
    KEYED_DIMENSIONS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_VIEW,
)
from retailmart.tables import FACT_ORDER_ITEMS as FACT


def refresh_price_view(warehouse: Warehouse) -> None:
    """Recompute prices for order items that changed in the base table."""
    if not warehouse.changed_sources(PRICE_VIEW):
        return
    changed_df = warehouse.unseen_rows(PRICE_VIEW, ORDER_ITEMS)
    if changed_df is None:
        measures.build_price_view(warehouse, warehouse.read)
    else:
        warehouse.upsert(
            PRICE_VIEW, with_merge_action(item_measures.build_price_view(changed_df))
        )


def refresh_calculated_items(warehouse: Warehouse) -> None:
    """Recompute items for changed orders. Only rows that differ get a new ``updated_at``."""
    if not warehouse.changed_sources(CALCULATED_ITEMS):
        return
    _quarantine_overflow_rows(
        warehouse, CALCULATED_ITEMS, measures.CALCULATED_QUARANTINE
    )
    with _affected_orders_reader(warehouse, CALCULATED_ITEMS) as read_affected:
        measures_df = item_measures.calculated_items(
            *map(read_affected, CALCULATED_ITEMS.sources), MONEY
        )
        comparison_table = CALCULATED_ITEMS.without("created_at", "updated_at")
        source_df = measures_df.filter(~item_measures.overflowed())
        now = localtimestamp()
        changes_df = compute_diff(
            read_affected(CALCULATED_ITEMS), source_df, comparison_table
        ).withColumns({"created_at": coalesce("created_at", now), "updated_at": now})
        warehouse.upsert(CALCULATED_ITEMS, changes_df)


def refresh_star_schema(warehouse: Warehouse) -> None:
    """Refresh the dimensions, then the fact table, and publish all five tables atomically."""
    run_concurrently(
        warehouse.spark,
        partial(star_schema.build_calendar, warehouse, warehouse.read),
        *(
            partial(refresh_dimension, warehouse, dimension)
            for dimension in KEYED_DIMENSIONS
        ),
    )
    refresh_fact(warehouse)


def refresh_dimension(warehouse: Warehouse, dimension: Table) -> None:
    """Apply base table changes to a dimension, preserving existing surrogate keys."""
    warehouse = warehouse.in_progress
    for source in warehouse.changed_sources(dimension):
        target_df = warehouse.read_by_key(dimension)
        changed_df = warehouse.unseen_rows(dimension, source)
        if changed_df is None:
            _sync_rows(warehouse, dimension, target_df, warehouse.read_by_key(source))
        else:
            matched_df = target_df.join(changed_df, list(source.key), "left_semi")
            _sync_rows(warehouse, dimension, matched_df, changed_df)


def refresh_fact(warehouse: Warehouse) -> None:
    """Insert, update and delete fact rows for all orders affected by source changes.

    The fact table is then published together with the dimensions it references.
    """
    warehouse = warehouse.in_progress
    if warehouse.changed_sources(FACT):
        _quarantine_overflow_rows(warehouse, FACT, star_schema.FACT_QUARANTINE)
        with _affected_orders_reader(warehouse, FACT) as read_affected:
            dimension_dfs = map(warehouse.read, KEYED_DIMENSIONS)
            source_df = star.sold_items(
                read_affected(ORDER_ITEMS), read_affected(ORDERS), *dimension_dfs
            )
            _sync_rows(warehouse, FACT, read_affected(FACT), source_df)
    star_schema.release(warehouse)


@contextmanager
def _affected_orders_reader(
    warehouse: Warehouse, table: Table
) -> Iterator[Callable[[Table], DataFrame]]:
    """Yield a reader that filters any table to orders whose rows in ``table`` may be stale."""
    changes_by_source = {
        s: warehouse.unseen_rows(table, s) for s in warehouse.changed_sources(table)
    }
    if any(df is None for df in changes_by_source.values()):
        yield warehouse.read
        return

    def get_order_ids(source: Table) -> DataFrame:
        join_key = source.key[0]
        if join_key == "order_id":
            return changes_by_source[source].select(join_key)
        referencing_df = warehouse.read(
            ORDERS if join_key in ORDERS.columns else ORDER_ITEMS
        )
        return semi_join(referencing_df, changes_by_source[source], join_key).select(
            "order_id"
        )

    with temporary_copy(
        warehouse.spark, union_all(map(get_order_ids, changes_by_source)).distinct()
    ) as order_ids_df:
        yield lambda t: bloom_semi_join(warehouse.read(t), order_ids_df, "order_id")


def _quarantine_overflow_rows(
    warehouse: Warehouse, table: Table, quarantine: Table
) -> None:
    if ORDER_ITEMS in warehouse.changed_sources(table):
        overflow_df = item_measures.filter_overflowing_items(
            warehouse.read(ORDER_ITEMS)
        )
        warehouse.replace(quarantine, item_measures.to_quarantine_rows(overflow_df))


def _sync_rows(
    warehouse: Warehouse, table: Table, target_df: DataFrame, source_df: DataFrame
) -> None:
    """Sync target rows to the source. Inserts get surrogate keys above the high-water mark."""
    key = table.surrogate_key
    (max_key,) = warehouse.read(table).select(or_zero(F.max(key))).first()
    high_water_mark = max(max_key, warehouse.version(table).spent_keys)
    changes_df = compute_diff(target_df, source_df, table.without(key))
    with temporary_split(changes_df, col(ACTION) == INSERTED) as (
        inserts_df,
        other_changes_df,
    ):
        keyed_df = with_dense_key(inserts_df.drop(key), key, after=high_water_mark)
        warehouse.upsert(
            table, other_changes_df.unionByName(keyed_df), spent_keys=high_water_mark
        )
