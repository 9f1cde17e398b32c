"""Build the star schema from cleaned data and read its tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from retailmart import tables
from retailmart.concurrency import map_concurrently, run_concurrently
from retailmart.jobs import catalog
from retailmart.operators.frames import count_rows_per_frame
from retailmart.operators.joins import lookup_join
from retailmart.operators.keys import with_dense_key
from retailmart.plans import item_measures, star
from retailmart.plans.cleaning import BaseTableReader
from retailmart.plans.fulfilment import order_fulfilment
from retailmart.schema import Table
from retailmart.storage.scratch import temporary_copy, temporary_split
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from retailmart.tables import FACT_ORDER_ITEMS as FACT
from retailmart.tables import KEYED_DIMENSIONS, ORDER_FULFILMENT

NARROW_FACT_VIEW = "fact_sales"
FACT_QUARANTINE = tables.quarantine_table(FACT, tables.ORDER_ITEMS)


def build(
    warehouse: Warehouse, base: BaseTableReader, run: Batch | None = None
) -> None:
    """Build the four dimensions and the fact table, and publish them atomically.

    Rerunning with the same ``run`` preserves completed tables and their surrogate keys.
    Without ``run``, all five tables are overwritten.
    """
    if not warehouse.in_progress.exists(FACT):
        # An initial release hides subsequent writes from readers until the next release.
        warehouse.release(tables.STAR_TABLES)

    def build_keyed_tables() -> None:
        build_dim = partial(build_dimension, warehouse, base=base, run=run)
        map_concurrently(warehouse.spark, KEYED_DIMENSIONS, build_dim)
        build_fact(warehouse, base, run)

    run_concurrently(
        warehouse.spark,
        partial(build_calendar, warehouse, base, run),
        build_keyed_tables,
    )
    release(warehouse)
    catalog.publish_view(warehouse, NARROW_FACT_VIEW)


def release(warehouse: Warehouse) -> None:
    """Publish the current star schema, first refreshing the order fulfilment table if it exists."""
    if warehouse.in_progress.exists(ORDER_FULFILMENT):
        build_order_fulfilment(warehouse)
    else:
        warehouse.release(tables.STAR_TABLES)


def build_order_fulfilment(warehouse: Warehouse) -> None:
    """Build and publish the order fulfilment table from up-to-date star schema and base tables."""
    warehouse = warehouse.in_progress
    if warehouse.changed_sources(FACT):
        raise ValueError(f"{FACT} is behind its sources; build or refresh it first")
    if warehouse.changed_sources(ORDER_FULFILMENT):
        fulfilment_df = order_fulfilment(*map(warehouse.read, ORDER_FULFILMENT.sources))
        warehouse.replace(ORDER_FULFILMENT, fulfilment_df)
    warehouse.release([*tables.STAR_TABLES, ORDER_FULFILMENT])


def build_calendar(
    warehouse: Warehouse, base: BaseTableReader, run: Batch | None = None
) -> None:
    """Overwrite the date dimension. Dates come from a single sequence, so one file is written."""
    dates_df = star.calendar(base(tables.ORDERS)).sortWithinPartitions("date_key")
    warehouse.replace(tables.DIM_DATE, dates_df, run)


def build_dimension(
    warehouse: Warehouse,
    dimension: Table,
    base: BaseTableReader,
    run: Batch | None = None,
) -> None:
    """Overwrite a dimension from its base table, assigning surrogate keys starting at 1."""
    if warehouse.holds(dimension, run):
        return
    (source,) = dimension.sources
    dimension_df = base(source).select(*dimension.key, *dimension.attributes)
    dimension_df, buckets = warehouse.deal(dimension, dimension_df)
    with temporary_copy(warehouse.spark, dimension_df) as unkeyed_df:
        keyed_df = with_dense_key(unkeyed_df, dimension.surrogate_key)
        warehouse.replace(dimension, keyed_df, run, dealt_into=buckets)


def build_fact(
    warehouse: Warehouse, base: BaseTableReader, run: Batch | None = None
) -> None:
    """Overwrite the fact table using stored dimensions. Quarantine rows whose amounts overflow."""
    if warehouse.holds(FACT, run) and warehouse.holds(FACT_QUARANTINE, run):
        return
    dimension_dfs = map(warehouse.in_progress.read, KEYED_DIMENSIONS)
    candidates_df = star.build_fact_candidates(
        base(tables.ORDER_ITEMS), base(tables.ORDERS), *dimension_dfs
    )
    candidates_df, buckets = warehouse.deal(FACT, candidates_df)
    with temporary_split(candidates_df, item_measures.overflowed()) as (
        overflow_df,
        valid_df,
    ):
        rejected_df = item_measures.to_quarantine_rows(overflow_df)
        keyed_df = with_dense_key(valid_df, FACT.surrogate_key)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(FACT, keyed_df, run, dealt_into=buckets),
            lambda: warehouse.replace(FACT_QUARANTINE, rejected_df, run),
        )


def read_fact(warehouse: Warehouse, *dimensions: Table) -> DataFrame:
    """Read the fact table and join the given dimensions on their surrogate keys."""
    fact_df = warehouse.read(FACT)
    for dimension in dimensions:
        fact_df = lookup_join(
            fact_df.drop(*dimension.key),
            warehouse.read(dimension),
            dimension.surrogate_key,
        )
    return fact_df


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return row counts for each dimension and the fact table."""
    return count_rows_per_frame(
        {t.name: warehouse.read(t) for t in tables.STAR_TABLES}, "table_name"
    )
