"""Clean staged data and write it to the base tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from retailmart import tables
from retailmart.concurrency import map_concurrently, run_concurrently
from retailmart.operators.frames import (
    union_with_label,
    create_local_frame,
    count_rows_per_frame,
)
from retailmart.plans import cleaning
from retailmart.plans.quality import get_staging_name
from retailmart.schema import Table
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_VALIDATION_RESULT_SCHEMA = (
    "table_name string, candidate_rows bigint, null_rows bigint, broken_keys bigint, "
    "accepted boolean, written_rows bigint"
)


def read_staging_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Return the staging DataFrame for each base table."""
    return {
        table: warehouse.read(tables.staging(table)) for table in tables.BASE_TABLES
    }


def build(
    warehouse: Warehouse,
    staged_dfs: Mapping[Table, DataFrame],
    run: Batch | None = None,
) -> None:
    """Build base tables concurrently, keeping any that ``run`` has already completed."""
    map_concurrently(
        warehouse.spark,
        staged_dfs,
        lambda t: build_table(warehouse, t, staged_dfs[t], run),
    )


def build_table(
    warehouse: Warehouse, table: Table, staged_df: DataFrame, run: Batch | None = None
) -> None:
    """Overwrite a base table with cleaned staging rows and its quarantine with rejected rows."""
    rule = cleaning.RULES[table]

    def write_quarantine(conflicts_df: DataFrame | None = None) -> None:
        if rule.can_quarantine:
            rejected_df = cleaning.get_quarantined_rows(staged_df, table, conflicts_df)
            warehouse.replace(tables.quarantine_table(table), rejected_df, run)

    if rule.highest:
        deduped_df = cleaning.clean_with_defaulted_columns(staged_df, table)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(rule.stored, deduped_df, run),
            write_quarantine,
        )
    else:
        flagged_df = cleaning.clean_with_conflict_flag(staged_df, table)
        warehouse.replace_except(
            table, flagged_df, col("conflicting"), write_quarantine, run
        )


def build_tables_strict(
    warehouse: Warehouse, staged_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build base tables without quarantining, rejecting a whole table if any row is invalid.

    Returns one validation result per table. Rejected tables are left unchanged.
    """

    def validate_and_write(table: Table) -> tuple:
        candidates_df = cleaning.get_strict_candidates(staged_dfs[table], table)
        row_count, null_rows, duplicate_keys = cleaning.count_constraint_violations(
            candidates_df, table
        ).first()
        if null_rows:
            required_columns = ", ".join(cleaning.RULES[table].quarantine_without)
            log.warning(
                "%s refused: %d rows lack %s", table, null_rows, required_columns
            )
        if duplicate_keys:
            key_columns = ", ".join(table.key)
            log.warning(
                "%s refused: %d values of %s repeat", table, duplicate_keys, key_columns
            )
        accepted = not (null_rows or duplicate_keys)
        if accepted:
            warehouse.replace(table, candidates_df)
        return (
            get_staging_name(table),
            row_count,
            null_rows,
            duplicate_keys,
            accepted,
            row_count if accepted else 0,
        )

    return create_local_frame(
        warehouse.spark,
        _VALIDATION_RESULT_SCHEMA,
        map_concurrently(warehouse.spark, staged_dfs, validate_and_write),
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each base table, labeled by its title, e.g. 'Order Items'."""
    return count_rows_per_frame(
        {t.title: warehouse.read(t) for t in tables.BASE_TABLES}, "table_name"
    )


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows and distinct IDs by base table and quarantine reason."""
    quarantine_dfs = {
        table.name: warehouse.read_or_empty(tables.quarantine_table(table)).select(
            "quarantine_reason", col(table.key[0]).alias("id")
        )
        for table in tables.BASE_TABLES
    }
    return (
        union_with_label(quarantine_dfs, "table_name")
        .groupBy("table_name", "quarantine_reason")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
    )
