"""Incrementally clean streamed staging rows into a base table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retailmart import tables
from retailmart.operators.frames import union_all
from retailmart.operators.merge import with_merge_action
from retailmart.plans import cleaning
from retailmart.schema import Table
from retailmart.storage.scratch import materialize
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from retailmart.streaming.journal import filter_by_batch_keys
from retailmart.streaming.runner import StreamJob, create_stateful_job


def maintain_base_table(
    warehouse: Warehouse, table: Table, staged_df: DataFrame
) -> StreamJob:
    """Create a job that keeps ``table`` equal to the result of cleaning all rows received so far.

    If versions of a key must be identical, a conflicting version permanently deletes the key: the
    existing row and all later ones are quarantined.
    """
    rule = cleaning.RULES[table]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduped_df = batch_df.filter("conflicting IS NOT NULL")
        raw_df = batch_df.filter("conflicting IS NULL").drop("conflicting")
        # Quarantine first, because it reads the existing rows that the upsert deletes.
        _quarantine_rows(warehouse, table, raw_df, deduped_df, batch)
        warehouse.upsert(
            table, with_merge_action(deduped_df, delete_when=col("conflicting")), batch
        )

    # Quarantine candidates bypass the stateful aggregation and have a null conflict flag.
    passthrough_df = staged_df.filter(
        rule.incomplete if rule.highest else ~rule.dropped
    )
    updates_df = union_all(
        [cleaning.clean_with_conflict_flag(staged_df, table), passthrough_df]
    )
    return create_stateful_job(
        warehouse, f"clean_{table.name}", updates_df, process_batch
    )


def _quarantine_rows(
    warehouse: Warehouse,
    table: Table,
    raw_df: DataFrame,
    deduped_df: DataFrame,
    batch: Batch,
) -> None:
    quarantine = tables.quarantine_table(table)
    if cleaning.RULES[table].highest:
        warehouse.append(
            quarantine, cleaning.get_quarantined_rows(raw_df, table), batch
        )
        return
    conflicts_df = materialize(deduped_df.filter("conflicting"))
    candidates_df = raw_df
    if not conflicts_df.isEmpty():
        retracted_df = filter_by_batch_keys(
            warehouse.read_or_empty(table), conflicts_df, *table.key
        )
        candidates_df = raw_df.unionByName(retracted_df)
    warehouse.append(
        quarantine,
        cleaning.get_quarantined_rows(candidates_df, table, conflicts_df),
        batch,
    )
