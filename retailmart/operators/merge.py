"""Operators to compute and apply the changes that a batch makes to a table.

A change set consists of table rows with a ``merge_action`` column giving each key's operation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from retailmart.functions.columns import any_of
from retailmart.operators.joins import lookup_join
from retailmart.schema import Table

ACTION = "merge_action"

INSERTED = "inserted"
UPDATED = "updated"
# Used when the writer does not need to distinguish inserts from updates.
UPSERTED = "upserted"
DELETED = "deleted"
UNCHANGED = "kept"


def with_merge_action(df: DataFrame, delete_when: Column | None = None) -> DataFrame:
    """Mark rows as upserts, or as deletes where ``delete_when`` is true."""
    if delete_when is None:
        return df.withColumn(ACTION, lit(UPSERTED))
    return df.withColumn(ACTION, when(delete_when, DELETED).otherwise(UPSERTED))


def compute_merge_changes(
    target_df: DataFrame, source_df: DataFrame, table: Table, highest: str | None = None
) -> DataFrame:
    """Return the rows of ``source_df`` that a merge into ``target_df`` would insert or update.

    Both inputs must have one row per key. A row updates its match if its ``highest`` column is
    greater or, when ``highest`` is not given, if any column differs. Comparisons are null-safe.
    """
    key_cols = list(table.key)
    compared_values = struct([highest] if highest else table.attributes)
    # Semi join the target first so a small batch can be broadcast, which the outer join prevents.
    matched_df = target_df.join(source_df, key_cols, "left_semi").select(
        *key_cols, compared_values.alias("_stored")
    )
    should_update = (
        compared_values > col("_stored")
        if highest
        else compared_values != col("_stored")
    )
    action = when(isnull("_stored"), INSERTED).when(should_update, UPDATED)
    labelled_df = source_df.join(matched_df, key_cols, "left").select(
        *source_df.columns, action.alias(ACTION)
    )
    return labelled_df.filter(isnotnull(ACTION))


def compute_diff(
    existing_df: DataFrame, desired_df: DataFrame, table: Table
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``existing_df`` into ``desired_df``.

    Rows are compared on the columns of ``table``. Extra columns in ``existing_df``, such as a
    surrogate key, keep their values and are null for inserted rows.
    """
    key_cols = list(table.key)
    attributes = struct(table.attributes)
    extra_cols = [name for name in existing_df.columns if name not in table.columns]
    old_df = existing_df.select(*key_cols, *extra_cols, attributes.alias("_old"))
    new_df = desired_df.to(existing_df[table.columns].schema).select(
        *key_cols, attributes.alias("_new")
    )
    action = (
        when(isnull("_old"), INSERTED).when(isnull("_new"), DELETED).otherwise(UPDATED)
    )
    return (
        new_df.join(old_df, key_cols, "full")
        .filter(~equal_null("_new", "_old"))
        .select(*key_cols, *extra_cols, "_new.*", action.alias(ACTION))
    )


def compute_update_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    on: str,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to matched rows of ``target_df`` and return those that change.

    ``source_df`` must have one row per value of ``on``. Unmatched rows produce no changes.
    """
    has_changes = any_of(
        ~equal_null(name, value) for name, value in assignments.items()
    )
    updated_df = (
        lookup_join(target_df, source_df, on)
        .filter(has_changes)
        .withColumns(dict(assignments))
    )
    return updated_df.select(*target_df.columns, lit(UPDATED).alias(ACTION))


def apply_changes(
    existing_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply a change set with a single join on the key. Both inputs must have the same columns."""
    value_cols = [name for name in existing_df.columns if name not in key_cols]
    incoming_df = changes_df.select(*key_cols, struct(value_cols).alias("_new"))
    merged_row = coalesce("_new", struct(value_cols)).alias("_row")
    return (
        existing_df.join(incoming_df, list(key_cols), "full")
        .filter(~col("_new")[ACTION].eqNullSafe(DELETED))
        .select(*key_cols, merged_row)
        .select(*key_cols, "_row.*")
    )
