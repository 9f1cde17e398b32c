"""Deduplication of identical and conflicting records to one row per key.

Both operators are plain aggregations, so each task partially aggregates to one row per key before
the shuffle. They also run on streaming DataFrames as stateful aggregations.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from retailmart.schema import TIMESTAMP, Table


@cache
def preference(table: Table, order_col: str) -> Column:
    """Return a struct of a row's attributes that sorts the preferred version of a key first.

    Versions are ordered by ``order_col`` descending, nulls last. Ties are broken by each attribute
    in turn, ascending with nulls first.
    """
    (order_field,) = table.pick(order_col)
    origin = (
        expr("TIMESTAMP_NTZ '1970-01-01'") if order_field.type == TIMESTAMP else lit(0)
    )
    sort_keys = isnull(order_col).alias("_absent"), (origin - col(order_col)).alias(
        "_inverted"
    )
    return struct(*sort_keys, *table.attributes)


def deduplicate_by_preference(
    df: DataFrame, table: Table, order_col: str, last_col: str | None = None
) -> DataFrame:
    """Return the preferred row for each key of ``table``; see :func:`preference`.

    If ``last_col`` is given, later attributes except ``order_col`` are dropped to reduce shuffle
    size. They only break ties on the earlier columns, so the retained values are unaffected.
    """
    if last_col:
        trailing_cols = table.attributes[table.attributes.index(last_col) + 1 :]
        table = table.without(*(name for name in trailing_cols if name != order_col))
    return (
        df.groupBy(*table.key)
        .agg(F.min(preference(table, order_col)).alias("_best"))
        .select(*table.key, "_best.*")
        .drop("_absent", "_inverted")
    )


def deduplicate_with_conflict_flag(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, flagged as ``conflicting`` if its duplicates differ in any column."""
    min_max_df = df.groupBy(*table.key).agg(*_min_max_versions(table))
    return min_max_df.selectExpr(*table.key, "_low.*", "_low != _high AS conflicting")


@cache
def _min_max_versions(table: Table) -> tuple[Column, Column]:
    version = struct(table.attributes)
    return F.min(version).alias("_low"), F.max(version).alias("_high")
