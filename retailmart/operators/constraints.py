"""Validation of table constraints, which Parquet does not enforce.

Violations can be handled in three ways: the profile functions report them, :func:`with_violations`
flags rows for quarantine, and :func:`enforce_constraints` rejects the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from retailmart.functions.columns import any_null
from retailmart.functions.text import longer_than, utf16_length
from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.schema import BIGINT, Table


class ConstraintError(ValueError):
    """Raised when incoming rows violate a table's ``constraints``. The table is left unchanged."""

    def __init__(self, table: Table, constraints: Iterable[str]):
        self.table = table
        self.constraints = sorted(constraints)
        super().__init__(f"{table} refused; broken: {'; '.join(self.constraints)}")


def find_duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        rows.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def count_key_versions(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like :func:`find_duplicate_keys`, plus ``version_count``, the number of distinct rows."""
    return (
        rows.groupBy(rows.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return ``column`` values missing from ``parent_df``, each with its ``child_rows`` count."""
    key_counts_df = (
        child_df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("child_rows"))
    )
    return key_counts_df.join(parent_df, column, "left_anti")


def null_profile(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per required column of ``table`` with its null count, in a single scan."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
        )
        for name in table.required
    ]
    return _profile_columns(rows, column_stats).withColumn(
        "passed", col("null_count") == 0
    )


def length_profile(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per length-limited column with its violation count, in a single scan."""
    lengths_df = rows.select(
        [utf16_length(name).alias(name) for name in table.max_lengths]
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("length_limit"),
            count_if(col(name) > limit).alias("too_long_rows"),
            F.max(name).alias("longest"),
        )
        for name, limit in table.max_lengths.items()
    ]
    return _profile_columns(lengths_df, column_stats)


def with_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Add a ``violations`` array listing each row's failed constraints, excluding foreign keys.

    Example entries are 'missing:price', 'too_long:order_id' and 'repeated_key'.
    """
    duplicates_df = find_duplicate_keys(rows, table.key).withColumnRenamed(
        "row_count", "_copies"
    )
    checks = {
        **{f"missing:{name}": isnull(name) for name in table.required},
        **{
            f"too_long:{name}": longer_than(name, n)
            for name, n in table.max_lengths.items()
        },
        "repeated_key": isnotnull("_copies"),
    }
    violations = array_compact(
        array([when(check, name) for name, check in checks.items()])
    )
    joined_df = lookup_join(rows, duplicates_df, table.key, "left")
    return joined_df.select(*rows.columns, violations.alias("violations"))


def enforce_constraints(
    rows: DataFrame,
    table: Table,
    parent_dfs: Mapping[Table, DataFrame],
    existing_df: DataFrame | None = None,
) -> None:
    """Raise :class:`ConstraintError` if ``rows`` violate a key or not-null constraint of ``table``.

    If ``existing_df`` is given, the rows must not reuse a surrogate key that it assigns to another
    record. All constraints are checked in one query that reads only the relevant columns. The null
    check is a pushed-down filter that is evaluated against Parquet column statistics.
    """
    checks = {}
    if table.required:
        checks["required columns"] = rows.filter(any_null(table.required))
    if table.key:
        checks[f"key ({', '.join(table.key)})"] = find_duplicate_keys(rows, table.key)
    if table.surrogate_key:
        keyed_df = (
            rows
            if existing_df is None
            else _get_rows_sharing_surrogate_keys(rows, existing_df, table)
        )
        checks[f"key ({table.surrogate_key})"] = _find_buckets_with_duplicates(
            keyed_df, table.surrogate_key
        )
    for fk in table.foreign_keys:
        parent_key = col(fk.parent_column or fk.column).alias(fk.column)
        parent_keys_df = parent_dfs[fk.parent].select(parent_key)
        checks[f"foreign key ({fk.column})"] = find_orphan_keys(
            rows, parent_keys_df, fk.column
        )
    if not checks:
        return
    violations_df = union_all(
        df.select(lit(name).alias("name")) for name, df in checks.items()
    )
    # An ordered first() takes a single job, whereas isEmpty scans progressively more partitions.
    if violations_df.orderBy("name").first():
        raise ConstraintError(
            table, (row.name for row in violations_df.distinct().collect())
        )


def _get_rows_sharing_surrogate_keys(
    rows: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return distinct surrogate/natural key pairs, new or existing, for surrogates in ``rows``."""
    key_cols = [table.surrogate_key, *table.key]
    matched_df = existing_df.join(rows, table.surrogate_key, "left_semi")
    return rows.select(key_cols).union(matched_df.select(key_cols)).distinct()


def _find_buckets_with_duplicates(rows: DataFrame, key_col: str) -> DataFrame:
    """Find 64-key buckets containing a duplicate. Bitmaps shuffle dense keys as one bit each."""
    mask = call_function(
        "shiftleft", lit(1).cast(BIGINT), pmod(key_col, lit(64)).cast("int")
    )
    duplicate_count = count(key_col) - bit_count(bit_or(mask))
    return (
        rows.groupBy(shiftright(key_col, 6))
        .agg(duplicate_count.alias("repeats"))
        .filter("repeats > 0")
    )


def _profile_columns(rows: DataFrame, column_stats: Sequence[Column]) -> DataFrame:
    return rows.select(array(*column_stats).alias("profile")).select(inline("profile"))
