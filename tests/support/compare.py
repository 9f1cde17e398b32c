"""Helpers for comparing DataFrames with expected rows and DuckDB results on the same extracts."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from retailmart.queries.statements import get_statement

# Only types whose names differ between DuckDB and Spark are listed.
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def values(df, *columns):
    """Collect the columns (default: all) as sorted tuples, or as scalars if only one is given."""
    sorted_rows = sorted(
        _rows_to_tuples(df.select(*columns) if columns else df), key=_sort_key
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = Counter(_rows_to_tuples(actual))
    expected = Counter(_rows_to_tuples(expected))
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert unexpected == [tuple(map(_approx_if_float, row)) for row in missing]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.name.startswith(("stg_", "next_")):
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir, statement_name):
    """Run the named statement from the query library in DuckDB and return its rows."""
    return connect_duckdb(data_dir).execute(get_statement(statement_name)).fetchall()


def assert_matches_sql(df, data_dir, statement_name):
    """Assert that column names, types and rows match the named statement's DuckDB result."""
    assert_matches_result(
        df, connect_duckdb(data_dir).execute(get_statement(statement_name))
    )


def assert_matches_result(df, result):
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    assert df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_same_rows(df, result.fetchall())


def _rows_to_tuples(rows):
    for row in rows.collect() if isinstance(rows, DataFrame) else rows:
        row_values = row.values() if isinstance(row, dict) else row
        yield tuple(
            tuple(value) if isinstance(value, list) else value for value in row_values
        )


def _sort_key(row):
    return [
        (value is not None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
