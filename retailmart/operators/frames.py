"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    row_count = count("*").alias(count_col)
    return union_with_label(
        {name: df.select(row_count) for name, df in dfs.items()}, label_col
    )


def create_empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(null_cols).limit(0)


def create_local_frame(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from driver-side metadata rows without starting Python workers."""
    schema = _to_struct_type(schema)
    if not rows:
        return create_empty_frame(spark, schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
