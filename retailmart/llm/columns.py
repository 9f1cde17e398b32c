"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    split,
    transform,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def clean_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def document_key() -> Column:
    """Build a document key that tolerates duplicate or null ids; only duplicate rows share a key."""
    return F.struct(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("doc_id", clean_text("text")).alias("hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same name.

    The struct passes through a one-row generator, which prevents the optimizer from inlining its
    expression into every downstream filter and projection.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.select("*", explode(array(struct)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add its :func:`document_key` as ``key``."""
    key = explode(array(document_key()))
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those in ``new_columns``.

    Operators pack their input into this struct to avoid name collisions with their own columns.
    """
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
