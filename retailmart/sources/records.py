"""Validate input records and derive each file's load status from the results."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    isnull,
    lit,
    size,
    split,
    trim,
    when,
)

from retailmart.functions.columns import any_of
from retailmart.functions.parsing import parse
from retailmart.functions.text import (
    empty_to_null,
    longer_than,
    strip_control_characters,
)
from retailmart.operators.joins import lookup_join
from retailmart.schema import STRING
from retailmart.sources import quoting
from retailmart.sources.feeds import Feed
from retailmart.sources.lines import FileNamer, with_line_position
from retailmart.storage.scratch import temporary_copy

# File load statuses.
LOADED = "loaded"
KEYS_ONLY = "keys_only"
FAILED = "failed"

# An empty line is neither accepted nor rejected.
_EMPTY = "empty"


@dataclass(frozen=True)
class ValidationResult:
    """Validation output for a set of files: typed ``records`` and one audit row per file."""

    records: DataFrame
    files: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid records from files that did not fail."""
        return self._data_records().filter(_is_valid() & (col("status") != FAILED))

    def rejected(self) -> DataFrame:
        """Return the invalid records from all files, with their raw ``line`` and ``reason``."""
        return self._data_records().filter(_is_rejected())

    def _data_records(self) -> DataFrame:
        return lookup_join(self.records, self.files, "path").filter(
            "(position = header) IS NOT TRUE"
        )


@contextmanager
def judge(
    spark: SparkSession, lines_df: DataFrame, feed: Feed, file_namer: FileNamer
) -> Iterator[ValidationResult]:
    """Parse and validate ``lines_df`` once, materializing the results in scratch storage."""
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_copy(spark, df))

        lines_df = with_line_position(lines_df)
        if feed.dialect.quoted:
            state_df = materialize_temp(
                quoting.with_quote_state(lines_df, feed.dialect)
            )
            records_df = quoting.assemble_records(
                state_df,
                materialize_temp(quoting.compute_block_states(state_df)),
                feed.dialect,
            )
        else:
            records_df = lines_df.withColumn("unreadable", lit(False))
        parsed_df = materialize_temp(_parse_records(records_df, feed))
        yield ValidationResult(
            parsed_df, materialize_temp(file_namer(_build_file_audit(parsed_df, feed)))
        )


def _parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each record into the columns of the feed's table schema.

    ``line`` is kept only for rejected records. ``position`` is kept only in a file's first block,
    where it is used to identify the header.
    """
    return (
        records_df.withColumn("fields", _split_fields(feed))
        .withColumns(_parse_values(feed))
        .withColumn("reason", _reject_reason(feed))
        .select(
            "path",
            "unreadable",
            when(col("block") == 0, col("position")).alias("position"),
            "reason",
            when(_is_rejected(), col("line")).alias("line"),
            *feed.table.columns,
        )
    )


def _split_fields(feed: Feed) -> Column:
    line = col("line")
    raw_fields = split(line, re.escape(feed.dialect.separator))
    if not feed.dialect.quoted:
        return raw_fields
    return (
        when(col("unreadable"), F.slice(raw_fields, 1, feed.rescued_columns))
        .when(
            line.contains(quoting.QUOTE),
            quoting.parse_quoted_fields(line, feed.dialect),
        )
        .otherwise(raw_fields)
    )


@cache
def _parse_values(feed: Feed) -> dict[str, Column]:
    columns = {}
    for index, field in enumerate(feed.table.fields):
        raw_value = get("fields", index)
        if field.type != STRING:
            columns[field.name] = parse(raw_value, field.type)
        elif field.name in feed.free_text:
            columns[field.name] = strip_control_characters(empty_to_null(raw_value))
        else:
            columns[field.name] = empty_to_null(raw_value)
    return columns


@cache
def _reject_reason(feed: Feed) -> Column:
    """Return the reason a record is not accepted, or null if it is valid."""
    table = feed.table
    is_unreadable = col("unreadable")
    expected_field_count = when(is_unreadable, feed.rescued_columns).otherwise(
        len(table.fields)
    )
    is_too_long = any_of(
        longer_than(name, limit) for name, limit in table.max_lengths.items()
    )
    has_parse_error = any_of(
        isnull(field.name) & (trim(get("fields", index)) != "")
        for index, field in enumerate(table.fields)
        if field.type != STRING
    )
    if feed.lenient:
        # In an unreadable file, parseable values are the only sign that a line starts a record.
        has_parse_error &= is_unreadable
    return (
        when(col("line") == "", _EMPTY)
        .when(size("fields") != expected_field_count, "field_count")
        .when(is_too_long, "too_long")
        .when(has_parse_error, "bad_value")
    )


def _build_file_audit(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Build one audit row per file, with the ``header`` position if the dialect has a header."""
    header_position = when(lit(feed.dialect.header), F.min("position"))

    def count_excluding_header(condition: Column) -> Column:
        header_matches = F.min(when(condition, col("position"))) == header_position
        return count_if(condition) - when(header_matches, 1).otherwise(0)

    file_stats_df = parsed_df.groupBy("path", "unreadable").agg(
        header_position.alias("header"),
        count_excluding_header(_is_valid()).alias("good_rows"),
        count_excluding_header(_is_rejected()).alias("rejected_rows"),
    )
    status = (
        when(col("rejected_rows") > feed.max_rejects, FAILED)
        .when(col("unreadable"), KEYS_ONLY if feed.rescued_columns else FAILED)
        .otherwise(LOADED)
    )
    return file_stats_df.select(
        lit(feed.name).alias("feed"),
        "path",
        status.alias("status"),
        when(status == FAILED, 0).otherwise(col("good_rows")).alias("loaded_rows"),
        "rejected_rows",
        "header",
    )


def _is_valid() -> Column:
    return isnull("reason")


def _is_rejected() -> Column:
    return col("reason") != _EMPTY
