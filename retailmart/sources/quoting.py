"""Parse records with quoted, possibly multiline fields without reading a file in a single task.

A line with an odd number of quotes either opens or closes a multiline field. A line therefore
starts inside a quoted field if and only if an odd number of such lines precede it in its file.
This running count is computed within each block and then accumulated across the file's blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from retailmart.functions.columns import ColumnOrName, as_column
from retailmart.operators.joins import lookup_join
from retailmart.sources.feeds import Dialect

QUOTE = '"'


def with_quote_state(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add block-local quote state columns to lines that have a ``position``.

    ``odd`` is 1 if the line has an odd quote count, and ``odd_in_block`` sums it over the block's
    preceding lines. ``sound_outside`` and ``sound_inside`` indicate whether the line's quoting is
    well-formed, assuming it starts outside or inside a quoted field respectively.
    """
    line, parity = col("line"), col("odd")

    def is_well_formed(prefix: str, ends_inside: Column) -> Column:
        suffix = when(ends_inside, QUOTE).otherwise("")
        balanced_line = concat(lit(prefix), line, suffix, lit(dialect.separator))
        return ~line.contains(QUOTE) | balanced_line.rlike(
            rf"\A(?:{_field_pattern(dialect)})*+\z"
        )

    quote_count = octet_length(line) - octet_length(replace(line, lit(QUOTE)))
    block_window = Window.partitionBy("path", "block").orderBy("position")
    return lines_df.withColumn("odd", quote_count % 2).withColumns(
        {
            "odd_in_block": F.sum(parity).over(block_window) - parity,
            "sound_outside": is_well_formed("", ends_inside=parity == 1),
            "sound_inside": is_well_formed(QUOTE, ends_inside=parity == 0),
        }
    )


def compute_block_states(lines_df: DataFrame) -> DataFrame:
    """For each block, count its file's preceding odd-quote lines and flag unreadable files."""

    def is_well_formed(starts_inside: Column) -> Column:
        return when(starts_inside, col("sound_inside")).otherwise(col("sound_outside"))

    blocks_df = lines_df.groupBy("path", "block").agg(
        F.sum("odd").alias("odd"),
        bool_and(is_well_formed(_is_odd("odd_in_block"))).alias("sound_outside"),
        bool_and(is_well_formed(~_is_odd("odd_in_block"))).alias("sound_inside"),
    )
    # These windows have one row per block, not per line.
    file_window = Window.partitionBy("path")
    odd_lines_before = F.sum("odd").over(file_window.orderBy("block")) - col("odd")
    has_misplaced_quote = ~bool_and(is_well_formed(_is_odd("odd_before_block"))).over(
        file_window
    )
    has_unclosed_quote = _is_odd(F.sum("odd").over(file_window))
    return blocks_df.withColumn("odd_before_block", odd_lines_before).select(
        "path",
        "block",
        "odd_before_block",
        (has_misplaced_quote | has_unclosed_quote).alias("unreadable"),
    )


def assemble_records(
    lines_df: DataFrame, blocks_df: DataFrame, dialect: Dialect
) -> DataFrame:
    """Merge lines into records, given :func:`with_quote_state` and :func:`compute_block_states`.

    A file with a misplaced or unclosed quote is ``unreadable``. Its lines pass through unchanged,
    so a stray quote never merges the rest of the file into one record.
    """
    state_df = lookup_join(lines_df, blocks_df, ["path", "block"])
    odd_lines_before = col("odd_before_block") + col("odd_in_block")
    is_multiline = ~col("unreadable") & (_is_odd("odd") | _is_odd(odd_lines_before))
    multiline_df = (
        state_df.filter(is_multiline)
        .groupBy("path", "unreadable", shiftright(odd_lines_before, 1).alias("record"))
        .agg(
            sort_array(collect_list(struct("block", "position", "line"))).alias("parts")
        )
        .select(
            "path",
            "unreadable",
            col("parts")[0]["block"].alias("block"),
            col("parts")[0]["position"].alias("position"),
            array_join("parts.line", dialect.line_ending).alias("line"),
        )
    )
    return (
        state_df.filter(~is_multiline)
        .select(multiline_df.columns)
        .unionByName(multiline_df)
    )


def parse_quoted_fields(record: Column, dialect: Dialect) -> Column:
    """Split a well-formed record into unquoted fields, normalizing embedded line breaks to LF."""

    def unquote(field: Column) -> Column:
        text = substring(field, 2, length(field) - 2)
        for search, replacement in ((2 * QUOTE, QUOTE), (dialect.line_ending, "\n")):
            text = replace(text, lit(search), lit(replacement))
        return when(field.startswith(QUOTE), text).otherwise(field)

    terminated_record = concat(record, lit(dialect.separator))
    fields = regexp_extract_all(terminated_record, lit(_field_pattern(dialect)), 1)
    return transform(fields, unquote)


def _field_pattern(dialect: Dialect) -> str:
    """Build a regex for a field and its separator. Possessive quantifiers keep matching linear."""
    separator = re.escape(dialect.separator)
    return rf'("(?:[^"]++|"")*+"|(?:(?!{separator})[^"])*+){separator}'


def _is_odd(column: ColumnOrName) -> Column:
    return as_column(column) % 2 == 1
