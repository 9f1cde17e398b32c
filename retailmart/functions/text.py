"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    when,
)

from retailmart.functions.columns import ColumnOrName, as_column

# The control characters that some review sources leave in free text.
STRAY_CONTROL_CHARACTERS = ("\x00", "\x01")

_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as in declared column sizes. Most emoji take 2."""
    byte_length = octet_length(text)
    is_ascii = length(text) == byte_length
    return when(is_ascii, byte_length).otherwise(_count_utf16_units(text))


def longer_than(text: ColumnOrName, limit: int) -> Column:
    """Return whether ``text`` exceeds ``limit`` UTF-16 code units, or null for null input."""
    # UTF-16 length never exceeds UTF-8 byte length, so the byte check short-circuits most values.
    return (octet_length(text) > limit) & (_count_utf16_units(text) > limit)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, preserving whitespace-only strings."""
    text = as_column(text)
    return when(text != "", text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only (U+0020) strings with null, leaving other values unchanged."""
    return when(rtrim(text) != "", as_column(text))


def strip_control_characters(text: ColumnOrName) -> Column:
    """Remove ``STRAY_CONTROL_CHARACTERS``."""
    stripped = as_column(text)
    for character in STRAY_CONTROL_CHARACTERS:
        stripped = replace(stripped, lit(character))
    return stripped


def fold_case(text: ColumnOrName) -> Column:
    """Return a comparison key that ignores case and trailing spaces."""
    # The UNICODE collation makes lowercasing independent of the executor's locale.
    return collate(lower(collate(rtrim(text), "UNICODE")), "UTF8_BINARY")


def _count_utf16_units(text: ColumnOrName) -> Column:
    return length(regexp_replace(text, _SUPPLEMENTARY_CHAR_PATTERN, ".."))
