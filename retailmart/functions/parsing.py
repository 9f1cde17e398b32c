"""Parse raw input strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType

from retailmart.functions.columns import ColumnOrName, as_column
from retailmart.schema import INT, MONEY, TIMESTAMP

# Valid formats per type. Spark's casts alone would also accept '1e3', '2020' or '2020-1-5'.
ACCEPTED_FORMATS = {
    INT: r"[+-]?[0-9]+",
    MONEY: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Trim ``text`` and cast it to ``data_type``, returning null if invalid or out of range.

    Amounts round to the nearest cent, with ties away from zero. Date-only values parse as midnight.
    """
    is_valid_format = as_column(text).rlike(rf"\A *{ACCEPTED_FORMATS[data_type]} *\z")
    return when(is_valid_format, trim(text).try_cast(data_type))
