"""Types for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
# Holds the sum or difference of two MONEY values.
WIDE_MONEY = DecimalType(19, 2)
# Holds an aggregate sum of MONEY values.
MONEY_SUM = DecimalType(28, 2)
STRING_ARRAY = ArrayType(STRING)

# Spark collations: EXACT compares bytes, while ANY_CASE ignores case and trailing spaces.
EXACT = "UTF8_BINARY"
ANY_CASE = "UTF8_LCASE_RTRIM"


def collate_schema(schema: StructType, collation: str) -> StructType:
    """Return ``schema`` with ``collation`` applied to all string columns."""
    string_type = StringType(collation)
    types = (
        string_type if isinstance(f.dataType, StringType) else f.dataType
        for f in schema
    )
    return StructType([StructField(*column) for column in zip(schema.names, types)])


def with_collation(df: DataFrame, collation: str) -> DataFrame:
    """Make string columns compare, join, group and sort by ``collation`` without changing values."""
    return (
        df
        if get_collation(df) == collation
        else df.to(collate_schema(df.schema, collation))
    )


def get_collation(df: DataFrame) -> str:
    """Return the first non-binary collation among the string columns, or ``EXACT`` if none."""
    collations = (
        f.dataType.collation for f in df.schema if isinstance(f.dataType, StringType)
    )
    return next((collation for collation in collations if collation != EXACT), EXACT)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length, in UTF-16 code units."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to ``parent``. ``parent_column`` defaults to the same name."""

    column: str
    parent: Table
    parent_column: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``key`` is the natural key that updates match on; ``surrogate_key`` is a generated numeric key.
    ``sources`` are the upstream tables this one is refreshed from. ``folder_by`` is the partition
    column, with one directory per value. A keyed table is ``bucketed`` by its key, unless it is
    never a merge target.
    """

    layer: str
    name: str
    fields: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    sources: tuple[Table, ...] = ()
    folder_by: str | None = None
    bucketed: bool = True

    @classmethod
    def like(cls, layer: str, name: str, schema: StructType) -> Table:
        """Create a table definition from ``schema``, without constraints."""
        return cls(
            layer, name, tuple(Field(field.name, field.dataType) for field in schema)
        )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def title(self) -> str:
        """The display name used in reports, such as 'Order Items'."""
        return self.name.replace("_", " ").title()

    @property
    def view(self) -> str:
        """The SQL view name."""
        return f"{self.layer}_{self.name}"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The columns that belong to neither the natural key nor the surrogate key."""
        return [
            name for name in self.columns if name not in (*self.key, self.surrogate_key)
        ]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table definition."""
        return tuple(self.fields[self.columns.index(name)] for name in names)

    def extended(self, *fields: Field) -> Table:
        """Return a copy with ``fields`` appended."""
        return replace(self, fields=self.fields + fields)

    def without(self, *names: str) -> Table:
        """Return a copy without the named columns, such as those only populated on write."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )

    def unconstrained(self, layer: str, name: str | None = None) -> Table:
        """Return a table in ``layer`` with the same columns but no key or not-null constraints."""
        fields = tuple(replace(field, required=False) for field in self.fields)
        return Table(layer, name or self.name, fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        if missing_columns:
            raise ValueError(f"rows for {self} lack the columns {missing_columns}")
        return df.to(self.schema)
