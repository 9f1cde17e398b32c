import pytest

from retailmart.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    with_violations,
)
from retailmart.operators.frames import create_local_frame
from retailmart.schema import BIGINT, STRING, Field, ForeignKey, Table
from tests.support.compare import values

SHELVES = Table("test", "shelves", (Field("shelf", STRING),))
BOOKS = Table(
    "test",
    "books",
    (
        Field("number", BIGINT),
        Field("title", STRING, True, max_length=3),
        Field("shelf", STRING),
    ),
    key=("title",),
    surrogate_key="number",
    foreign_keys=(ForeignKey("shelf", SHELVES),),
)


@pytest.fixture
def broken_by(spark):
    """Return a function listing the constraints that book rows violate, alone or as changes to existing rows."""

    def get_violated_constraints(books, existing=None):
        parent_tables = {SHELVES: create_local_frame(spark, SHELVES.schema, [("top",)])}
        existing = existing and create_local_frame(spark, BOOKS.schema, existing)
        try:
            enforce_constraints(
                create_local_frame(spark, BOOKS.schema, books),
                BOOKS,
                parent_tables,
                existing,
            )
        except ConstraintError as error:
            return error.constraints
        return []

    return get_violated_constraints


@pytest.mark.parametrize(
    "second_book, constraints",
    [
        ((127, "b", None), []),
        ((31, "b", "top"), []),
        ((63, "b", "top"), ["key (number)"]),
        ((2, "a", "top"), ["key (title)"]),
        ((2, None, "top"), ["required columns"]),
        ((63, "a", "Top"), ["foreign key (shelf)", "key (number)", "key (title)"]),
    ],
)
def test_reports_all_violated_constraints(broken_by, second_book, constraints):
    assert broken_by([(63, "a", "top"), second_book]) == constraints


def test_upsert_can_keep_own_surrogate_key_but_not_reuse_another(broken_by):
    existing_rows = [(1, "a", "top"), (2, "b", "top")]

    assert broken_by([(1, "a", None), (3, "c", None)], existing_rows) == []
    assert broken_by([(2, "c", None)], existing_rows) == ["key (number)"]


def test_reports_violations_per_row(spark):
    books = [
        (1, "a", ""),
        (2, "long", ""),
        (3, "long", ""),
        (4, None, ""),
        (5, None, ""),
    ]

    result_df = with_violations(create_local_frame(spark, BOOKS.schema, books), BOOKS)

    assert values(result_df, "number", "violations") == [
        (1, ()),
        (2, ("too_long:title", "repeated_key")),
        (3, ("too_long:title", "repeated_key")),
        (4, ("missing:title",)),
        (5, ("missing:title",)),
    ]
