import pytest
from pyspark.sql.functions import col

from retailmart.operators.frames import create_local_frame
from retailmart.operators.merge import (
    compute_diff,
    compute_merge_changes,
    compute_update_changes,
)
from retailmart.schema import INT, STRING, Field, Table
from tests.support.compare import values

NOTES = Table(
    "test",
    "notes",
    (Field("id", INT), Field("stars", INT), Field("text", STRING)),
    key=("id",),
)


@pytest.fixture
def target(spark):
    return create_local_frame(
        spark, NOTES.schema, [(1, 3, None), (2, 3, "x"), (3, 3, "x"), (4, 3, "x")]
    )


@pytest.fixture
def source(spark):
    return create_local_frame(
        spark, NOTES.schema, [(1, 3, None), (2, 3, None), (3, 4, "y"), (5, 1, "z")]
    )


def test_merge_detects_changes_with_null_safe_comparison(target, source):
    changes = compute_merge_changes(target, source, NOTES)

    assert values(changes, "id", "merge_action") == [
        (2, "updated"),
        (3, "updated"),
        (5, "inserted"),
    ]


def test_merge_updates_only_when_source_value_is_strictly_higher(target, source):
    changes = compute_merge_changes(target, source, NOTES, highest="stars")

    assert values(changes) == [(3, 4, "y", "updated"), (5, 1, "z", "inserted")]


def test_diff_includes_deletes_and_preserves_extra_target_columns(target, source):
    changes = compute_diff(target.withColumn("number", col("id") * 10), source, NOTES)

    assert values(changes, "id", "number", "merge_action") == [
        (2, 20, "updated"),
        (3, 30, "updated"),
        (4, 40, "deleted"),
        (5, None, "inserted"),
    ]


def test_update_skips_unmatched_and_unchanged_rows(target, source):
    updates_df = source.select("id", col("text").alias("new_text"))

    changes = compute_update_changes(
        target, updates_df, "id", {"text": col("new_text")}
    )

    assert values(changes) == [(2, 3, None, "updated"), (3, 3, "y", "updated")]
