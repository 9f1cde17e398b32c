from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from retailmart.operators.constraints import ConstraintError
from retailmart.operators.frames import create_local_frame
from retailmart.operators.merge import with_merge_action
from retailmart.schema import INT, STRING, Field, Table
from retailmart.storage.files import FileSystem
from retailmart.storage.versions import Batch, Version, VersionLog
from retailmart.storage.warehouse import SMALL_FILE_SETTING, Warehouse
from tests.support.compare import values
from tests.support.shuffles import measure_shuffle_rows

NOTES = Table(
    "test", "notes", (Field("id", INT, required=True), Field("text", STRING)), ("id",)
)
JOURNAL = NOTES.unconstrained("test", "journal")
SUMMARY = Table("test", "summary", NOTES.fields, sources=(NOTES,))


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_frame(spark, NOTES.schema, rows)


@pytest.fixture
def changes(notes):
    """Return a factory for change sets in which null text marks a row for deletion."""
    return lambda *rows: with_merge_action(notes(*rows), delete_when=isnull("text"))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="test.notes"):
        warehouse.read(NOTES)
    assert values(warehouse.read_or_empty(NOTES)) == []
    assert warehouse.tables() == []


def test_replace_provides_snapshot_isolation(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "old")))
    snapshot_df = warehouse.read(NOTES)

    Warehouse(warehouse.spark, warehouse.root).replace(NOTES, notes((2, "new")))

    assert values(warehouse.read(NOTES)) == [(2, "new")]
    assert values(snapshot_df) == [(1, "old")]


def test_failed_or_rejected_write_leaves_table_unchanged(warehouse, notes, changes):
    warehouse.replace(NOTES, notes((1, "old")))
    failing_df = warehouse.spark.range(9).withColumn("text", assert_true(col("id") < 8))

    with pytest.raises(PySparkException):
        warehouse.replace(NOTES, failing_df)
    with pytest.raises(ConstraintError):
        warehouse.replace(NOTES, notes((2, "a"), (2, "b")))
    with pytest.raises(ConstraintError):
        warehouse.upsert(NOTES, changes((None, "a")))
    with pytest.raises(ValueError, match="lack the columns"):
        warehouse.replace(NOTES, notes((2, "a")).drop("text"))

    assert values(warehouse.read(NOTES)) == [(1, "old")]


def test_table_is_published_only_after_rejected_rows_are_quarantined(warehouse, notes):
    df = notes((1, "ok"), (2, "bad"), (3, None))
    is_rejected = col("text") == "bad"
    quarantined_rows = []

    def fail(_):
        raise OSError

    with pytest.raises(OSError):
        warehouse.replace_except(NOTES, df, is_rejected, fail)
    assert not warehouse.exists(NOTES)

    warehouse.replace_except(
        NOTES,
        df,
        is_rejected,
        lambda rejected_df: quarantined_rows.extend(values(rejected_df)),
    )
    assert (values(warehouse.read(NOTES), "id"), quarantined_rows) == (
        [1, 3],
        [(2, "bad")],
    )


def test_append_is_idempotent_per_batch_and_preserves_existing_files(warehouse, notes):
    warehouse.append(JOURNAL, notes((1, "a")), Batch("monday"))
    initial_files = set(warehouse.read(JOURNAL).inputFiles())

    for batch in ("tuesday", "monday", "tuesday"):
        Warehouse(warehouse.spark, warehouse.root).append(
            JOURNAL, notes((1, "a")), Batch(batch)
        )

    assert values(warehouse.read(JOURNAL)) == [(1, "a"), (1, "a")]
    assert initial_files < set(warehouse.read(JOURNAL).inputFiles())


def test_append_rejects_constrained_table_and_schema_mismatch(warehouse, notes):
    warehouse.replace(JOURNAL, notes())

    with pytest.raises(ValueError, match="use upsert"):
        warehouse.append(NOTES, notes(), Batch("monday"))
    with pytest.raises(ValueError, match="other columns"):
        warehouse.append(JOURNAL.without("text"), notes(), Batch("monday"))


def test_upserts_apply_in_order_and_survive_compaction(warehouse, notes, changes):
    warehouse.replace(NOTES, notes((1, "a"), (2, "a"), (3, "a")))

    warehouse.upsert(NOTES, changes((2, "b"), (3, None), (4, "b")), Batch("feed", 0))
    warehouse.upsert(NOTES, changes((3, "c"), (4, None)), Batch("feed", 1))
    assert values(warehouse.read(NOTES)) == [(1, "a"), (2, "b"), (3, "c")]

    warehouse.upsert(NOTES, changes((1, None)), Batch("feed", 2))
    warehouse.compact(NOTES)
    warehouse.upsert(NOTES, changes((9, "sent again")), Batch("feed", 1))
    assert len(warehouse.version(NOTES).paths) == 1
    assert values(warehouse.read(NOTES)) == [(2, "b"), (3, "c")]


def test_upsert_shuffles_only_changes_and_read_does_not_shuffle(
    spark, tmp_path, changes, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark, str(tmp_path / "it's a ware house 100%"))
    warehouse.replace(NOTES, spark.range(1000).selectExpr("int(id)", "'a' AS text"))
    initial_files = set(warehouse.read(NOTES).inputFiles())

    assert (
        measure_shuffle_rows(spark, lambda: warehouse.upsert(NOTES, changes((7, "b"))))
        < 10
    )

    assert (
        measure_shuffle_rows(spark, warehouse.read_with_actions(NOTES, since=1).collect)
        == 0
    )
    assert (
        len(initial_files - set(warehouse.read(NOTES).inputFiles()))
        == 1
        < len(initial_files)
    )
    assert values(warehouse.read_by_key(NOTES), "text") == ["a"] * 999 + ["b"]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_large_file_is_rewritten_only_if_it_contains_a_changed_key(
    warehouse, changes, configure
):
    configure({SMALL_FILE_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark = warehouse.spark
    warehouse.replace(NOTES, spark.range(1000).selectExpr("int(id)", "'a' AS text"))
    initial_files = set(warehouse.read(NOTES).inputFiles())

    def upsert_and_count_rewrites(ids, text):
        warehouse.upsert(NOTES, changes(*((note_id, text) for note_id in ids)))
        return len(initial_files - set(warehouse.read(NOTES).inputFiles()))

    assert (
        upsert_and_count_rewrites(range(1000, 1100), "b")
        == upsert_and_count_rewrites(range(1050, 1100), "c")
        == 0
    )
    assert upsert_and_count_rewrites([7], None) == 1
    assert measure_shuffle_rows(spark, lambda: upsert_and_count_rewrites([8], "d")) < 10

    texts = ["a"] * 8 + ["d"] + ["a"] * 991 + ["b"] * 50 + ["c"] * 50
    expected = {row for row in enumerate(texts) if row[0] != 7}
    for read in (warehouse.read, warehouse.read_by_key):
        assert sorted(values(read(NOTES))) == sorted(expected)


def test_small_batches_leave_one_file_per_bucket(warehouse, changes):
    for start in range(0, 300, 100):
        warehouse.upsert(
            NOTES, changes(*((start + offset, "a") for offset in range(100)))
        )

    assert len(warehouse.read(NOTES).inputFiles()) == warehouse.version(NOTES).buckets
    assert warehouse.read(NOTES).count() == 300


def test_downstream_table_tracks_unprocessed_source_changes(warehouse, notes, changes):
    warehouse.replace(NOTES, notes((1, "a"), (2, "a")))
    warehouse.replace(SUMMARY, notes())
    warehouse.rewrite(NOTES, warehouse.read(NOTES))
    assert warehouse.changed_sources(SUMMARY) == []

    warehouse.upsert(NOTES, changes((2, "b")))
    warehouse.upsert(NOTES, changes((3, "c")))
    assert warehouse.changed_sources(SUMMARY) == [NOTES]
    assert values(warehouse.unseen_rows(SUMMARY, NOTES)) == [(2, "b"), (3, "c")]

    for non_incremental_write in (warehouse.upsert, warehouse.replace):
        warehouse.replace(SUMMARY, notes())
        non_incremental_write(NOTES, changes((1, None)))
        assert warehouse.unseen_rows(SUMMARY, NOTES) is None


def test_folder_is_unused_only_when_no_release_references_it(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "a")))
    warehouse.release([NOTES])
    (first_folder,) = Path(warehouse.root).glob("test/notes/data/*")
    warehouse.replace(NOTES, notes((2, "b")))
    assert (warehouse.unused_folders(), values(warehouse.read(NOTES), "id")) == (
        [],
        [1],
    )

    warehouse.release([NOTES])

    assert warehouse.unused_folders() == [str(first_folder)]
    assert first_folder.exists()


def test_version_log_finds_latest_and_rejects_duplicate_version(spark, tmp_path):
    def open_version_log():
        return VersionLog(FileSystem(spark, str(tmp_path)), str(tmp_path))

    for version_number in range(1, 12):
        open_version_log().add(Version(version_number))
        assert open_version_log().latest().number == version_number
    with pytest.raises(FileExistsError):
        open_version_log().add(Version(11))
