import pytest

from retailmart.operators import keys
from tests.support.compare import values


@pytest.fixture
def stored(spark, tmp_path):
    """Return a DataFrame backed by multiple Parquet files, each with multiple row groups."""
    writer = spark.range(0, 5000, numPartitions=3).write.option(
        "parquet.block.size", 2000
    )
    writer.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_keys_are_consecutive_after_offset(stored):
    assert values(keys.with_dense_key(stored, "key", after=10), "key") == list(
        range(11, 5011)
    )


def test_keys_are_independent_of_file_splits_and_join_strategy(
    stored, configure, monkeypatch
):
    expected = values(keys.with_dense_key(stored, "key"))
    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keys, "MAX_BROADCAST_FILES", 0)

    assert values(keys.with_dense_key(stored, "key")) == expected
