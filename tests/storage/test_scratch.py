from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, when

from retailmart.concurrency import run_concurrently
from retailmart.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    get_shared_folder,
    temporary_split,
)
from tests.support.compare import values


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_configured_folder_is_used():
    assert (
        get_shared_folder(make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///x"}))
        == "hdfs:///x"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_a_local_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session(master, {}))


def test_materialized_rows_are_read_from_the_shared_folder(spark):
    materialized_df = materialize(spark.range(3))

    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for file in get_input_files(materialized_df)
    )


def test_temporary_split_preserves_all_rows_and_cleans_up_files(spark):
    condition = when(col("id") < 2, col("id") == 0)

    with temporary_split(spark.range(3), condition) as (matched_df, unmatched_df):
        assert (values(matched_df, "id"), values(unmatched_df, "id")) == ([0], [1, 2])
        files = get_input_files(matched_df) + get_input_files(unmatched_df)

    assert files and not any(file.exists() for file in files)


def test_intermediate_files_from_any_thread_are_deleted_after_result_is_written(spark):
    intermediate_files = []

    def compute():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        intermediate_files.extend(get_input_files(materialized_df))
        return materialized_df.filter("id > 0")

    assert values(materialize_with_cleanup(spark, compute), "id") == [1, 2]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
