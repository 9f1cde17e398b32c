"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage and lets it survive executor loss. Each application
uses its own directory, which is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from retailmart.storage.files import FileSystem
from retailmart.storage.parquet import zstd_writer, scan, write_split

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_session_folders: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a scan of the result.

    The copy is Parquet rather than an RDD checkpoint, so column pruning still works and Spark has
    accurate size statistics when deciding whether to broadcast it. It is kept until the enclosing
    :func:`scratch_scope` exits or, outside a scope, until the application exits.
    """
    spark = df.sparkSession
    return _write_and_scan(spark, df, _new_materialization_path(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within this context when it exits."""
    with temporary_folder(spark) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediates it materialized."""
    output_path = _new_materialization_path(spark)
    with scratch_scope(spark):
        return _write_and_scan(spark, compute(), output_path)


@contextmanager
def temporary_copy(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the copy through ``spark`` and delete it on exit."""
    with temporary_folder(spark) as temp_dir:
        yield _write_and_scan(spark, df, f"{temp_dir}/rows")


@contextmanager
def temporary_split(df: DataFrame, condition: Column) -> Iterator[list[DataFrame]]:
    """Yield temporary copies of the rows matching ``condition`` and the rest, in a single pass."""
    spark = df.sparkSession
    with temporary_folder(spark) as temp_dir:
        partition_paths = write_split(
            df.withColumn("selected", condition), "selected", f"{temp_dir}/rows"
        )
        yield [scan(spark, df.schema, [path]) for path in partition_paths]


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a shared temporary directory that is deleted when the context exits."""
    parent = _get_session_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent)


def _new_materialization_path(spark: SparkSession) -> str:
    return f"{_scope.get() or _get_session_folder(spark)}/rows-{uuid.uuid4().hex}"


def _write_and_scan(spark: SparkSession, df: DataFrame, output_path: str) -> DataFrame:
    # Dictionary-encoding ID columns costs more time than it saves for a short-lived copy.
    zstd_writer(df).option("parquet.enable.dictionary", False).parquet(output_path)
    return scan(spark, df.schema, [output_path])


def _get_session_folder(spark: SparkSession) -> str:
    with _lock:
        if spark not in _session_folders:
            parent = get_shared_folder(spark)
            _session_folders[spark] = FileSystem(spark, parent).application_folder(
                parent
            )
        return _session_folders[spark]
