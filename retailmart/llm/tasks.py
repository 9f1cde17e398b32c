"""Helpers for running this package's Python code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from retailmart.llm.arrays import byte_lengths, list_lengths, slices
from retailmart.llm.columns import with_struct_fields
from retailmart.session import apply_defaults
from retailmart.storage.files import FileSystem
from retailmart.storage.scratch import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, plus a per-row overhead.
SLICE_BYTES = 3 << 20
ROW_BYTES = 1 << 10

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship the package to the executors, once per application, and apply the default settings."""
    package_dir = Path(__file__).parent.parent
    with _lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext not in _prepared_contexts and package_dir.is_dir():
            zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
            fs = FileSystem(spark, zip_path)
            fs.create(zip_path, _archive_package(package_dir))
            spark.sparkContext.addPyFile(fs.qualified(zip_path))
            _prepared_contexts.add(spark.sparkContext)
    return apply_defaults(spark)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives a slice of ``input_col`` values and returns one array per output column.
    """
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_in_slices(values: pa.Array) -> pa.Array:
        results = [compute(values[chunk]) for chunk in _bounded_slices(values)]
        structs = [
            pa.StructArray.from_arrays(result, output_schema.names)
            for result in results
        ]
        return pa.concat_arrays([struct.cast(arrow_type) for struct in structs])

    return with_struct_fields(
        df, arrow_udf(compute_in_slices, output_schema)(input_col)
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of ``text`` in each."""
    return (
        batch[chunk] for batch in batches for chunk in _bounded_slices(batch["text"])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables, flushing whenever the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _bounded_slices(values: pa.Array) -> Iterator[slice]:
    return slices(_byte_sizes(values) + ROW_BYTES, SLICE_BYTES)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_byte_sizes, values.flatten()))
    return (
        4 * list_lengths(values)
        if pa.types.is_list(values.type)
        else byte_lengths(values)
    )


def _archive_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
