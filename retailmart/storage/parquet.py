"""Read and write Parquet directories."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.types import StructType

from retailmart.operators.frames import create_empty_frame
from retailmart.session import get_shuffle_partitions
from retailmart.storage.files import FileSystem, as_pattern

SMALL_INPUT_BYTES = 16 << 20
# Matches the suffix of Spark's bucket file names and captures the bucket ID.
_BUCKET_FILE = re.compile(r"_(\d+)\.c\d+\.[\w.]*parquet$")


class BucketFile(NamedTuple):
    path: str
    bucket: int
    size: int


@dataclass(frozen=True)
class BucketSpec:
    """Spark's native hash bucketing on ``key``.

    Bucketing is only available through the catalog, so each read or write temporarily registers
    an external table. Dropping that table does not delete its files.
    """

    count: int
    key: Sequence[str]

    @staticmethod
    def count_for(rows: DataFrame) -> int:
        """Choose one bucket per shuffle partition, so rows grouped by key need no extra shuffle.

        Only small inputs are worth a second shuffle, into at most one bucket per core.
        """
        spark = rows.sparkSession
        leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
        input_bytes = sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        if input_bytes >= SMALL_INPUT_BYTES:
            return get_shuffle_partitions(spark)
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)

    def of_row(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.count))

    @staticmethod
    def files_in(
        fs: FileSystem, parent: str, paths: Sequence[str]
    ) -> Iterator[BucketFile]:
        """Yield each bucket file that is listed in ``paths`` or is in a listed directory."""
        requested = set(paths)
        folders = {
            posixpath.dirname(path) if _BUCKET_FILE.search(path) else path
            for path in requested
        }
        for folder in sorted(folders):
            for location, size in fs.sizes_under(f"{parent}/{folder}").items():
                path = f"{folder}/{posixpath.basename(location)}"
                if (match := _BUCKET_FILE.search(path)) and requested & {folder, path}:
                    yield BucketFile(path, int(match[1]), size)

    def write(
        self, rows: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        location = FileSystem(rows.sparkSession, folder).qualified(folder)
        with _temporary_table(rows.sparkSession) as table_name:
            writer = zstd_writer(rows).bucketBy(self.count, *self.key)
            writer.saveAsTable(
                table_name, "parquet", partitionBy=partition_by, path=location
            )

    def scan(
        self, spark: SparkSession, schema: StructType, parent: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read the given files and directories under ``parent``, with one partition per bucket."""
        location = f"{as_pattern(FileSystem(spark, parent).qualified(parent))}/{{{','.join(paths)}}}"
        escaped_location = re.sub(r"['\\]", r"\\\g<0>", location)
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet LOCATION '{escaped_location}' "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            return spark.table(table_name)


def zstd_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard, which unlike Snappy also compresses non-repeating text."""
    return rows.write.option("compression", "zstd")


def scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories recursively. Return an empty DataFrame for no paths."""
    if not paths:
        return create_empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(
        *map(as_pattern, paths), recursiveFileLookup=True
    )


def write_split(
    rows: DataFrame, flag_col: str, folder: str, buckets: BucketSpec | None = None
) -> tuple[str, str]:
    """Write rows in one pass to two partitions: those where ``flag_col`` is true, and the rest."""
    flagged_df = rows.withColumn(flag_col, coalesce(flag_col, lit(False)))
    if buckets:
        buckets.write(flagged_df, folder, flag_col)
    else:
        zstd_writer(flagged_df).parquet(folder, partitionBy=flag_col)
    partition_paths = f"{folder}/{flag_col}=true", f"{folder}/{flag_col}=false"
    fs = FileSystem(rows.sparkSession, folder)
    for path in partition_paths:
        fs.make_folder(path)
    return partition_paths


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"retailmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
