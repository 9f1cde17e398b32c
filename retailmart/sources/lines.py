"""Read input files as lines of text.

Spark's CSV reader cannot report a rejected line's exact text and reason, skips blank lines, and
reads a file with multiline fields in a single task. Files are therefore read as text, which Spark
splits into blocks regardless of size, and fields are parsed with column expressions.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from retailmart.operators.frames import create_local_frame, union_all
from retailmart.sources.feeds import Dialect
from retailmart.storage.files import FileSystem, as_pattern
from retailmart.storage.scratch import temporary_folder

LINES_SCHEMA = "path string, block bigint, line string"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Marker file that Spark writes alongside its output.
SUCCESS_MARKER = "_SUCCESS"

# Adds a ``file_name`` column to a DataFrame that has a ``path`` column.
FileNamer = Callable[[DataFrame], DataFrame]

# File and directory names that Spark silently skips or cannot open.
_UNSUPPORTED_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_($|/)|:")
_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], dialect: Dialect
) -> DataFrame:
    """Read each ``line`` Spark finds under ``path``, with its file ``path`` and ``block`` offset."""
    text_df = reader.text(path, lineSep=dialect.line_ending, recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


@contextmanager
def all_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> Iterator[DataFrame]:
    """Like :func:`read_lines`, but read every file at or under ``paths``, regardless of name.

    Files whose names Spark would skip are read from temporary copies that are deleted on exit. A
    zero-byte file yields one empty line. In headerless files, a byte order mark is kept as data.
    """
    fs = FileSystem(spark, paths[0] if paths else ".")
    supported, unsupported, sizes = {}, {}, {}
    for root in map(fs.qualified, paths):
        for path, size in fs.sizes_under(root).items():
            if path == root or posixpath.basename(path) != SUCCESS_MARKER:
                relative_path = (
                    posixpath.basename(path)
                    if path == root
                    else path.removeprefix(root)
                )
                root_by_path = (
                    unsupported
                    if _UNSUPPORTED_PATH_PATTERN.search(relative_path)
                    else supported
                )
                root_by_path[path], sizes[path] = root, size

    with ExitStack() as stack:
        empty_lines = [
            (fs.uri(path), 0, "") for path, size in sizes.items() if not size
        ]
        dfs = (
            [create_local_frame(spark, LINES_SCHEMA, empty_lines)]
            if empty_lines or not supported
            else []
        )
        if supported:
            # Passing directories is faster than passing files, but requires all names to be supported.
            input_paths = supported if unsupported else set(supported.values())
            dfs.append(
                read_lines(spark.read, sorted(map(as_pattern, input_paths)), dialect)
            )
        if unsupported:
            temp_dir = stack.enter_context(temporary_folder(spark))
            dfs.append(
                _read_from_copies(spark, fs, list(unsupported), temp_dir, dialect)
            )
        lines_df = union_all(dfs)
        if not dialect.header:
            bom = BYTE_ORDER_MARK.encode()
            lines_df = _restore_byte_order_marks(
                lines_df, [fs.uri(p) for p in sizes if fs.starts_with(p, bom)]
            )
        yield lines_df


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add ``position``, which orders lines within a block. The input must still be in read order.

    Each block is read sequentially by a single task, so a retried task assigns the same positions.
    """
    return lines_df.withColumn("position", monotonically_increasing_id())


def make_relative_namer(spark: SparkSession, paths: Sequence[str]) -> FileNamer:
    """Return a namer that uses each file's path relative to the common directory of ``paths``."""
    fs = FileSystem(spark, paths[0] if paths else ".")
    qualified_paths = map(fs.qualified, paths)
    folders = (
        path if fs.is_folder(path) else posixpath.dirname(path)
        for path in qualified_paths
    )
    common_dir = posixpath.commonpath(
        [re.sub(_SCHEME_AND_HOST, "/", f) for f in folders] or ["/"]
    )
    depth = common_dir.rstrip("/").count("/")
    relative_path = regexp_replace(
        "path", f"{_SCHEME_AND_HOST}(/[^/]+){{{depth}}}/", ""
    )
    # '+' is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return lambda df: df.withColumn("file_name", file_name)


def _read_from_copies(
    spark: SparkSession,
    source_fs: FileSystem,
    paths: Sequence[str],
    temp_dir: str,
    dialect: Dialect,
) -> DataFrame:
    scratch_fs = FileSystem(spark, temp_dir)
    path_mapping = []
    for index, path in enumerate(paths):
        # Keep the extension, which Spark uses to detect compression.
        extension = re.search(r"(\.[a-z0-9]+)?$", path)[0]
        scratch_fs.copy_from(source_fs, path, f"{temp_dir}/{index}{extension}")
        path_mapping.append((f"{index}{extension}", source_fs.uri(path)))
    lines_df = with_line_position(read_lines(spark.read, as_pattern(temp_dir), dialect))
    lines_df = lines_df.withColumn("copy", substring_index("path", "/", -1)).drop(
        "path"
    )
    return _sort_lines(
        lines_df.join(
            create_local_frame(spark, "copy string, path string", path_mapping), "copy"
        )
    )


def _restore_byte_order_marks(
    lines_df: DataFrame, bom_paths: Sequence[str]
) -> DataFrame:
    """Restore the leading byte order mark that Spark strips from the files in ``bom_paths``."""
    if not bom_paths:
        return lines_df
    is_first_line = (
        row_number().over(Window.partitionBy("path").orderBy("position")) == 1
    )
    restored_line = concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line")
    in_bom_block = col("path").isin(bom_paths) & (col("block") == 0)
    restored_df = (
        with_line_position(lines_df.filter(in_bom_block))
        .withColumn("line", restored_line)
        .drop("position")
    )
    return lines_df.filter(~in_bom_block).unionByName(restored_df)


def _sort_lines(lines_df: DataFrame) -> DataFrame:
    sorted_df = lines_df.repartition("path", "block").sortWithinPartitions(
        "path", "block", "position"
    )
    return sorted_df.select("path", "block", "line")
