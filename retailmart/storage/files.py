"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Convert a qualified path to a URI, escaping special characters."""
        return self._path(path).toUri().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's files and subdirectories."""
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes_under(self, path: str) -> dict[str, int]:
        """Map qualified path to size for all files at or under ``path``, including hidden ones."""
        sizes, pending = {}, [self._path(path)]
        while pending:
            for entry in self._system.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                else:
                    sizes[entry.getPath().toString()] = entry.getLen()
        return sizes

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if ``folder`` does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def application_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under ``parent`` that is deleted when the context exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def copy_from(self, source_fs: FileSystem, source: str, target: str) -> None:
        """Copy a file from ``source_fs``, which may be this file system, to a new ``target``."""
        with closing(source_fs._open(source)) as input_stream:
            with closing(
                self._system.create(self._path(target), False)
            ) as output_stream:
                input_stream.transferTo(output_stream)

    def starts_with(self, path: str, prefix: bytes) -> bool:
        with closing(self._open(path)) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(content))
        self.move(temp_path, path)

    def _open(self, path: str):
        # Bypass the local file system's checksums, which fail on names containing a colon.
        is_local = self._system.getUri().getScheme() == "file"
        hadoop_fs = self._system.getRawFileSystem() if is_local else self._system
        return hadoop_fs.open(self._path(path))

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/retailmart-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder
