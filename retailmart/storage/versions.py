"""Numbered version metadata that tracks which data files make up a table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from retailmart.schema import EXACT
from retailmart.storage.files import FileSystem


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.source}#{self.number}"


@dataclass(frozen=True)
class Version:
    """Table metadata after a commit. Version 0 represents a table that has not been written."""

    number: int = 0
    # Incremented by writes that change data, but not by rewrites of the same rows.
    revision: int = 0
    # Every change after this revision is an upsert recorded in the change tracking columns.
    stamped_since: int = 0
    # The stored schema, in Spark's JSON format.
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    collation: str = EXACT
    # Number of buckets on the key; 0 if the table is not bucketed.
    buckets: int = 0
    # Paths of the table's data files or directories.
    paths: list[str] = field(default_factory=list)
    # The last committed batch number for each batch source.
    batches: dict[str, int] = field(default_factory=dict)
    # The revision of each source that the table reflects. In a release, each table's version.
    sources: dict[str, int] = field(default_factory=dict)
    # Surrogate key high-water mark. Keys are not reused, even if their rows have been deleted.
    spent_keys: int = 0

    def having(self, **fields: object) -> Version:
        """Return a copy with the given fields replaced."""
        return replace(self, **fields)


class VersionLog:
    """A table's commit log, stored as sequential files starting at ``<folder>/00000001.json``."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files, self._folder = fs, folder
        self._last_seen = Version()

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so no directory listing is needed."""
        number, stride = self._last_seen.number, 1
        while stride:
            if self._files.exists(self._path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = latest = self.get(number)
        return latest

    def get(self, number: int) -> Version:
        for cached in (Version(), self._last_seen):
            if cached.number == number:
                return cached
        return Version(**json.loads(self._files.read_text(self._path(number))))

    def add(self, version: Version) -> None:
        """Commit a version. Raise :class:`FileExistsError` if another writer took its number."""
        payload = json.dumps(asdict(version), indent=1)
        self._files.create(self._path(version.number), payload.encode())
        self._last_seen = version

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
