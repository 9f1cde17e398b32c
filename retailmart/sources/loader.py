"""Load input files into the staging layer, recording rejects and a per-file audit."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from retailmart.concurrency import map_concurrently, run_concurrently
from retailmart.operators.frames import (
    create_local_frame,
    count_rows_per_frame,
    union_all,
)
from retailmart.operators.joins import semi_join
from retailmart.schema import STRING, Table
from retailmart.sources.feeds import FEEDS, Feed
from retailmart.sources.lines import (
    SUCCESS_MARKER,
    FileNamer,
    all_lines,
    make_relative_namer,
)
from retailmart.sources.records import FAILED, LOADED, ValidationResult, judge
from retailmart.storage.files import FileSystem
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_FEEDS = tuple(FEEDS.values())

# A directory with one subdirectory per feed, or a mapping from feed name to its path or paths.
InputPaths = str | Mapping[str, str | Sequence[str]]


class LoadError(RuntimeError):
    """Raised when a feed cannot be loaded because one of its files failed validation."""

    def __init__(self, table: Table, path: str, file_name: str):
        self.table = table
        self.path = path
        self.file_name = file_name
        super().__init__(f"cannot load {table}: {path} was refused")


@dataclass(frozen=True)
class Loader:
    """Loads feeds into a warehouse, overwriting the staging tables unless ``append`` is set.

    A feed that already contains ``batch`` is skipped. A failed file adds no rows and is logged.
    With ``strict`` it also raises :class:`LoadError` after its rejects are written, leaving the
    staging table unchanged. Every file gets an audit row, named by default after its relative
    path within the input; ``naming`` overrides that name.
    """

    warehouse: Warehouse
    batch: Batch | None = None
    append: bool = False
    strict: bool = False
    naming: FileNamer | None = None

    def __post_init__(self) -> None:
        if self.append and not self.batch:
            raise ValueError("an append needs a batch, so that a retry adds nothing")

    def load(self, feed: Feed, *paths: str) -> None:
        """Load the files at ``paths``, recursing into directories."""
        spark = self.warehouse.spark
        with _log_on_failure(feed, paths):
            self._require(feed, paths)
            with all_lines(spark, paths, feed.dialect) as lines_df:
                self.load_lines(feed, lines_df, paths)

    def load_all(
        self, input_paths: InputPaths, feeds: Iterable[Feed] = ALL_FEEDS
    ) -> None:
        """Load all feeds concurrently. If any path is missing, no table is modified."""
        paths = self._paths(input_paths)
        map_concurrently(
            self.warehouse.spark, feeds, lambda feed: self.load(feed, *paths[feed.name])
        )

    def load_in_order(self, input_paths: InputPaths) -> DataFrame:
        """Load feeds sequentially until one has a failed file, and return a status row per feed.

        That feed is marked 'failed' and later ones 'skipped'; their staging tables are unchanged.
        """
        paths = self._paths(input_paths)
        status_rows = []
        has_failed = False
        for position, feed in enumerate(ALL_FEEDS, start=1):
            status, failed_file = "skipped", None
            if not has_failed:
                try:
                    replace(self, strict=True).load(feed, *paths[feed.name])
                    status = LOADED
                except LoadError as error:
                    status, failed_file, has_failed = FAILED, error.file_name, True
            status_rows.append((feed.name, position, status, failed_file))
        schema = "feed string, load_position int, status string, failed_file string"
        staged_dfs = {
            feed.name: self.warehouse.read_or_empty(feed.staging) for feed in ALL_FEEDS
        }
        return (
            create_local_frame(self.warehouse.spark, schema, status_rows)
            .join(count_rows_per_frame(staged_dfs, "feed", "staged_rows"), "feed")
            .select("feed", "load_position", "status", "staged_rows", "failed_file")
        )

    def load_lines(self, feed: Feed, lines_df: DataFrame, paths: Sequence[str]) -> None:
        """Load the lines of complete files under ``paths``, e.g. from a streaming micro-batch."""
        output_tables = feed.staging, feed.rejects, feed.audit
        if all(self.warehouse.holds(table, self.batch) for table in output_tables):
            return
        with self._judge(feed, lines_df, paths) as validation:
            if self.strict:
                self._stop_at_refused_file(feed, validation)
            batch_col = lit(self.batch and str(self.batch)).cast(STRING)
            accepted_df = validation.accepted().withColumn("batch", batch_col)
            run_concurrently(
                self.warehouse.spark,
                lambda: self._store(
                    {
                        feed.staging: accepted_df,
                        **_get_rejects_and_audit(feed, validation),
                    }
                ),
                lambda: _log_file_warnings(feed, validation),
            )

    def inspect(
        self, input_paths: InputPaths, feeds: Iterable[Feed] = ALL_FEEDS
    ) -> None:
        """Validate the feeds and write their audit and rejects without modifying staging."""
        spark = self.warehouse.spark
        paths = self._paths(input_paths)

        def validate_feed(feed: Feed) -> None:
            with all_lines(spark, paths[feed.name], feed.dialect) as lines_df:
                with self._judge(feed, lines_df, paths[feed.name]) as validation:
                    self._store_findings_only(feed, validation)

        map_concurrently(spark, feeds, validate_feed)

    def staged_batch(self, feed: Feed) -> DataFrame:
        """Return the staged rows that belong to this loader's batch."""
        batch_df = self.warehouse.read(feed.staging).filter(
            col("batch") == str(self.batch)
        )
        return batch_df.select(feed.table.columns)

    def staged_from(self, feed: Feed, status: str) -> DataFrame:
        """Return the staged rows from files with the given status ('loaded' or 'keys_only')."""
        audit_df = self.warehouse.read(feed.audit).filter(col("status") == status)
        staged_df = semi_join(self.warehouse.read(feed.staging), audit_df, "file_name")
        return staged_df.select(feed.staging.columns)

    def file_audit(self, feeds: Iterable[Feed] = ALL_FEEDS) -> DataFrame:
        """Return the stored audit rows for every file of the given feeds."""
        return union_all(self.warehouse.read_or_empty(feed.audit) for feed in feeds)

    def rejected_lines(self, feeds: Iterable[Feed] = ALL_FEEDS) -> DataFrame:
        """Return the stored rejects for the given feeds."""
        return union_all(self.warehouse.read_or_empty(feed.rejects) for feed in feeds)

    def _paths(self, input_paths: InputPaths) -> dict[str, Sequence[str]]:
        """Resolve each feed's paths and check that they exist. A feed may have no paths."""
        provided_paths = (
            self._subfolders(input_paths)
            if isinstance(input_paths, str)
            else input_paths
        )
        if unknown_feeds := sorted(set(provided_paths) - set(FEEDS)):
            raise ValueError(f"there are no feeds {unknown_feeds}")
        paths = {name: provided_paths.get(name, ()) for name in FEEDS}
        for name, feed_paths in paths.items():
            paths[name] = [feed_paths] if isinstance(feed_paths, str) else feed_paths
            with _log_on_failure(FEEDS[name], paths[name]):
                self._require(FEEDS[name], paths[name])
        return paths

    def _subfolders(self, folder: str) -> dict[str, str]:
        """Map feed names to their subdirectories.

        Individual feeds may be absent, but a wrong directory raises rather than emptying staging.
        """
        fs, folder = FileSystem(self.warehouse.spark, folder), folder.rstrip("/")
        if not fs.exists(folder):
            raise FileNotFoundError(f"there is no delivery at {folder}")
        names = set(fs.names(folder)) - {SUCCESS_MARKER}
        for unknown_name in sorted(names - set(FEEDS)):
            log.warning(
                "%s/%s belongs to no feed and is not loaded", folder, unknown_name
            )
        if names.isdisjoint(FEEDS) and (names or not self.append):
            raise FileNotFoundError(
                f"{folder} has no subfolder for any of {', '.join(FEEDS)}"
            )
        return {name: f"{folder}/{name}" for name in names & set(FEEDS)}

    def _require(self, feed: Feed, paths: Sequence[str]) -> None:
        fs = FileSystem(self.warehouse.spark, paths[0] if paths else ".")
        if missing_paths := [path for path in paths if not fs.exists(path)]:
            raise FileNotFoundError(
                f"cannot load {feed.staging}: missing {', '.join(missing_paths)}"
            )

    def _judge(
        self, feed: Feed, lines_df: DataFrame, paths: Sequence[str]
    ) -> AbstractContextManager[ValidationResult]:
        spark = self.warehouse.spark
        return judge(
            spark, lines_df, feed, self.naming or make_relative_namer(spark, paths)
        )

    def _stop_at_refused_file(self, feed: Feed, validation: ValidationResult) -> None:
        failed_file = (
            validation.files.filter(col("status") == FAILED)
            .orderBy("file_name")
            .first()
        )
        if failed_file:
            self._store_findings_only(feed, validation)
            raise LoadError(feed.staging, failed_file.path, failed_file.file_name)

    def _store_findings_only(self, feed: Feed, validation: ValidationResult) -> None:
        """Write rejects and audit under a unique batch ID so the real batch can be loaded later."""
        attempt_batch = Batch(f"attempt {uuid.uuid4().hex}")
        replace(self, batch=attempt_batch)._store(
            _get_rejects_and_audit(feed, validation)
        )

    def _store(self, outputs: Mapping[Table, DataFrame]) -> None:
        write = self.warehouse.append if self.append else self.warehouse.replace
        map_concurrently(
            self.warehouse.spark, outputs, lambda t: write(t, outputs[t], self.batch)
        )


@contextmanager
def _log_on_failure(feed: Feed, paths: Sequence[str]) -> Iterator[None]:
    """Log the feed and paths on failure, since Spark's errors do not identify the feed."""
    try:
        yield
    except Exception as error:
        log.error(
            "loading %s from %s failed: %s", feed.staging, ", ".join(paths), error
        )
        raise


def _get_rejects_and_audit(
    feed: Feed, validation: ValidationResult
) -> dict[Table, DataFrame]:
    return {feed.rejects: validation.rejected(), feed.audit: validation.files}


def _log_file_warnings(feed: Feed, validation: ValidationResult) -> None:
    audit_df = validation.files.select("path", "status", "rejected_rows")
    for path, status, reject_count in audit_df.filter(
        col("status") != LOADED
    ).toLocalIterator():
        log.warning(
            "%s: %s is %s, with %d rejects", feed.staging, path, status, reject_count
        )
