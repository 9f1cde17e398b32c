"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark's overwrite mode deletes a table before writing the new data, and Parquet supports neither
constraints nor ``MERGE``. Each write therefore goes to a new directory, is validated against the
table's constraints, and only then becomes visible through a version file listing the data files::

    <root>/<layer>/<table>/data/<id>/part-*.parquet
    <root>/<layer>/<table>/versions/00000007.json

Tables are copy-on-write, so nothing is merged on read. A table with a key is bucketed by it.
A failure at any point leaves the previous version current. Files are never overwritten or deleted,
so readers are isolated from writers. Only one job at a time may write to a table and its sources.
"""

from __future__ import annotations

import copy
import dataclasses
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, sha1, when
from pyspark.sql.types import StructType

from retailmart.concurrency import run_concurrently
from retailmart.operators.constraints import enforce_constraints
from retailmart.operators.merge import ACTION, DELETED, UNCHANGED, apply_changes
from retailmart.schema import (
    BIGINT,
    BOOLEAN,
    EXACT,
    STRING,
    Field,
    Table,
    collate_schema,
    get_collation,
)
from retailmart.session import apply_defaults
from retailmart.storage.files import FileSystem
from retailmart.storage.parquet import BucketSpec, zstd_writer, scan, write_split
from retailmart.storage.scratch import temporary_copy
from retailmart.storage.versions import Batch, Version, VersionLog

log = logging.getLogger(__name__)

# Audit columns set on each upserted row: the merge action and the revision that applied it.
_CHANGED_IN = "changed_in"
_CHANGE_TRACKING_FIELDS = (Field(ACTION, STRING), Field(_CHANGED_IN, BIGINT))

# New rows are merged into their bucket's files below this size, to avoid accumulating small files.
SMALL_FILE_SETTING = "spark.retailmart.upsert.smallFileBytes"
SMALL_FILE_BYTES = 4 << 20


class Warehouse:
    """Read and write the versioned tables under a root directory.

    A write with an already committed :class:`Batch` is a no-op. String columns are read with the
    collation they had when the table was built.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._logs: dict[str, VersionLog] = {}
        self._sees_unreleased = False

    @property
    def in_progress(self) -> Warehouse:
        """A view of the warehouse that includes writes awaiting a :meth:`release`."""
        unreleased_view = copy.copy(self)
        unreleased_view._sees_unreleased = True
        return unreleased_view

    def release(self, tables: Sequence[Table]) -> None:
        """Atomically make the latest versions of one layer's tables visible to readers.

        Readers see no other table or version in that layer until the next release.
        """
        release_log = self._releases(tables[0].layer)
        table_versions = {
            str(table): self._log(table).latest().number for table in tables
        }
        current = release_log.latest()
        if current.sources != table_versions:
            release_log.add(Version(current.number + 1, sources=table_versions))
        for table in tables:
            self._renew_view(table)

    def tables(self) -> list[Table]:
        """List all published tables, with their stored columns and keys."""
        candidates = (
            Table(layer, name)
            for layer in self._files.subfolders(self.root)
            for name in self._files.subfolders(f"{self.root}/{layer}")
        )
        return [self.as_stored(table) for table in candidates if self.exists(table)]

    def unused_folders(self) -> list[str]:
        """List the data directories that no table references any more.

        Superseded versions and aborted writes leave these behind. Delete only while no job runs.
        """
        unused = []
        for table in self.in_progress.tables():
            paths = self.version(table).paths + self.in_progress.version(table).paths
            referenced = {path.split("/")[1] for path in paths}
            data_dir = f"{self._home(table)}/data"
            subfolders = self._files.subfolders(data_dir)
            unused += [
                f"{data_dir}/{name}" for name in subfolders if name not in referenced
            ]
        return unused

    def version(self, table: Table) -> Version:
        """Return the currently visible version of a table."""
        if (
            self._sees_unreleased
            or not (release := self._releases(table.layer).latest()).number
        ):
            return self._log(table).latest()
        return self._log(table).get(release.sources.get(str(table), 0))

    def exists(self, table: Table) -> bool:
        return self.version(table).number > 0

    def holds(self, table: Table, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed to the table."""
        if batch is None:
            return False
        return self._log(table).latest().batches.get(batch.source, -1) >= batch.number

    def changed_sources(self, table: Table) -> list[Table]:
        """Return the sources of ``table`` whose data has changed since it was written."""
        revisions = self.version(table).sources
        return [
            s
            for s in table.sources
            if revisions.get(str(s)) != self.version(s).revision
        ]

    def as_stored(self, table: Table) -> Table:
        """Return ``table`` with its stored key and any stored columns it does not declare."""
        version = self.version(table)
        if not version.number:
            return table
        schema = StructType.fromJson(version.schema)
        extra_fields = (
            Field(f.name, f.dataType) for f in schema if f.name not in table.columns
        )
        return dataclasses.replace(table, key=tuple(version.key)).extended(
            *extra_fields
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table's declared columns, unaffected by later writes."""
        return self._scan(table, self._existing(table))

    def read_by_key(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but bucketed so joins and aggregations on the key avoid a shuffle."""
        return self._scan_by_key(table, self._existing(table))

    def read_by_name(self, layer: str, name: str) -> DataFrame:
        """Read all stored columns of a table without needing its definition."""
        return self.read(self.as_stored(Table(layer, name)))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read_by_key`, but return an empty DataFrame if the table does not exist."""
        return self._scan_by_key(table, self.version(table))

    def read_with_actions(self, table: Table, since: int) -> DataFrame:
        """Read each row with its last ``merge_action`` after revision ``since``, or else 'kept'."""
        action = when(col(_CHANGED_IN) > since, col(ACTION)).otherwise(UNCHANGED)
        rows = self.read_by_key(table.extended(*_CHANGE_TRACKING_FIELDS))
        return rows.select(*table.columns, action.alias(ACTION))

    def unseen_rows(self, table: Table, source: Table) -> DataFrame | None:
        """Return the rows upserted into ``source`` since ``table`` was written.

        Return None if upserts do not cover all changes: the source was rebuilt or had deletes.
        """
        last_revision = self.version(table).sources.get(str(source), 0)
        if last_revision < self.version(source).stamped_since:
            return None
        rows = self.read(source.extended(*_CHANGE_TRACKING_FIELDS))
        return rows.filter(
            (col(_CHANGED_IN) > last_revision) & (col(ACTION) != UNCHANGED)
        )[source.columns]

    def expose(self, table: Table) -> None:
        """Register a temp view ``<layer>_<name>`` that is refreshed on writes in this session."""
        self.read_by_name(table.layer, table.name).createOrReplaceTempView(table.view)
        self.spark.conf.set(_view_setting(table), self.root)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        batch: Batch | None = None,
        dealt_into: int = 0,
    ) -> None:
        """Overwrite the table with ``rows``. Earlier batches can then be written again.

        If ``rows`` came from :meth:`deal`, pass the bucket count as ``dealt_into`` to skip the
        shuffle.
        """
        if self.holds(table, batch):
            return
        pending = self._replacement(table, rows)
        if dealt_into:
            pending = pending.having(buckets=dealt_into)
        else:
            rows = _repartition_by_bucket(rows, pending)
        self._publish(table, self._written(table, rows, pending), batch)

    def deal(self, table: Table, rows: DataFrame) -> tuple[DataFrame, int]:
        """Repartition ``rows`` into the table's target buckets; also return the bucket count.

        Rows already partitioned this way are not shuffled, and a materialized copy keeps each
        bucket together.
        """
        pending = self._replacement(table, rows)
        return _repartition_by_bucket(rows, pending), pending.buckets

    def replace_except(
        self,
        table: Table,
        rows: DataFrame,
        reject_when: Column,
        on_rejected: Callable[[DataFrame], None],
        batch: Batch | None = None,
    ) -> None:
        """Like :meth:`replace`, but route rows matching ``reject_when`` to ``on_rejected``.

        ``rows`` is computed once for both outputs, and the table is published when both are done.
        """
        if self.holds(table, batch):
            return
        pending = self._replacement(table, rows)
        table_dir = self._home(table)
        flagged_table = table.extended(Field("refused", BOOLEAN))
        rows = _repartition_by_bucket(
            flagged_table.conform(rows.withColumn("refused", reject_when)), pending
        )
        folders = write_split(
            rows, "refused", f"{table_dir}/{_new_folder()}", _get_bucket_spec(pending)
        )
        rejected, accepted = (
            pending.having(paths=[f.removeprefix(f"{table_dir}/")]) for f in folders
        )
        run_concurrently(
            self.spark,
            lambda: self._audit(table, accepted),
            lambda: on_rejected(self._scan(table, rejected)),
        )
        self._publish(table, accepted, batch)

    def append(self, table: Table, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows`` to a table without constraints, leaving existing files untouched."""
        if table.key or table.required or table.foreign_keys:
            raise ValueError(f"{table} has constraints; use upsert")
        if not self.holds(table, batch):
            pending = self._successor(table, rows)
            paths = [*pending.paths, self.write_files(table, rows)]
            self._publish(table, pending.having(paths=paths), batch)

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        batch: Batch | None = None,
        spent_keys: int = 0,
    ) -> None:
        """Insert or update rows by key, deleting keys whose ``merge_action`` is 'deleted'.

        Only the changes are shuffled. A file is rewritten if it contains a changed key, or if it is
        small and its bucket has changes, so inserting new keys does not rewrite a large table.
        """
        if self.holds(table, batch):
            return
        pending = self._successor(table, changes)
        tracked_table = table.extended(*_CHANGE_TRACKING_FIELDS)
        changes = tracked_table.conform(
            changes.withColumn(_CHANGED_IN, lit(pending.revision))
        )
        with temporary_copy(self.spark, changes) as changes:
            affected, untouched, has_deletes = self._affected(table, pending, changes)
            existing_df = self._scan_by_key(tracked_table, affected)
            merged_df = apply_changes(
                existing_df, changes.to(existing_df.schema), table.key
            )
            rows = (
                merged_df
                if affected.paths
                else _repartition_by_bucket(merged_df, pending)
            )
            written = pending.having(
                paths=[self.write_files(tracked_table, rows, _get_bucket_spec(pending))]
            )
        self._audit(table, written, beside=untouched)
        pending = pending.having(
            paths=untouched.paths + written.paths,
            stamped_since=pending.revision if has_deletes else pending.stamped_since,
            sources=self._source_revisions(table),
            spent_keys=max(spent_keys, pending.spent_keys),
        )
        self._publish(table, pending, batch)

    def compact(self, table: Table) -> None:
        """Compact a table into one directory, with a bucket count suited to its current size."""
        table = self.as_stored(table)
        self.rewrite(table, self.read(table))

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Rewrite the table's existing rows, optionally with additional columns.

        Unlike :meth:`replace`, this keeps the batch history and does not make dependents stale.
        """
        current = self.version(table)
        release_log = self._releases(table.layer)
        layout = self._replacement(table, rows)
        if layout.number != current.number + 1:
            raise ValueError(f"{table} is being rebuilt; finish that first")
        pending = current.having(
            number=layout.number, schema=layout.schema, buckets=layout.buckets
        )
        pending = pending.having(stamped_since=current.revision)
        self._publish(
            table,
            self._written(table, _repartition_by_bucket(rows, pending), pending),
            None,
        )
        if (release := release_log.latest()).number:
            table_versions = {**release.sources, str(table): pending.number}
            release_log.add(Version(release.number + 1, sources=table_versions))
            self._renew_view(table)

    def write_files(
        self, table: Table, rows: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> str:
        """Write rows to a new, unpublished data directory and return its relative path."""
        folder, rows = _new_folder(), table.conform(rows)
        target = f"{self._home(table)}/{folder}"
        if bucket_spec:
            bucket_spec.write(rows, target)
        elif table.folder_by:
            output_df = rows.withColumn("source", _folder_name(col(table.folder_by)))
            zstd_writer(output_df).parquet(target, partitionBy="source")
        else:
            zstd_writer(rows).parquet(target)
        return folder

    def _existing(self, table: Table) -> Version:
        version = self.version(table)
        if not version.number:
            raise FileNotFoundError(f"{table} has not been written to {self.root}")
        return version

    def _scan(self, table: Table, version: Version) -> DataFrame:
        paths = [f"{self._home(table)}/{path}" for path in version.paths]
        return scan(self.spark, collate_schema(table.schema, version.collation), paths)

    def _scan_by_key(self, table: Table, version: Version) -> DataFrame:
        if not (version.buckets and version.paths):
            return self._scan(table, version)
        return _get_bucket_spec(version).scan(
            self.spark, table.schema, self._home(table), version.paths
        )

    def _replacement(self, table: Table, rows: DataFrame) -> Version:
        """Build the next version for a full overwrite, with no paths set yet."""
        current = self._log(table).latest()
        collation = get_collation(rows)
        # Spark buckets by a key's bytes, which would separate keys that are equal under a collation.
        is_bucketed = table.key and table.bucketed and collation == EXACT
        return Version(
            number=current.number + 1,
            revision=current.revision + 1,
            stamped_since=current.revision + 1,
            schema=table.schema.jsonValue(),
            key=list(table.key),
            collation=collation,
            buckets=BucketSpec.count_for(rows) if is_bucketed else 0,
            sources=self._source_revisions(table),
        )

    def _successor(self, table: Table, rows: DataFrame) -> Version:
        """Build the next version for an incremental write, carrying over the current paths."""
        current = self._log(table).latest()
        if not current.number:
            return self._replacement(table, rows)
        if current.schema != table.schema.jsonValue():
            stored_schema = StructType.fromJson(current.schema).simpleString()
            raise ValueError(f"{table} is stored with other columns: {stored_schema}")
        return current.having(number=current.number + 1, revision=current.revision + 1)

    def _affected(
        self, table: Table, version: Version, changes: DataFrame
    ) -> tuple[Version, Version, bool]:
        """Split a version into files to rewrite and files to keep, and flag any deletes."""
        bucket_spec = _get_bucket_spec(version)
        table_dir = self._home(table)
        by_bucket = changes.groupBy(
            (bucket_spec.of_row() if bucket_spec else lit(0)).alias("bucket")
        )
        deletes_by_bucket = dict(
            by_bucket.agg(bool_or(col(ACTION) == DELETED)).collect()
        )

        files = (
            list(BucketSpec.files_in(self._files, table_dir, version.paths))
            if bucket_spec
            else []
        )
        size_threshold = int(
            self.spark.conf.get(SMALL_FILE_SETTING, None) or SMALL_FILE_BYTES
        )
        affected = {
            file.path
            for file in files
            if file.bucket in deletes_by_bucket and file.size < size_threshold
        }
        if large_files := [
            file.path
            for file in files
            if file.bucket in deletes_by_bucket and file.size >= size_threshold
        ]:
            affected |= self._files_holding(
                table, version.having(paths=large_files), changes
            )
        untouched = [file.path for file in files if file.path not in affected]
        to_rewrite = version.having(paths=sorted(affected)) if untouched else version
        return (
            to_rewrite,
            version.having(paths=untouched),
            any(deletes_by_bucket.values()),
        )

    def _files_holding(
        self, table: Table, version: Version, rows: DataFrame
    ) -> set[str]:
        """Find the version's files that contain any key in ``rows``, reading only key columns."""
        key = list(table.key)
        keys_df = self._scan_by_key(table, version).select(*key, "_metadata.file_name")
        matched_df = (
            keys_df.join(rows.select(key), key, "left_semi")
            .select("file_name")
            .distinct()
        )
        file_names = {row.file_name for row in matched_df.collect()}
        return {
            path for path in version.paths if posixpath.basename(path) in file_names
        }

    def _written(self, table: Table, rows: DataFrame, pending: Version) -> Version:
        pending = pending.having(
            paths=[self.write_files(table, rows, _get_bucket_spec(pending))]
        )
        self._audit(table, pending)
        return pending

    def _audit(
        self, table: Table, pending: Version, beside: Version = Version()
    ) -> None:
        parents = {
            fk.parent: self.in_progress.read(fk.parent) for fk in table.foreign_keys
        }
        untouched_df = (
            self._scan(table, beside) if beside.paths and table.surrogate_key else None
        )
        enforce_constraints(
            self._scan_by_key(table, pending), table, parents, untouched_df
        )

    def _publish(self, table: Table, pending: Version, batch: Batch | None) -> None:
        if batch:
            pending = pending.having(
                batches={**pending.batches, batch.source: batch.number}
            )
        self._log(table).add(pending)
        self._renew_view(table)
        log.info("published %s version %d", table, pending.number)

    def _renew_view(self, table: Table) -> None:
        if self.spark.conf.get(_view_setting(table), None) == self.root:
            Warehouse(self.spark, self.root).expose(table)

    def _source_revisions(self, table: Table) -> dict[str, int]:
        return {
            str(source): self._log(source).latest().revision for source in table.sources
        }

    def _log(self, table: Table) -> VersionLog:
        return self._log_in(f"{self._home(table)}/versions")

    def _releases(self, layer: str) -> VersionLog:
        return self._log_in(f"{self.root}/{layer}/_releases")

    def _log_in(self, folder: str) -> VersionLog:
        return self._logs.setdefault(folder, VersionLog(self._files, folder))

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"


def _get_bucket_spec(version: Version) -> BucketSpec | None:
    return BucketSpec(version.buckets, version.key) if version.buckets else None


def _repartition_by_bucket(rows: DataFrame, version: Version) -> DataFrame:
    """Repartition to one partition per bucket, so that each bucket is written as one file."""
    return rows.repartition(version.buckets, *version.key) if version.buckets else rows


def _folder_name(value: Column) -> Column:
    """Return a path-safe partition value, hashing values that are long or have unsafe characters."""
    return when(value.rlike(r"\A[\w.-]{1,100}\z"), value).otherwise(sha1(value))


def _view_setting(table: Table) -> str:
    return f"spark.retailmart.view.{table.view}"


def _new_folder() -> str:
    return f"data/{uuid.uuid4().hex}"
