"""Definitions and dialects of the feeds delivered as delimited UTF-8 files."""

from __future__ import annotations

from dataclasses import dataclass

from retailmart import tables
from retailmart.schema import BIGINT, STRING, Field, Table


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. Fields always map to columns by position.

    Unless ``quoted`` is set, each line is one record and quotes are treated as literal characters.
    """

    header: bool = True
    separator: str = ","
    line_ending: str = "\n"
    quoted: bool = False


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for the files that populate the staging table of ``table``.

    A file with more than ``max_rejects`` invalid records fails entirely. With ``lenient``, an
    unparseable number or timestamp becomes null instead of a reject. If a file's quoting is
    malformed, the first ``rescued_columns`` fields of each line are still loaded; if that is zero,
    the file fails. Stray control characters are stripped from the ``free_text`` columns.
    """

    table: Table
    dialect: Dialect = Dialect()
    max_rejects: int = 100
    lenient: bool = False
    rescued_columns: int = 0
    free_text: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def staging(self) -> Table:
        """The staging table: accepted records with their source file and batch."""
        return tables.staging(self.table).extended(
            *_string_fields("file_name", "batch")
        )

    @property
    def rejects(self) -> Table:
        """The rejects table: raw rejected records, partitioned by source file."""
        fields = _string_fields("feed", "file_name", "line", "reason")
        return Table("rejects", self.name, fields, folder_by="file_name")

    @property
    def audit(self) -> Table:
        """The audit table: each file's row counts and status ('loaded', 'keys_only', 'failed')."""
        count_fields = Field("loaded_rows", BIGINT), Field("rejected_rows", BIGINT)
        return Table(
            "audit",
            self.name,
            _string_fields("feed", "file_name", "path", "status") + count_fields,
        )


def _string_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, STRING) for name in names)


REVIEWS = Feed(
    tables.ORDER_REVIEWS,
    Dialect(line_ending="\r\n", quoted=True),
    max_rejects=1000,
    lenient=True,
    rescued_columns=3,
    free_text=("review_comment_title", "review_comment_message"),
)

PLAIN_FEEDS = tuple(
    Feed(table) for table in tables.BASE_TABLES if table != REVIEWS.table
)

# In load order.
FEEDS = {feed.name: feed for feed in (*PLAIN_FEEDS, REVIEWS)}
