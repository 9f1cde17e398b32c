"""Command-line interface. See ``python -m retailmart --help``."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Sequence
from dataclasses import replace

from retailmart.jobs import catalog, end_to_end, reports
from retailmart.operators.constraints import ConstraintError
from retailmart.schema import ANY_CASE, EXACT, Table
from retailmart.session import get_session
from retailmart.sources.feeds import FEEDS, Feed
from retailmart.sources.loader import InputPaths, LoadError, Loader
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from retailmart.streaming.landing import ingest_landing_files

log = logging.getLogger("retailmart")

LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}


def build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build every layer from a delivery of files."""
    run = Batch(f"run {args.run}") if args.run else None
    collation = ANY_CASE if args.any_case else EXACT
    end_to_end.build_from_files(
        warehouse.spark, _resolve_delivery(args), warehouse.root, run, collation
    )
    reports.control_totals(warehouse).show(truncate=False)


def update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a further delivery into a built warehouse and refresh what depends on it."""
    batch = Batch(args.batch)
    end_to_end.update_from_files(
        warehouse.spark, _resolve_delivery(args), warehouse.root, batch
    )
    reports.control_totals(warehouse).show(truncate=False)


def load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load one feed's files into its staging table."""
    batch = Batch(args.append_as) if args.append_as else None
    Loader(warehouse, batch, append=bool(batch), strict=args.strict).load(
        _resolve_feed(args), args.path
    )


def watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append each file that lands in a folder to a feed's staging table, exactly once."""
    ingest_landing_files(Loader(warehouse), _resolve_feed(args), args.path).start(
        args.every
    ).awaitTermination()


def tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the published tables."""
    for table in warehouse.tables():
        print(
            f"{table}  version {warehouse.version(table).number}: {', '.join(table.columns)}"
        )


def sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the views and the tables, which are called <layer>_<name>."""
    catalog.register_views(warehouse, names=re.findall(r"\w+", args.query.lower()))
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Gather the files of a table that has had many appends or upserts in one folder."""
    layer, _, name = args.table.partition(".")
    if not warehouse.exists(Table(layer, name)):
        raise FileNotFoundError(f"there is no table {args.table} in {warehouse.root}")
    warehouse.compact(Table(layer, name))


def unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the data folders that no table needs any more. Nothing is removed."""
    for folder in warehouse.unused_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if data was rejected or is missing, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(Warehouse(get_session(args.master), args.warehouse), args)
    except (LoadError, ConstraintError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _resolve_delivery(args: argparse.Namespace) -> InputPaths:
    paths: dict[str, list[str]] = {}
    for argument in args.delivery:
        feed, _, path = argument.partition("=")
        if feed in FEEDS and path:
            paths.setdefault(feed, []).append(path)
        elif len(args.delivery) == 1:
            return argument
        else:
            raise SystemExit(
                f"{argument} is not FEED=PATH; the feeds are {', '.join(FEEDS)}"
            )
    return paths


def _resolve_feed(args: argparse.Namespace) -> Feed:
    feed = FEEDS[args.feed]
    dialect = replace(
        feed.dialect,
        header=not args.no_header,
        separator=args.separator,
        line_ending=LINE_ENDINGS.get(args.line_ending, feed.dialect.line_ending),
        quoted=args.quoted or feed.dialect.quoted,
    )
    max_rejects = feed.max_rejects if args.max_rejects is None else args.max_rejects
    return replace(feed, dialect=dialect, max_rejects=max_rejects)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "retailmart", description="A marketplace data warehouse."
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for command in (build, update, load, watch, tables, sql, compact, unused):
        name = command.__name__
        help_text = command.__doc__
        parsers[command] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        parsers[command].add_argument(
            "warehouse", help="the root folder of the warehouse"
        )
        parsers[command].set_defaults(command=command)

    for command in (build, update):
        parsers[command].add_argument(
            "delivery",
            nargs="+",
            help="a folder with a subfolder per feed, or FEED=PATH ...",
        )
    for command in (load, watch):
        _add_feed_arguments(parsers[command])
    parsers[build].add_argument(
        "--run", help="a name under which a stopped build can be resumed"
    )
    parsers[build].add_argument(
        "--any-case",
        action="store_true",
        help="compare texts without case or trailing spaces",
    )
    parsers[update].add_argument(
        "--batch", required=True, help="the name of this delivery"
    )
    parsers[load].add_argument(
        "--append-as", metavar="BATCH", help="add to the staged rows"
    )
    parsers[load].add_argument(
        "--strict", action="store_true", help="fail if a file is refused"
    )
    parsers[watch].add_argument(
        "--every", help="keep watching, at an interval like '1 minute'"
    )
    parsers[sql].add_argument("query")
    parsers[sql].add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    parsers[compact].add_argument("table", help="as <layer>.<name>")
    return parser


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed", choices=FEEDS)
    parser.add_argument("path", help="the folder of the files")
    parser.add_argument(
        "--no-header", action="store_true", help="the first line is data"
    )
    parser.add_argument("--separator", default=",")
    parser.add_argument("--line-ending", choices=LINE_ENDINGS)
    parser.add_argument(
        "--quoted", action="store_true", help="fields may be enclosed in quotes"
    )
    parser.add_argument("--max-rejects", type=int, help="bad records allowed per file")
