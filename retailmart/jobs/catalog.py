"""Expose warehouse tables to Spark SQL as temporary views.

Named views are defined by the SQL files in ``views/``. Spark resolves them on every read, so
publishing one materializes no data and it reflects all later writes in the same session.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from importlib.resources import files

from retailmart import tables
from retailmart.schema import Table
from retailmart.storage.warehouse import Warehouse

VIEW_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "views").iterdir()
}

_VIEW_SOURCE_TABLES = (*tables.BASE_TABLES, tables.PRICE_VIEW, tables.FACT_ORDER_ITEMS)


def register_views(warehouse: Warehouse, names: Collection[str] | None = None) -> None:
    """Create or replace the given views, defaulting to all views whose source tables exist.

    Tables are exposed as ``<layer>_<name>``. Call this again to see writes from other sessions.
    """
    for table in warehouse.tables():
        if names is None or table.view in names:
            warehouse.expose(table)
    for name in VIEW_DEFINITIONS:
        if (
            all(map(warehouse.exists, _get_source_tables(name)))
            if names is None
            else name in names
        ):
            publish_view(warehouse, name)


def publish_view(warehouse: Warehouse, name: str) -> None:
    """Create or replace a named view and the views for its source tables."""
    for table in _get_source_tables(name):
        warehouse.expose(table)
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{VIEW_DEFINITIONS[name]}"
    )


def _get_source_tables(name: str) -> list[Table]:
    tokens = set(re.findall(r"\w+", VIEW_DEFINITIONS[name]))
    return [table for table in _VIEW_SOURCE_TABLES if table.view in tokens]
