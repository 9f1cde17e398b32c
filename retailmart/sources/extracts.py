"""A directory of Parquet extracts used in place of the staging layer."""

from __future__ import annotations

import threading
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.plans import cleaning, star
from retailmart.plans.cleaning import BaseTableReader
from retailmart.schema import Table
from retailmart.session import apply_defaults
from retailmart.storage.scratch import materialize


class Extracts:
    """Reads staged rows (``stg_<table>.parquet``) and new batches (``next_<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder.rstrip("/")

    def staged(self, table: Table) -> DataFrame:
        return self._read("stg", table)

    def next_batch(self, table: Table) -> DataFrame:
        return self._read("next", table)

    def staging(self, *base_tables: Table) -> dict[Table, DataFrame]:
        """Return the staged rows for the given base tables, defaulting to all seven."""
        return {
            table: self.staged(table) for table in base_tables or tables.BASE_TABLES
        }

    def next_batches(self, *base_tables: Table) -> dict[Table, DataFrame]:
        """Return the next batch for each of the given base tables."""
        return {table: self.next_batch(table) for table in base_tables}

    def clean(self, table: Table, through: str | None = None) -> DataFrame:
        """Clean a table's staged rows into base rows without materializing them."""
        return cleaning.clean(self.staged(table), table, through)

    def clean_once(self, shared_table: Table) -> BaseTableReader:
        """Return a reader like :meth:`clean` that materializes ``shared_table`` once for reuse."""
        lock = threading.Lock()
        get_materialized = cache(lambda: materialize(self.clean(shared_table)))

        def read_table(table: Table) -> DataFrame:
            if table != shared_table:
                return self.clean(table)
            with lock:
                return get_materialized()

        return read_table

    def sold_items(self) -> DataFrame:
        """Return the fact rows with all their dimension attributes, computed on the fly."""
        return star.sold_items(*map(self.clean, tables.SALES_TABLES))

    def _read(self, prefix: str, table: Table) -> DataFrame:
        path = f"{self.folder}/{prefix}_{table.name}.parquet"
        return self.spark.read.schema(table.schema).parquet(path)
