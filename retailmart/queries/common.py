"""Shared helpers for the query functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from retailmart.jobs import base_layer
from retailmart.schema import Table
from retailmart.sources.extracts import Extracts
from retailmart.storage.scratch import new_scratch_path
from retailmart.storage.warehouse import Warehouse


def open_warehouse(spark: SparkSession, output_dir: str | None = None) -> Warehouse:
    """Open the warehouse at ``output_dir``, or a temporary one scoped to the Spark application."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))


def build_base_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *base_tables: Table
) -> Warehouse:
    """Build the requested base tables from the extracts and return the warehouse."""
    warehouse = open_warehouse(spark, output_dir)
    base_layer.build(warehouse, Extracts(spark, data_dir).staging(*base_tables))
    return warehouse
