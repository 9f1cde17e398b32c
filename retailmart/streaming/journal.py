"""Append-only changelog tables that persist a streaming job's state across micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, struct

from retailmart.operators.joins import semi_join
from retailmart.schema import BIGINT, Field, Table
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse

# Broadcast the join keys of micro-batches with up to this many rows (tens of megabytes).
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Journal:
    """A changelog with the schema of ``entries``, where the latest entry per key is current."""

    entries: Table

    @property
    def table(self) -> Table:
        return self.entries.unconstrained(self.entries.layer).extended(
            Field("batch", BIGINT)
        )

    def record(self, warehouse: Warehouse, entries_df: DataFrame, batch: Batch) -> None:
        warehouse.append(
            self.table, entries_df.withColumn("batch", lit(batch.number)), batch
        )

    def as_of(
        self, warehouse: Warehouse, number: int, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Return the latest entries as of batch ``number`` matching ``keys_df`` on ``join_key``."""
        history_df = warehouse.read_or_empty(self.table).filter(col("batch") <= number)
        latest = max_by(struct(self.entries.attributes), "batch").alias("latest")
        key = self.entries.key
        return (
            filter_by_batch_keys(history_df, keys_df, join_key)
            .groupBy(*key)
            .agg(latest)
            .select(*key, "latest.*")
        )


def prune_for_lookup(table: DataFrame, batch_df: DataFrame, join_key: str) -> DataFrame:
    """Prune a lookup table to the join keys present in a micro-batch.

    Skipped for batches too large to broadcast: pruning would shuffle the whole table, as the join
    itself does.
    """
    return (
        table
        if batch_df.count() > MAX_BROADCAST_IDS
        else filter_by_batch_keys(table, batch_df, join_key)
    )


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of a large table whose join key occurs in a materialized micro-batch.

    The keys are broadcast to avoid a shuffle, unless the batch exceeds ``MAX_BROADCAST_IDS`` rows.
    """
    if batch_df.count() > MAX_BROADCAST_IDS:
        return semi_join(df, batch_df, join_key)
    return df.join(broadcast(batch_df.select(join_key)), join_key, "left_semi")
