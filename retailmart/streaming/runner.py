"""Read staged rows as a stream and apply micro-batches to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from retailmart.schema import Table
from retailmart.session import apply_defaults
from retailmart.storage.scratch import scratch_scope, temporary_copy
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

ApplyBatch = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Checkpoints are stored under the warehouse root, so a restarted job resumes where it stopped.
    Spark may replay the last micro-batch, which the tables detect by its :class:`Batch`.
    """

    warehouse: Warehouse
    name: str
    updates: DataFrame
    apply: ApplyBatch

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval`` (e.g. '1 minute')."""
        source = f"stream {self.name}"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/progress/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, Batch(source, batch_id))
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data and block until the query terminates."""
        self.start().awaitTermination()


def create_stateful_job(
    warehouse: Warehouse, name: str, updates_df: DataFrame, process_batch: ApplyBatch
) -> StreamJob:
    """Create a job that passes a materialized copy of each micro-batch to ``process_batch``.

    A stateful micro-batch must be fully evaluated exactly once, however often the handler reads
    it. The copy also belongs to the main session, where adaptive query execution handles join
    sizes and skew. Anything the handler materializes is cleaned up after each micro-batch.
    """

    def process_materialized(batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope(warehouse.spark), temporary_copy(
            warehouse.spark, batch_df
        ) as copy_df:
            process_batch(copy_df, batch)

    return StreamJob(warehouse, name, updates_df, process_materialized)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader. Files must appear atomically, for example through a rename."""
    reader = apply_defaults(spark).readStream.option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d")


def read_staged_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream the staged rows of ``table`` from Parquet files arriving under ``folder``."""
    return (
        file_stream_reader(spark)
        .schema(table.schema)
        .parquet(folder, recursiveFileLookup=True)
    )
