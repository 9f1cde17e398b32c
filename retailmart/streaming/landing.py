"""Streaming ingestion of files from a landing directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from retailmart.sources.feeds import Feed
from retailmart.sources.lines import read_lines
from retailmart.sources.loader import Loader
from retailmart.storage.versions import Batch
from retailmart.streaming.runner import StreamJob, file_stream_reader


def ingest_landing_files(loader: Loader, feed: Feed, landing_dir: str) -> StreamJob:
    """Create a job that appends each new file in ``landing_dir`` to staging exactly once.

    Files are validated as in a batch load. Those whose names start with '_' or '.' are treated as
    still being written and are ignored.
    """

    def process_batch(lines_df: DataFrame, batch: Batch) -> None:
        replace(loader, batch=batch, append=True).load_lines(
            feed, lines_df, [landing_dir]
        )

    stream_df = read_lines(
        file_stream_reader(loader.warehouse.spark), landing_dir, feed.dialect
    )
    return StreamJob(loader.warehouse, f"load_{feed.name}", stream_df, process_batch)
