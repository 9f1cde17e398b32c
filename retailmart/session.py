"""Spark session setup and the configuration this library relies on."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to every session the library uses, unless already set on that session.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark measures skew in compressed bytes, and rows sharing a key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Prefer shuffled hash join to sort-merge join when all partitions on one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Let a task write valid and rejected rows concurrently without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Cap Arrow batches by size so Python workers receive long strings a few megabytes at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streams accept arbitrarily late data, so their state must be kept on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Above this many shuffle partitions, Spark records only the average size of a task's output blocks.
# That hides skew unless SKEWED_BLOCK_SETTING is set to record accurate sizes for skewed blocks.
MAX_MEASURED_PARTITIONS = 2000
SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# These only take effect when a session starts.
STARTUP_SETTINGS = {
    SKEWED_BLOCK_SETTING: "5",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("retailmart")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``DEFAULT_SETTINGS`` that are not already set on the session."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    uses_average_block_sizes = get_shuffle_partitions(spark) > MAX_MEASURED_PARTITIONS
    if uses_average_block_sizes and spark.conf.get(SKEWED_BLOCK_SETTING, None) is None:
        warnings.warn(
            f"hot join keys go unnoticed in a session without {SKEWED_BLOCK_SETTING}"
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
