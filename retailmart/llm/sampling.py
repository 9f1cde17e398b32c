"""Deterministic, size-bounded sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from retailmart.operators.joins import lookup_join

_HASH_RANGE = 1 << 40


def bounded_sample(
    df: DataFrame, key: str, limit: int, per: str | None = None
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``key`` hashes, regardless of order or partitioning.

    With ``per``, sampling is stratified round-robin on that column so rare values are represented.
    Rows with a null ``key`` or ``per`` are dropped, and duplicate keys resolve to the smallest row.
    Sampling runs on the keys alone, so only the selected rows are shuffled in full.
    """
    stratum = col(per) if per else lit(0)
    df = df.filter(isnotnull(key) & stratum.isNotNull())
    keys = df.select(col(key).alias("key"), stratum.alias("stratum")).distinct()
    if per:
        keys_with_counts = lookup_join(keys, keys.groupBy("stratum").count(), "stratum")
    else:
        keys_with_counts = keys.withColumn("count", lit(keys.count()))

    # Each stratum is ranked in a single task, so first downsample it to a safe margin above the limit.
    hash_fraction = pmod(xxhash64("key"), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = keys_with_counts.filter(hash_fraction * col("count") < 2 * limit + 64)
    stratum_rank = row_number().over(
        Window.partitionBy("stratum").orderBy(hash_fraction, "key")
    )
    sampled_keys = (
        candidates.withColumn("turn", stratum_rank)
        .orderBy("turn", "stratum")
        .limit(limit)
    )

    sample = df.join(
        broadcast(sampled_keys.select(col("key").alias(key))), key, "left_semi"
    )
    return (
        sample.groupBy(key).agg(F.min(struct(*df.columns)).alias("row")).select("row.*")
    )
