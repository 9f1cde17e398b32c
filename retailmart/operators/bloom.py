"""A blocked Bloom filter in Spark SQL that reduces shuffle volume in selective joins."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from retailmart.operators.joins import lookup_join
from retailmart.schema import EXACT, get_collation

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of one block.
BLOCK_WORDS = 8
# This load gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 64 MB. Additional keys only increase the false positive rate.
MAX_BLOCKS = 1 << 20


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches.

    Each row's ``key`` is tested against a Bloom filter built from the materialized ``keys_df``.
    """
    num_blocks = min(max(math.ceil(keys_df.count() / KEYS_PER_BLOCK), 1), max_blocks)
    block = pmod(xxhash64("key"), lit(num_blocks))
    words = array(*(bit_or(mask) for mask in _key_bitmasks()))
    bloom_df = keys_df.groupBy(block.alias("block")).agg(words.alias("words"))

    probed_df = df.withColumn("block", block).join(broadcast(bloom_df), "block", "left")
    bit_checks = [
        col("words")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_key_bitmasks())
    ]
    might_match = reduce(
        operator.and_, bit_checks, isnotnull("key") & isnotnull("words")
    )
    return (
        probed_df.filter(might_match)[df.columns],
        probed_df.filter(~might_match)[df.columns],
    )


def bloom_semi_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Semi join ``df`` to ``lookup_df``, filtering out most non-matches before the shuffle.

    ``lookup_df`` should be materialized and must have unique ``on`` values.
    """
    # The filter hashes bytes, so strings equal only under a collation would be false negatives.
    if get_collation(df.select(on)) == get_collation(lookup_df.select(on)) == EXACT:
        keys_df = lookup_df.select(col(on).alias("key"))
        df = split_by_keys(df.withColumn("key", col(on)), keys_df)[0].drop("key")
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return lookup_join(df, lookup_df.select(on), on)


def _key_bitmasks() -> list[Column]:
    """Return the key's single-bit mask for each word of its block."""
    key_hash = xxhash64(xxhash64("key"))
    bit_offsets = [
        shiftright(key_hash, 6 * word).bitwiseAND(63) for word in range(BLOCK_WORDS)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), n.cast("int"))
        for n in bit_offsets
    ]
