"""Frequent itemset mining over (``basket``, ``member``) rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, isnotnull, size, when

from retailmart.operators.frames import create_empty_frame
from retailmart.operators.joins import lookup_join
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize


def find_frequent_itemsets(
    memberships_df: DataFrame, min_count: int, min_support: Fraction
) -> DataFrame:
    """Return itemsets of two or more ``members`` that meet both ``min_count`` and ``min_support``.

    Each itemset is sorted and has a ``basket_count`` and ``support``. Infrequent members are
    dropped before aggregation, so basket size is bounded by the number of frequent members.
    """
    spark = memberships_df.sparkSession
    memberships_df = materialize(memberships_df.distinct())
    num_baskets = memberships_df.select("basket").distinct().count()
    threshold = max(min_count, math.ceil(num_baskets * min_support), 1)
    if threshold > num_baskets:
        member_type = memberships_df.schema["member"].dataType.simpleString()
        schema = f"members array<{member_type}>, basket_count bigint, support double"
        return create_empty_frame(spark, schema)

    frequent_df = materialize(
        memberships_df.groupBy("member").count().filter(col("count") >= threshold)
    )
    baskets_df = (
        lookup_join(memberships_df, frequent_df, "member", "left")
        .groupBy("basket")
        .agg(collect_set(when(isnotnull("count"), col("member"))).alias("items"))
    )
    # FPGrowth uses ceil(minSupport * num_baskets); subtracting 0.5 absorbs floating-point error.
    fp_growth = FPGrowth(
        minSupport=(threshold - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(size("items") > 1)
    return itemsets_df.select(
        array_sort("items").alias("members"),
        col("freq").alias("basket_count"),
        (col("freq") / num_baskets).alias("support"),
    )
