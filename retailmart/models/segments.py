"""Buyer segmentation by recency, frequency and monetary value (RFM), using k-means.

MLlib's centroid initialization depends on partitioning. Here the initial centroids, and therefore
the segments, depend only on the buyer data. Each iteration is one aggregation over all buyers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    transform,
    unix_date,
    xxhash64,
)

from retailmart.functions.columns import sum_of
from retailmart.functions.numbers import log_scale, money_sum, or_zero
from retailmart.models.linear import limit_precision
from retailmart.plans.star import purchase_day
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize

BUYER = "customer_unique_id"
MEASURES = ("recency_days", "order_count", "total_sales")

# k-means can converge to a poor local optimum, so try several initializations on a sample first.
NUM_INITIALIZATIONS = 10
INIT_SAMPLE_SIZE = 2000
MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.01


def buyer_profiles(sales_df: DataFrame) -> DataFrame:
    """Return each buyer's recency, order count and total sales.

    Recency is the number of days from the buyer's last purchase to the latest one in the dataset.
    """
    buyers_df = materialize(
        sales_df.groupBy(BUYER).agg(
            F.max(unix_date(purchase_day())).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            money_sum("total_price").alias("total_sales"),
        )
    )
    (latest_day,) = buyers_df.select(or_zero(F.max("last_day"))).first()
    recency = (latest_day - col("last_day")).alias("recency_days")
    return buyers_df.select(BUYER, recency, "order_count", "total_sales")


def segment_buyers(sales_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return :func:`buyer_profiles` with a ``segment``, numbered by ascending spend."""
    buyers_df = buyer_profiles(sales_df)
    log_features = [log_scale(name) for name in MEASURES]
    moments = (array(avg(feature), stddev_pop(feature)) for feature in log_features)
    feature_stats = buyers_df.select(*moments).first()
    if not any(limit_precision(stddev or 0) for _, stddev in feature_stats):
        return buyers_df.withColumn("segment", lit(0))
    point = array(
        [
            _standardize(feature, *stats)
            for feature, stats in zip(log_features, feature_stats)
        ]
    )
    num_partitions = get_shuffle_partitions(sales_df.sparkSession)
    points_df = materialize(
        buyers_df.withColumn("point", point).repartition(num_partitions, BUYER)
    )

    centroids = _initialize_centroids(points_df, num_segments)
    for _ in range(MAX_ITERATIONS):
        previous_centroids = centroids
        centroids = _update_centroids(points_df, centroids)
        if np.abs(centroids - previous_centroids).max() <= TOLERANCE:
            break
    return points_df.select(
        *buyers_df.columns, _nearest_centroid(centroids[np.lexsort(centroids.T)])
    )


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (
        (value - limit_precision(mean)) / limit_precision(stddev)
        if limit_precision(stddev)
        else lit(0.0)
    )


def _initialize_centroids(points_df: DataFrame, num_segments: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means runs on a hash-based sample."""
    sample_df = points_df.orderBy(xxhash64(BUYER), BUYER).limit(INIT_SAMPLE_SIZE)
    sample = np.array([row.point for row in sample_df.select("point").collect()])
    unique_points = np.unique(sample, axis=0)

    def run_kmeans(seed: int) -> tuple[float, list]:
        centroids = np.random.default_rng(seed).permutation(unique_points)[
            :num_segments
        ]
        for _ in range(MAX_ITERATIONS):
            distances = ((sample[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for segment in np.unique(assignments):
                centroids[segment] = sample[assignments == segment].mean(axis=0)
        return distances.min(axis=1).sum(), centroids.tolist()

    return np.array(min(map(run_kmeans, range(NUM_INITIALIZATIONS)))[1])


def _update_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as its cluster's mean. Decimals make the sums order-independent."""
    means = (
        avg(col("point")[axis].cast("decimal(14,8)")) for axis in range(len(MEASURES))
    )
    new_centroids = centroids.copy()
    for segment, *mean in (
        points_df.groupBy(_nearest_centroid(centroids)).agg(*means).collect()
    ):
        new_centroids[segment] = mean
    return new_centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: Column, segment: Column) -> Column:
        squares = (
            (col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(MEASURES))
        )
        return struct(sum_of(squares).alias("distance"), segment.alias("segment"))

    return array_min(transform(lit(centroids.tolist()), squared_distance))[
        "segment"
    ].alias("segment")
