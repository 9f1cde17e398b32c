"""Graph and machine learning queries: clustering, pattern mining and prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.models import (
    category_suggestions,
    delivery_forecast,
    recommendations,
    review_risk,
    segments,
)
from retailmart.plans import affinities
from retailmart.sources.extracts import Extracts

# Training cutoff: models train on data before this date and predict from it onward.
PREDICT_SINCE = date(2025, 1, 1)


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged and next-batch customer accounts linked by shared or changed buyer IDs."""
    extracts = Extracts(spark, data_dir)
    customers = extracts.staged(tables.CUSTOMERS).unionByName(
        extracts.next_batch(tables.CUSTOMERS)
    )
    return affinities.build_identity_groups(customers)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories purchased in the same order."""
    read_clean = Extracts(spark, data_dir).clean
    items = read_clean(tables.ORDER_ITEMS, through="product_id")
    return affinities.find_frequent_category_sets(items, read_clean(tables.PRODUCTS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    items = Extracts(spark, data_dir).clean(tables.ORDER_ITEMS, through="product_id")
    return affinities.compute_copurchase_pagerank(items)


def delivery_days_forecast(
    spark: SparkSession, data_dir: str, since: date = PREDICT_SINCE
) -> DataFrame:
    """Return predicted and actual delivery days for items purchased on or after ``since``."""
    return delivery_forecast.forecast(Extracts(spark, data_dir).sold_items(), since)


def low_review_risk(
    spark: SparkSession, data_dir: str, since: date = PREDICT_SINCE
) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for reviews created on or after ``since``."""
    read_clean = Extracts(spark, data_dir).clean
    reviews = read_clean(tables.ORDER_REVIEWS, through="review_score")
    return review_risk.predict_low_score_risk(
        reviews, read_clean(tables.ORDERS), read_clean(tables.ORDER_ITEMS), since
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product categories from measurements, to fill missing labels and flag suspect ones."""
    products = Extracts(spark, data_dir).clean(tables.PRODUCTS)
    return category_suggestions.suggest_categories(products)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(Extracts(spark, data_dir).sold_items())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they have already purchased.

    ``rank`` starts at 1, and ``score`` is the predicted probability of being the next purchase.
    """
    return recommendations.recommend_products(Extracts(spark, data_dir).sold_items())
