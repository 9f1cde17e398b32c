"""Logistic regression on order features to predict the probability of a review score of 1 or 2.

All features derive from a few integer values, so reviews are aggregated once per combination of
label and features. The model is trained on these count-weighted rows instead of individual reviews.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnull, lit, to_date

from retailmart.functions.numbers import log_scale, or_zero
from retailmart.models.linear import feature_vector, linear_predictor
from retailmart.operators.joins import lookup_join
from retailmart.plans.item_measures import days_late, delivery_days
from retailmart.plans.service import is_low_score, filter_scored_reviews
from retailmart.schema import DOUBLE
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-4


def predict_low_score_risk(
    reviews_df: DataFrame, orders_df: DataFrame, items_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on reviews created before ``cutoff_date`` and score those created on or after it.

    Return an empty DataFrame unless the training data contains both classes.
    """
    spark = reviews_df.sparkSession
    features = _build_features()
    item_counts_df = items_df.groupBy("order_id").agg(count("*").alias("item_count"))
    features_df = orders_df.join(item_counts_df, "order_id", "left").select(
        "order_id",
        *(value.cast(DOUBLE).alias(name) for name, value in features.items()),
    )
    labels_df = filter_scored_reviews(reviews_df).select(
        "review_id",
        "order_id",
        is_low_score().alias("is_low"),
        (to_date("review_creation_date") < cutoff_date.isoformat()).alias("is_past"),
    )
    dataset_df = materialize(lookup_join(labels_df, features_df, "order_id"))
    train_df = dataset_df.filter("is_past")
    scoring_df = dataset_df.filter("NOT is_past")
    if not train_df.select(F.min("is_low") < F.max("is_low")).first()[0]:
        return _select_risk_scores(scoring_df.limit(0), lit(0.0))

    counts_df = train_df.groupBy("is_low", *features).count()
    label = col("is_low").cast(DOUBLE).alias("label")
    examples_df = counts_df.select(label, "count", feature_vector(features))
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    regression = LogisticRegression(
        weightCol="count", regParam=RIDGE_PENALTY, tol=TOLERANCE
    )
    return _select_risk_scores(
        scoring_df,
        linear_predictor(
            regression.fit(examples_df.repartition(num_partitions)), features
        ),
    )


def _build_features() -> dict[str, Column]:
    return {
        "undelivered": isnull("order_delivered_customer_date"),
        "canceled": col("order_status") == "canceled",
        "late": or_zero(days_late()) > 0,
        "days_late": log_scale(days_late()),
        "delivery_days": log_scale(delivery_days()),
        "items": log_scale("item_count"),
    }


def _select_risk_scores(df: DataFrame, log_odds: Column) -> DataFrame:
    risk = 1 / (1 + exp(-log_odds))
    return df.select("review_id", "order_id", "is_low", risk.alias("low_risk"))
