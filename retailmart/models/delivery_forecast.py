"""Delivery time forecasting from features available at purchase time.

The target is ln(1 + days), whose mean is close to the median that minimises absolute error. A
linear regression models the promised delivery time, distance and product weight. Its residuals are
then averaged per destination and per seller, which scales to any cardinality.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, lit

from retailmart import tables
from retailmart.functions.dates import days_between
from retailmart.functions.numbers import clamp, log_scale, or_zero
from retailmart.models.linear import feature_vector, linear_predictor
from retailmart.operators.joins import lookup_join
from retailmart.plans.star import purchase_day
from retailmart.schema import DOUBLE
from retailmart.storage.scratch import materialize

EFFECT_COLUMNS = ("customer_state", "seller_id")

# Pseudo-count that shrinks each group effect towards zero, to avoid overfitting low-volume sellers.
PRIOR_ITEMS = 20
RIDGE_PENALTY = 1e-4
# Upper bound on ln(1 + days) for any pair of dates.
MAX_LOG_DAYS = 20


def forecast(sales_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict delivery days for items purchased on or after ``cutoff_date``.

    Trains on delivered items purchased before that date. The result is empty if there are none.
    """
    features = _build_features()
    features_df = materialize(
        sales_df.withColumns(features).select(
            *tables.ITEM_KEY,
            *EFFECT_COLUMNS,
            *features,
            col("delivery_time_days").alias("actual_days"),
            log_scale("delivery_time_days").alias("label"),
            (purchase_day() < cutoff_date.isoformat()).alias("is_past"),
        )
    )
    train_df, scoring_df = features_df.filter(
        "is_past AND actual_days IS NOT NULL"
    ), features_df.filter("NOT is_past")
    if train_df.isEmpty():
        return _select_predictions(scoring_df.limit(0), lit(0.0))

    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model = regression.fit(train_df.select("label", feature_vector(features)))
    estimate = linear_predictor(model, features)
    train_df, scoring_df = (
        df.withColumn("estimate", estimate) for df in (train_df, scoring_df)
    )
    smoothed_residual = F.sum(col("label") - col("estimate")) / (
        count("*") + PRIOR_ITEMS
    )
    for group_col in EFFECT_COLUMNS:
        effects = materialize(
            train_df.groupBy(group_col).agg(smoothed_residual.alias("effect"))
        )
        train_df, scoring_df = (
            _apply_group_effect(df, effects, group_col) for df in (train_df, scoring_df)
        )
    return _select_predictions(scoring_df, col("estimate"))


def _build_features() -> dict[str, Column]:
    promised_days = days_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    return {
        "promise": log_scale(promised_days),
        "promise_is_void": (promised_days <= 0).cast(DOUBLE),
        "same_state": (col("customer_state") == col("seller_state")).cast(DOUBLE),
        "weight": log_scale("product_weight_g"),
    }


def _apply_group_effect(df: DataFrame, effects: DataFrame, group_col: str) -> DataFrame:
    adjusted = col("estimate") + or_zero("effect")
    return (
        lookup_join(df, effects, group_col, "left")
        .withColumn("estimate", adjusted)
        .drop("effect")
    )


def _select_predictions(df: DataFrame, log_days: Column) -> DataFrame:
    # Round to two decimals to mask differences caused by floating-point summation order.
    days = F.round(expm1(clamp(log_days, 0, MAX_LOG_DAYS)), 2)
    return df.select(*tables.ITEM_KEY, "actual_days", days.alias("predicted_days"))
