"""Order service reports: review scores, late deliveries and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from retailmart.functions.numbers import money_sum, or_zero
from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.operators.windows import WindowStrategy, apply_skew_aware_window
from retailmart.plans.item_measures import days_late, total_price
from retailmart.schema import MONEY_SUM


def filter_scored_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews scored from 1 to 5. Cleaning defaults missing scores to 0."""
    return reviews.filter(col("review_score").between(1, 5))


def is_low_score() -> Column:
    """Return whether a review from :func:`filter_scored_reviews` has a score of 2 or lower."""
    return col("review_score") <= 2


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare billed and paid amounts for each order that has items or payments."""
    billed, paid = col("billed"), col("paid")
    status = (
        when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
        .otherwise("matched")
    )
    amounts = [
        items.select("order_id", total_price().alias("billed")),
        payments.select("order_id", col("payment_value").alias("paid")),
    ]
    return (
        union_all(amounts)
        .groupBy("order_id")
        .agg(money_sum(billed).alias("billed"), money_sum(paid).alias("paid"))
        .withColumn("difference", (or_zero(paid) - or_zero(billed)).cast(MONEY_SUM))
        .withColumn("status", status)
    )


def aggregate_scores_by_lateness(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores by band of days past the estimated delivery date."""
    delay_days = days_late()
    lateness_band = (
        when(delay_days.isNull(), "undelivered")
        .when(delay_days <= 0, "on_time")
        .when(delay_days <= 3, "late_1_3")
        .when(delay_days <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    reviews_by_order = _aggregate_reviews_by_order(
        reviews,
        count_if(is_low_score()).alias("low_scores"),
        count("review_comment_message").alias("comments"),
    )
    return (
        orders.join(reviews_by_order, "order_id")
        .groupBy(lateness_band.alias("lateness_band"))
        .agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("points") / F.sum("reviews")).alias("avg_score"),
            (F.sum("low_scores") / F.sum("reviews")).alias("low_share"),
            F.sum("comments").alias("commented_count"),
        )
    )


def build_seller_scorecard(sold_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return orders, late orders, review score and in-state sales rank per seller with sales."""
    reviews_by_order = _aggregate_reviews_by_order(reviews)
    # Count lateness and reviews once per seller and order, regardless of the number of items.
    seller_orders = (
        lookup_join(
            sold_items.withColumn("late", days_late() > 0),
            reviews_by_order,
            "order_id",
            "left",
        )
        .groupBy("seller_id", "seller_state", "order_id", "late", "reviews", "points")
        .agg(money_sum("total_price").alias("sales"))
    )
    sellers = seller_orders.groupBy("seller_id", "seller_state").agg(
        count("*").alias("order_count"),
        money_sum("sales").alias("total_sales"),
        count_if("late").alias("late_orders"),
        or_zero(F.sum("reviews")).alias("review_count"),
        (F.sum("points") / F.sum("reviews")).alias("avg_review_score"),
    )

    def rank_by_sales(df: DataFrame, strategy: WindowStrategy) -> DataFrame:
        return strategy.rank(df, "total_sales", descending=True)

    ranked = apply_skew_aware_window(sellers, "seller_state", rank_by_sales)
    return ranked.withColumnRenamed("rank", "state_sales_rank")


def _aggregate_reviews_by_order(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    totals = count("*").alias("reviews"), F.sum("review_score").alias("points")
    return filter_scored_reviews(reviews).groupBy("order_id").agg(*totals, *extra_aggs)
