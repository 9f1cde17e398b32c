"""Evaluate the models on held-out data."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when, year

from retailmart import tables
from retailmart.models import category_suggestions, recommendations, segments
from retailmart.models.delivery_forecast import forecast
from retailmart.models.review_risk import predict_low_score_risk
from retailmart.queries import insights
from retailmart.queries.insights import PREDICT_SINCE
from retailmart.sources.extracts import Extracts
from retailmart.storage.scratch import materialize
from tests.support.brute_force import page_rank
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    values,
)
from tests.support.rows import make_dataframe, make_product
from tests.support.shuffles import measure_shuffle_rows


@pytest.fixture(scope="module")
def sold(spark, large_sample_dir):
    return materialize(Extracts(spark, large_sample_dir).sold_items())


@pytest.fixture(scope="module")
def odd_sold(spark, odd_dir):
    return materialize(Extracts(spark, odd_dir).sold_items())


@pytest.mark.parametrize(
    "query",
    [
        insights.delivery_days_forecast,
        insights.low_review_risk,
        insights.product_category_suggestions,
        insights.buyer_segments,
        insights.product_recommendations,
        insights.product_copurchase_rank,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_outperforms_historical_median_baseline(sold):
    train_df = sold.where(to_date("order_purchase_timestamp") < lit(PREDICT_SINCE))
    (median,) = train_df.select(F.median("delivery_time_days")).first()

    delivered = (
        forecast(sold, PREDICT_SINCE).where("actual_days IS NOT NULL").toPandas()
    )

    mae = (delivered.predicted_days - delivered.actual_days).abs().mean()
    assert mae < 0.88 * (median - delivered.actual_days).abs().mean()


def test_forecast_covers_all_held_out_items_without_target_leakage(odd_sold, odd_dir):
    is_train = year("order_purchase_timestamp") < PREDICT_SINCE.year
    masked_df = odd_sold.withColumn(
        "delivery_time_days", when(is_train, col("delivery_time_days"))
    )

    predictions = forecast(odd_sold, PREDICT_SINCE)

    in_range_df = predictions.where("predicted_days BETWEEN 0 AND 1000").drop(
        "predicted_days"
    )
    assert_matches_sql(in_range_df, odd_dir, "forecast_items")
    masked_predictions = forecast(masked_df.repartition(5), PREDICT_SINCE)
    assert values(masked_predictions.drop("actual_days")) == values(
        predictions.drop("actual_days")
    )


def test_forecast_with_single_training_row_predicts_its_delivery_time(odd_sold):
    is_train = year("order_purchase_timestamp") < PREDICT_SINCE.year
    train_df = (
        odd_sold.where(is_train).limit(1).withColumn("delivery_time_days", lit(6))
    )

    predictions = forecast(odd_sold.where(~is_train).union(train_df), PREDICT_SINCE)

    assert set(values(predictions, "predicted_days")) == {6}


def test_risk_ranks_low_score_reviews_higher(spark, large_sample_dir):
    risks = insights.low_review_risk(spark, large_sample_dir)

    assert_matches_sql(risks.drop("low_risk"), large_sample_dir, "reviews_to_score")
    scored = risks.toPandas()
    num_positives = scored.is_low.sum()
    num_negatives = (~scored.is_low).sum()
    roc_auc = (
        scored.low_risk.rank()[scored.is_low].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.67
    assert scored.low_risk.between(0, 1).all()
    assert scored.low_risk.mean() == pytest.approx(scored.is_low.mean(), abs=0.03)


def test_risk_is_independent_of_held_out_scores_and_partitioning(
    spark, large_sample_dir, configure
):
    source_tables = tables.ORDER_REVIEWS, tables.ORDERS, tables.ORDER_ITEMS
    reviews, *order_dfs = map(Extracts(spark, large_sample_dir).clean, source_tables)
    is_train = year("review_creation_date") < PREDICT_SINCE.year
    score = col("review_score")
    flipped_reviews = reviews.withColumn(
        "review_score", when(is_train, score).otherwise(6 - score)
    )

    risks = []
    for df, num_partitions in ((reviews, "3"), (flipped_reviews, "7")):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        risks.append(predict_low_score_risk(df, *order_dfs, PREDICT_SINCE))

    assert values(risks[0], "review_id", "low_risk") == values(
        risks[1], "review_id", "low_risk"
    )


def test_suggestions_outperform_majority_class_baseline(spark, sample_dir):
    suggestions = values(insights.product_category_suggestions(spark, sample_dir))

    labelled = [
        (label, prediction)
        for _, label, prediction in suggestions
        if label not in (None, "Unknown")
    ]
    label_counts = Counter(label for label, _ in labelled)
    num_correct = sum(label == prediction for label, prediction in labelled)
    assert num_correct - max(label_counts.values()) > 0.25 * len(labelled)
    assert {prediction for _, _, prediction in suggestions} <= set(label_counts)


def test_suggestions_have_no_label_leakage(spark, monkeypatch):
    rows = [
        make_product(f"p{n}", f"only p{n}", product_weight_g=2**n - 1)
        for n in range(12)
    ]
    products = make_dataframe(
        spark, tables.PRODUCTS, [*rows, make_product("unlabelled", None)]
    )

    suggestions = values(category_suggestions.suggest_categories(products))

    assert len(suggestions) == 13
    assert all(prediction not in (label, None) for _, label, prediction in suggestions)
    monkeypatch.setattr(category_suggestions, "CATEGORIES_PER_ROW", 2)
    assert values(category_suggestions.suggest_categories(products)) == suggestions
    assert category_suggestions.suggest_categories(products.limit(9)).isEmpty()


def test_products_are_never_partitioned_by_fold_alone(
    spark, odd_dir, monkeypatch, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "25",
        }
    )
    products = Extracts(spark, odd_dir).clean(tables.PRODUCTS)
    results = []

    for broadcast_limit in (1000, 0):
        monkeypatch.setattr(
            category_suggestions, "MAX_BROADCAST_CATEGORIES", broadcast_limit
        )
        suggestions_df = category_suggestions.suggest_categories(products)
        suggestions_df.explain()
        results.append(values(suggestions_df))

    assert not re.search(r"hashpartitioning\(fold#\w+, \d+\)", capsys.readouterr().out)
    assert results[0] == results[1]


def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(sold):
    buyers = segments.segment_buyers(sold).toPandas()

    features = np.log1p(
        buyers[list(segments.MEASURES)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(features)), buyers.segment].sum()
        < 0.38 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == buyers.segment).mean() > 0.95


def test_segments_have_exact_profiles_and_are_independent_of_partitioning(
    odd_sold, odd_dir, configure
):
    buyers = segments.segment_buyers(odd_sold)

    assert_matches_sql(buyers.drop("segment"), odd_dir, "buyer_profiles")
    configure({"spark.sql.shuffle.partitions": "7"})
    assert values(segments.segment_buyers(odd_sold.repartition(5))) == values(buyers)


def test_single_buyer_gets_a_segment(odd_sold):
    assert values(segments.segment_buyers(odd_sold.limit(1)), "segment") == [0]


def test_recommendations_match_brute_force_top_k(odd_sold):
    purchases = values(
        odd_sold, "customer_unique_id", "product_id", "product_category_name"
    )
    categories = {
        product: "Unknown" if category is None else category
        for _, product, category in purchases
    }
    products_by_buyer = defaultdict(set)
    for buyer, product, _ in purchases:
        products_by_buyer[buyer].add(product)
    buyer_counts = Counter(
        product for purchased in products_by_buyer.values() for product in purchased
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    weight = recommendations.CATALOGUE_WEIGHT

    def score_product(product, purchased):
        category_affinity = sum(
            categories[other] == categories[product] for other in purchased
        )
        category_score = category_affinity * (
            buyer_counts[product] / category_counts[categories[product]]
        )
        return (
            category_score + weight * (buyer_counts[product] / buyer_counts.total())
        ) / (len(purchased) + weight)

    expected = []
    for buyer, purchased in products_by_buyer.items():
        top_k = sorted(
            (-score_product(product, purchased), product)
            for product in buyer_counts.keys() - purchased
        )[:10]
        expected += [
            (buyer, rank, product, -score)
            for rank, (score, product) in enumerate(top_k, 1)
        ]
    assert_same_rows(recommendations.recommend_products(odd_sold), expected)


def test_typical_buyer_candidates_avoid_shuffle_and_match_fallback_ranking(
    spark, monkeypatch
):
    purchases = spark.range(500).selectExpr(
        "string(id % 200) AS customer_unique_id",
        "string(id * id % 97) AS product_id",
        "string(id * id % 97 % 3) AS product_category_name",
    )
    results = []

    shuffled_rows = measure_shuffle_rows(
        spark,
        lambda: results.extend(recommendations.recommend_products(purchases).collect()),
    )

    assert shuffled_rows < len(results) == 2000
    monkeypatch.setattr(recommendations, "MAX_PRODUCTS_PER_ROW", 2)
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_PLACES", 0)
    assert_same_rows(recommendations.recommend_products(purchases), results)


def test_recommendations_outperform_best_seller_baseline(sold):
    is_train = year("order_purchase_timestamp") < PREDICT_SINCE.year
    pair_columns = "customer_unique_id", "product_id"
    train_pairs = set(values(sold.where(is_train), *pair_columns))
    test_pairs = set(values(sold.where(~is_train), *pair_columns)) - train_pairs
    best_sellers = [
        product
        for product, _ in Counter(
            product for _, product in sorted(train_pairs)
        ).most_common(200)
    ]
    baseline_pairs = {
        (buyer, product)
        for buyer in {buyer for buyer, _ in train_pairs}
        for product in [
            product for product in best_sellers if (buyer, product) not in train_pairs
        ][:10]
    }

    recommended_pairs = set(
        values(recommendations.recommend_products(sold.where(is_train)), *pair_columns)
    )

    assert len(recommended_pairs & test_pairs) > len(baseline_pairs & test_pairs)


def test_copurchase_rank_matches_brute_force_page_rank(spark, sample_dir):
    baskets = [basket for (basket,) in run_reference_sql(sample_dir, "order_baskets")]

    assert_same_rows(
        insights.product_copurchase_rank(spark, sample_dir), page_rank(baskets, 20)
    )
