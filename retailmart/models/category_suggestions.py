"""Product category suggestions using Gaussian naive Bayes on log-transformed measures.

Products are split into folds and scored by a model trained on the other folds, which prevents
label leakage. The model needs only counts and sums, so one aggregation trains all folds. Unlike
MLlib's classifier, it can skip missing measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from retailmart.functions.columns import sum_of
from retailmart.functions.numbers import or_zero
from retailmart.operators.joins import lookup_join
from retailmart.plans.star import UNKNOWN_CATEGORY
from retailmart.schema import DOUBLE
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize
from retailmart.tables import PRODUCT_MEASURES as MEASURES

NUM_FOLDS = 10
MIN_LABELLED = 10
# Each model is sent to the tasks split into rows of about this many categories.
CATEGORIES_PER_ROW = 1000
# Broadcast the models up to this many categories. Each category takes 1 KB across all folds.
MAX_BROADCAST_CATEGORIES = 20_000
# Variance smoothing, so that a constant measure cannot dominate the score.
MIN_VARIANCE = 1e-3

_LABEL = "product_category_name"
# Decimal sums, unlike double sums, do not depend on row order.
_LOGARITHM = "decimal(6,4)"
_TOTAL = "decimal(28,8)"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product with its current category and a ``suggested_category``.

    The result is empty if fewer than ``MIN_LABELLED`` products have a label.
    """
    # The logarithm is null for a measure that is missing (0) or negative.
    log_measures = (log(name).cast(_LOGARITHM).alias(name) for name in MEASURES)
    fold = pmod(xxhash64("product_id"), lit(NUM_FOLDS)).alias("fold")
    features_df = materialize(
        products.select("product_id", _LABEL, fold, *log_measures)
    )

    moments = materialize(_compute_moments(features_df))
    num_labelled, num_categories = moments.select(
        or_zero(F.sum("size")), count_distinct("name")
    ).first()
    if num_labelled < MIN_LABELLED:
        return features_df.limit(0).select(
            "product_id", _LABEL, col(_LABEL).alias("suggested_category")
        )
    models = _build_fold_models(
        _out_of_fold_moments(moments), num_categories // CATEGORIES_PER_ROW + 1
    )

    def score_category(category: Column) -> Column:
        squared_z_scores = (
            (col(m) - category[m]) ** 2 / col(f"variance_{m}") for m in MEASURES
        )
        cost = category["rarity"] + sum_of(map(or_zero, squared_z_scores))
        return struct(cost.alias("cost"), category["name"].alias("name"))

    scoring_df = features_df.withColumns(
        {name: col(name).cast(DOUBLE) for name in MEASURES}
    )
    return (
        _with_models(scoring_df, materialize(models), num_categories)
        .withColumn("offer", array_min(transform("categories", score_category)))
        .groupBy("product_id", _LABEL)
        .agg(F.min("offer")["name"].alias("suggested_category"))
    )


def _with_models(products: DataFrame, models: DataFrame, categories: int) -> DataFrame:
    """Join products to their fold's model, broadcasting or salting to avoid one task per fold."""
    num_partitions = get_shuffle_partitions(products.sparkSession)
    if categories <= MAX_BROADCAST_CATEGORIES:
        return products.repartition(num_partitions, "product_id").join(
            broadcast(models), "fold"
        )
    num_salts = num_partitions // NUM_FOLDS + 1
    salted_products = products.withColumn(
        "salt", pmod(F.hash("product_id"), lit(num_salts))
    )
    replicated_models = models.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_products.join(replicated_models, ["fold", "salt"])


def _compute_moments(rows: DataFrame) -> DataFrame:
    """Compute ``size`` and each measure's count, sum and sum of squares per category and fold."""
    agg_exprs = [count("*").alias("size")]
    for m in MEASURES:
        agg_exprs += [
            count(m).alias(f"count_{m}"),
            F.sum(m).alias(f"sum_{m}"),
            F.sum(col(m) * col(m)).alias(f"squares_{m}"),
        ]
    labelled_df = rows.filter(col(_LABEL) != UNKNOWN_CATEGORY)
    return labelled_df.groupBy(col(_LABEL).alias("name"), "fold").agg(*agg_exprs)


def _out_of_fold_moments(moments: DataFrame) -> DataFrame:
    other_folds = array_remove(
        sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold").cast("int")
    )
    sums = (
        F.sum(name).cast(DOUBLE).alias(name)
        for name in moments.drop("name", "fold").columns
    )
    return (
        moments.withColumn("fold", explode(other_folds))
        .groupBy("fold", "name")
        .agg(*sums)
    )


def _build_fold_models(moments: DataFrame, rows_per_fold: int) -> DataFrame:
    """Build each fold's model: category means, prior costs (``rarity``) and pooled variances."""

    def pooled_average(total: Column, m: str) -> Column:
        return try_divide(F.sum(total.cast(_TOTAL)).cast(DOUBLE), F.sum(f"count_{m}"))

    means, pooled_stats = [], []
    for m in MEASURES:
        total, category_mean = col(f"sum_{m}"), try_divide(f"sum_{m}", f"count_{m}")
        # Fall back to the overall mean when a category has no values for a measure.
        means.append(coalesce(category_mean, f"mean_{m}").alias(m))
        variance = (
            pooled_average(col(f"squares_{m}") - total * category_mean, m)
            + MIN_VARIANCE
        )
        pooled_stats += [
            pooled_average(total, m).alias(f"mean_{m}"),
            variance.alias(f"variance_{m}"),
        ]

    category = struct("name", (-2 * log("size")).alias("rarity"), *means)
    row_id = pmod(xxhash64("name"), lit(rows_per_fold)).alias("row")
    return (
        lookup_join(moments, moments.groupBy("fold").agg(*pooled_stats), "fold")
        .groupBy("fold", row_id, *(f"variance_{m}" for m in MEASURES))
        .agg(collect_list(category).alias("categories"))
    )
