"""Next-product recommendations for each buyer.

A buyer is modelled as choosing a ranking group (the ``shelf`` column) and then a product from that
group by popularity. The groups are the categories, weighted by the buyer's product count in each,
and the full catalogue, which has a fixed weight. Product order within a group is the same for all
buyers, so the best unpurchased products are near the top of the buyer's groups. This gives the
exact top N without cross joining buyers and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.operators.windows import WindowStrategy, apply_skew_aware_window
from retailmart.plans.star import category_or_unknown
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize

# Smoothing weight of the full catalogue, equivalent to this many products bought from a category.
CATALOGUE_WEIGHT = 5

# Buyers with at most this many products are aggregated into one row and scored in a single task.
MAX_PRODUCTS_PER_ROW = 100
# Row limit for broadcasting the top-ranked products that serve as candidates for those buyers.
MAX_BROADCAST_PLACES = 200_000

# Candidate positions for high-volume buyers are distributed across tasks in chunks of this size.
POSITIONS_PER_RUN = 1000

_BUYER = "customer_unique_id"
_CATALOGUE = "catalogue"


def recommend_products(sales_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each buyer's top ``n`` unpurchased products, with ``rank`` and probability score."""
    category = concat(lit("category "), category_or_unknown()).alias("category")
    purchases_df = materialize(
        sales_df.select(_BUYER, "product_id", category).distinct()
    )
    rankings_df = _build_product_rankings(purchases_df)
    counts_df = purchases_df.groupBy(_BUYER).count()
    heavy_buyers_df = materialize(
        counts_df.filter(col("count") > MAX_PRODUCTS_PER_ROW).select(_BUYER)
    )
    candidate_dfs = [
        _score_candidates_by_buyer(
            lookup_join(purchases_df, heavy_buyers_df, _BUYER, "left_anti"),
            rankings_df,
            n,
        ),
        _score_candidates_distributed(
            lookup_join(purchases_df, heavy_buyers_df, _BUYER, "left_semi"),
            rankings_df,
            n,
        ),
    ]
    return union_all(_select_top_candidates(df, n) for df in candidate_dfs)


def _score_candidates_by_buyer(
    purchases_df: DataFrame, rankings_df: DataFrame, n: int
) -> DataFrame:
    """Return scored candidates and purchases for low-volume buyers, partitioned by buyer."""
    top_products_df = rankings_df.filter(col("position") <= MAX_PRODUCTS_PER_ROW + n)
    if top_products_df.count() <= MAX_BROADCAST_PLACES:
        top_products_df = broadcast(top_products_df)

    def is_in_ranking_group(category: Column) -> Column:
        return col("shelf").isin(category, _CATALOGUE)

    # Emit one row per purchased product (null shelf) and one per group and candidate position.
    buyer_groups = array_append(array_distinct("categories"), _CATALOGUE)
    entries = concat(
        transform("products", lambda product: _ranking_entry(product, lit(None))),
        transform(buyer_groups, lambda shelf: _ranking_entry(lit(None), shelf)),
    )
    candidates_df = (
        purchases_df.groupBy(_BUYER)
        .agg(
            collect_list("product_id").alias("products"),
            collect_list("category").alias("categories"),
            count("*").alias("in_all"),
        )
        .select(_BUYER, "categories", "in_all", inline(entries))
        .withColumn("from_shelf", size(F.filter("categories", is_in_ranking_group)))
    )
    positions = when(isnotnull("shelf"), sequence(lit(1), col("from_shelf") + n))
    candidates_df = candidates_df.withColumn("position", explode_outer(positions))
    return lookup_join(
        candidates_df, top_products_df, ["shelf", "position"], "left"
    ).select(
        _BUYER,
        coalesce("owned_id", "product_id").alias("product_id"),
        _smoothed_probability().alias("score"),
        when(isnull("shelf"), True).alias("is_owned"),
    )


def _ranking_entry(owned_id: Column, shelf: Column) -> Column:
    return struct(owned_id.alias("owned_id"), shelf.alias("shelf"))


def _score_candidates_distributed(
    purchases_df: DataFrame, rankings_df: DataFrame, n: int
) -> DataFrame:
    """Return scored candidates and purchases for buyers with any number of products."""
    candidates_df = lookup_join(
        _candidate_positions(purchases_df, n),
        rankings_df.hint("merge"),
        ["shelf", "position"],
    )
    product_dfs = [
        candidates_df.select(
            _BUYER, "product_id", _smoothed_probability().alias("score")
        ),
        purchases_df.select(_BUYER, "product_id", lit(True).alias("is_owned")),
    ]
    return union_all(product_dfs)


def _smoothed_probability() -> Column:
    category_weight = col("from_shelf") * col("shelf_share")
    weight = when(col("shelf") != _CATALOGUE, category_weight).otherwise(0)
    return (weight + CATALOGUE_WEIGHT * col("share")) / (
        col("in_all") + CATALOGUE_WEIGHT
    )


def _select_top_candidates(candidates_df: DataFrame, n: int) -> DataFrame:
    rank_window = Window.partitionBy(_BUYER).orderBy(desc("score"), "product_id")
    return (
        candidates_df.groupBy(_BUYER, "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL AND score IS NOT NULL")
        .select(
            _BUYER, row_number().over(rank_window).alias("rank"), "product_id", "score"
        )
        .filter(col("rank") <= n)
    )


def _build_product_rankings(purchases_df: DataFrame) -> DataFrame:
    """Rank each product in its category and the catalogue, with group and overall shares."""
    purchase_count = max(purchases_df.count(), 1)
    popularity_df = (
        purchases_df.groupBy("product_id", "category")
        .agg(count("*").alias("buyers"))
        .select(
            explode(array("category", lit(_CATALOGUE))).alias("shelf"),
            "product_id",
            "buyers",
            (-col("buyers")).alias("obscurity"),
        )
    )

    def rank_by_popularity(df: DataFrame, strategy: WindowStrategy) -> DataFrame:
        return strategy.running(df, ["obscurity", "product_id"], "buyers")

    return materialize(
        apply_skew_aware_window(popularity_df, "shelf", rank_by_popularity).select(
            "shelf",
            "position",
            "product_id",
            (col("buyers") / col("group_sum")).alias("shelf_share"),
            (col("buyers") / purchase_count).alias("share"),
        )
    )


def _candidate_positions(purchases_df: DataFrame, n: int) -> DataFrame:
    """Return enough top positions per buyer and group to leave ``n`` after excluding purchases."""
    shelf = col("category").alias("shelf")
    category_counts_df = purchases_df.groupBy(_BUYER, shelf).agg(
        count("*").alias("from_shelf")
    )
    totals_df = category_counts_df.groupBy(_BUYER).agg(
        F.sum("from_shelf").alias("in_all")
    )
    group_count_dfs = [
        lookup_join(category_counts_df, totals_df, _BUYER),
        totals_df.withColumns({"shelf": lit(_CATALOGUE), "from_shelf": col("in_all")}),
    ]
    max_position = col("from_shelf") + n
    chunk = sequence(
        "run_start", least(col("run_start") + (POSITIONS_PER_RUN - 1), max_position)
    )
    return (
        union_all(group_count_dfs)
        .withColumn(
            "run_start", explode(sequence(lit(1), max_position, lit(POSITIONS_PER_RUN)))
        )
        .repartition(
            get_shuffle_partitions(purchases_df.sparkSession), _BUYER, "run_start"
        )
        .withColumn("position", explode(chunk))
    )
