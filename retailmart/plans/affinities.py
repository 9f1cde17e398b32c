"""Customer identity resolution and market basket analysis of products and categories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, size

from retailmart.operators.centrality import page_rank
from retailmart.operators.components import connected_components
from retailmart.operators.itemsets import find_frequent_itemsets
from retailmart.operators.joins import lookup_join
from retailmart.storage.scratch import materialize


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are connected through buyer ids in the uncleaned customer rows.

    Only accounts with multiple buyer ids can link two ids, so only they contribute to the graph.
    Every other account is assigned to the group of its single buyer id.
    """
    account_buyers = customers.select(
        "customer_id", col("customer_unique_id").alias("buyer")
    )
    account_buyers = materialize(account_buyers.dropna().distinct())
    accounts = materialize(
        account_buyers.groupBy("customer_id").agg(F.min("buyer").alias("first_buyer"))
    )
    edges = lookup_join(account_buyers, accounts, "customer_id").select(
        "first_buyer", "buyer"
    )
    components = materialize(connected_components(edges))

    def with_cluster(df: DataFrame, buyer_col: str) -> DataFrame:
        labelled = lookup_join(
            df, components.withColumnRenamed("node", buyer_col), buyer_col, "left"
        )
        return labelled.withColumn("cluster", coalesce("component", buyer_col))

    groups = (
        with_cluster(account_buyers, "buyer")
        .groupBy("cluster")
        .agg(
            F.min("customer_id").alias("group_id"),
            count_distinct("customer_id").alias("account_count"),
            count_distinct("buyer").alias("buyer_id_count"),
        )
    )
    account_groups = lookup_join(
        with_cluster(accounts, "first_buyer"), groups, "cluster"
    )
    return account_groups.select(
        "customer_id", "group_id", "account_count", "buyer_id_count"
    )


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all frequent category itemsets with their order count and support."""
    categorized = lookup_join(
        items, products.filter("product_category_name IS NOT NULL"), "product_id"
    )
    basket_items = categorized.selectExpr(
        "order_id AS basket", "product_category_name AS member"
    )
    return find_frequent_itemsets(basket_items, min_orders, min_support).select(
        col("members").alias("categories"),
        size("members").alias("set_size"),
        col("basket_count").alias("order_count"),
        "support",
    )


def compute_copurchase_pagerank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, where an edge links products bought in the same order."""
    basket_items = items.selectExpr("order_id AS basket", "product_id AS member")
    ranked = page_rank(basket_items, iterations, damping)
    return ranked.withColumnsRenamed(
        {"member": "product_id", "degree": "neighbour_count"}
    )
