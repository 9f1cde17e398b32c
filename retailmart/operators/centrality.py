"""PageRank on a co-occurrence graph, where members are neighbours if they share a basket.

The pairwise edges of a large basket are not enumerated, since an iteration only needs a sum over
each node's distinct neighbours. Those neighbours are split into disjoint subsets (*parts*): those
in the node's largest basket, those in its second largest but not the first, and so on. Nodes with
the same largest baskets share these parts, so each partial sum is computed once. The remaining
neighbours, from small baskets, form one private part per node.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.operators.keys import with_dense_key
from retailmart.storage.scratch import materialize

# Baskets up to this size are expanded into explicit edges, which bounds the edges per input row.
MAX_SMALL_BASKET = 200
# Maximum number of large baskets per member stored as shared parts; the rest use explicit edges.
MAX_SHARED_PARTS = 32

# Approximate number of part IDs per row when a node's parts are packed into arrays.
PARTS_PER_ROW = 1000

ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Neighbourhoods:
    """Graph adjacency stored as ``members`` (part, neighbour, weight) and ``users`` (part, node).

    A private part has the same ID as its node. ``users`` is None if there are no shared parts.
    If ``is_listed`` is true, each ``members`` row holds an array of parts instead of a single part.
    """

    members: DataFrame
    users: DataFrame | None = None
    is_listed: bool = False

    def sums(self, values_df: DataFrame) -> DataFrame:
        """Return the weighted sum of the neighbours' ``value`` for each ``node`` as ``total``."""
        part_totals_df = (
            lookup_join(
                self.members,
                values_df.withColumnRenamed("node", "neighbour"),
                "neighbour",
            )
            .withColumn("part", explode("parts") if self.is_listed else col("part"))
            .groupBy("part")
            .agg(F.sum(col("weight") * col("value")).alias("total"))
        )
        if self.users is None:
            return part_totals_df.withColumnRenamed("part", "node")
        node_parts_df = lookup_join(self.users, part_totals_df, "part")
        return node_parts_df.groupBy("node").agg(F.sum("total").alias("total"))

    def divided_by(self, divisors_df: DataFrame) -> Neighbourhoods:
        """Return a copy with each weight divided by its neighbour's ``total``.

        Parts are packed into arrays, which greatly reduces the shuffle in each iteration's join.
        """
        members_df = lookup_join(
            self.members,
            divisors_df.withColumnRenamed("node", "neighbour"),
            "neighbour",
        )
        weight = (col("weight") / col("total")).alias("weight")
        salt = pmod(xxhash64("part"), ceil(col("total") / PARTS_PER_ROW)).alias("row")
        parts = sort_array(collect_list("part")).alias("parts")
        packed_df = members_df.groupBy("neighbour", weight, salt).agg(parts).drop("row")
        return replace(self, members=materialize(packed_df), is_listed=True)


def page_rank(
    memberships_df: DataFrame,
    iterations: int,
    damping: float,
    max_small: int = MAX_SMALL_BASKET,
) -> DataFrame:
    """Compute each member's ``degree`` and PageRank ``score`` from (``basket``, ``member``) rows.

    Members with no neighbours are excluded from the graph.
    """
    distinct_df = materialize(memberships_df.distinct())
    sizes_df = (
        distinct_df.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    connected_df = materialize(lookup_join(distinct_df, sizes_df, "basket"))
    nodes_df = materialize(
        connected_df.groupBy("member").agg(F.max("size").alias("size"))
    )
    num_nodes, max_basket_size = nodes_df.select(
        greatest(count("*"), lit(1)), F.max("size")
    ).first()

    # Integer keys are much cheaper than member IDs to shuffle and compare in every iteration.
    nodes_df = with_dense_key(nodes_df, "node").select("node", "member")
    basket_nodes_df = materialize(
        lookup_join(connected_df, nodes_df, "member").select("basket", "size", "node")
    )
    if (max_basket_size or 0) <= max_small:
        edges_df = basket_nodes_df.join(_basket_neighbours(basket_nodes_df), "basket")
        graph = Neighbourhoods(materialize(_own_parts(edges_df)))
    else:
        graph = _with_shared_parts(basket_nodes_df, num_nodes, max_small)

    degrees_df = materialize(graph.sums(nodes_df.select("node", lit(1).alias("value"))))
    graph = graph.divided_by(degrees_df)
    scores_df = nodes_df.select("node", lit(1 / num_nodes).alias("value"))
    next_score = ((1 - damping) / num_nodes + damping * col("total")).alias("value")
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        scores_df = graph.sums(scores_df).select("node", next_score)
    ranked_df = nodes_df.join(degrees_df, "node").join(scores_df, "node")
    return ranked_df.select(
        "member", col("total").alias("degree"), col("value").alias("score")
    )


def _with_shared_parts(
    basket_nodes_df: DataFrame, num_nodes: int, max_small: int
) -> Neighbourhoods:
    remainders_df = materialize(compute_basket_remainders(basket_nodes_df, max_small))
    members_df = materialize(
        _confirm_remainder_members(
            materialize(find_candidate_members(remainders_df)), basket_nodes_df
        )
    )
    shared_df = remainders_df.filter("is_shared")
    private_df = remainders_df.filter("NOT is_shared")
    part_ids_df = with_dense_key(
        materialize(shared_df.select("remainder").distinct()), "part", num_nodes
    )

    # A node belongs to its first shared part, so cancel its own contribution with a weight of -1.
    self_loops_df = shared_df.selectExpr(
        "node AS part", "node AS neighbour", "-1 AS weight"
    ).distinct()
    weight_dfs = [
        _own_parts(private_df.join(members_df, "remainder")),
        self_loops_df,
        lookup_join(members_df, part_ids_df, "remainder").selectExpr(
            "part", "neighbour", "1 AS weight"
        ),
    ]
    node_part_dfs = [
        basket_nodes_df.selectExpr("node AS part", "node").distinct(),
        lookup_join(shared_df, part_ids_df, "remainder").select("part", "node"),
    ]
    return Neighbourhoods(
        materialize(union_all(weight_dfs)), materialize(union_all(node_part_dfs))
    )


def compute_basket_remainders(basket_nodes_df: DataFrame, max_small: int) -> DataFrame:
    """Return a ``remainder`` per node and basket: the basket minus the node's larger shared ones.

    ``large`` lists all of the node's shared baskets.
    """
    size_window = Window.partitionBy("node").orderBy(desc("size"), "basket")
    large_baskets_df = (
        basket_nodes_df.filter(col("size") > max_small)
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") <= MAX_SHARED_PARTS)
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("place", "basket")))["basket"].alias("large")
        )
    )
    rank = coalesce(array_position("large", col("basket")), lit(0))
    larger_baskets = when(rank > 0, F.slice("large", 1, rank - 1)).otherwise(
        col("large")
    )
    remainder = struct("basket", coalesce(larger_baskets, array()).alias("without"))
    return lookup_join(basket_nodes_df, large_baskets_df, "node", "left").select(
        "node",
        coalesce("large", array()).alias("large"),
        (rank > 0).alias("is_shared"),
        remainder.alias("remainder"),
    )


def find_candidate_members(remainders_df: DataFrame) -> DataFrame:
    """Join each remainder to the members of its basket not known to be in an excluded basket.

    The exclusion is part of the join condition, so neighbours in overlapping baskets produce no
    intermediate rows. ``settled`` is false if the neighbour's ``large`` list may be truncated.
    """
    distinct_df = remainders_df.select("remainder").distinct()
    members_df = remainders_df.select(
        "remainder.basket", col("node").alias("neighbour"), "large"
    )
    in_basket = col("basket") == col("remainder.basket")
    candidates_df = members_df.join(
        distinct_df, in_basket & ~arrays_overlap("large", "remainder.without")
    )
    is_confirmed = (size("large") < MAX_SHARED_PARTS).alias("settled")
    return candidates_df.select("remainder", "neighbour", is_confirmed)


def _confirm_remainder_members(
    candidates_df: DataFrame, basket_nodes_df: DataFrame
) -> DataFrame:
    unconfirmed_df = candidates_df.filter("NOT settled")
    exploded_df = unconfirmed_df.withColumn("basket", explode("remainder.without"))
    excluded_df = exploded_df.join(
        _basket_neighbours(basket_nodes_df), ["basket", "neighbour"], "left_semi"
    )
    confirmed_df = unconfirmed_df.join(
        excluded_df, ["remainder", "neighbour"], "left_anti"
    )
    return candidates_df.filter("settled").unionByName(confirmed_df).drop("settled")


def _basket_neighbours(basket_nodes_df: DataFrame) -> DataFrame:
    return basket_nodes_df.select("basket", col("node").alias("neighbour"))


def _own_parts(edges_df: DataFrame) -> DataFrame:
    neighbours_df = edges_df.filter("node != neighbour")
    return neighbours_df.selectExpr(
        "node AS part", "neighbour", "1 AS weight"
    ).distinct()
