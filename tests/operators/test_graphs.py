"""Validate connected components, centrality and frequent itemsets against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from retailmart.operators import centrality
from retailmart.operators.components import connected_components
from retailmart.operators.frames import create_local_frame
from retailmart.operators.itemsets import find_frequent_itemsets
from tests.support.brute_force import page_rank
from tests.support.compare import assert_same_rows, values
from tests.support.shuffles import measure_shuffle_rows

_rng = random.Random(5)
# Overlapping baskets of varying size, plus a duplicate basket, one with a repeated item and a singleton.
BASKETS = [_rng.sample(range(25), size) for size in (18, 12, 12, 9, 7, 6, 4, 3, 2, 2)]
BASKETS += [BASKETS[1], [30, 31, 31], [40]]


@pytest.fixture
def memberships(spark):
    rows = [
        (f"b{basket_id}", member)
        for basket_id, basket in enumerate(BASKETS)
        for member in basket
    ]
    return create_local_frame(spark, "basket string, member int", rows)


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(200, n) for n in range(201, 260)]
    edges = create_local_frame(
        spark, "x int, y int", [*chain, *star, (201, 200), (300, 300)]
    )

    labels = dict(values(connected_components(edges)))

    components = [
        {node for node in labels if labels[node] == label}
        for label in set(labels.values())
    ]
    assert sorted(components, key=min) == [set(range(101)), set(range(200, 260))]


@pytest.mark.parametrize(
    "max_small, max_shared",
    [(100, 8), (3, 8), (3, 2), (1, 100)],
    ids=["all linked", "large ones shared", "more large ones than parts", "all shared"],
)
def test_page_rank_matches_brute_force_for_each_basket_strategy(
    memberships, monkeypatch, max_small, max_shared
):
    monkeypatch.setattr(centrality, "MAX_SHARED_PARTS", max_shared)

    ranks_df = centrality.page_rank(
        memberships, iterations=6, damping=0.85, max_small=max_small
    )

    assert_same_rows(ranks_df, page_rank(BASKETS, iterations=6))


def test_overlapping_large_baskets_avoid_pairwise_row_explosion(spark):
    rng, num_nodes = random.Random(1), 1000
    rows = [
        (basket, 500, node)
        for basket in range(20)
        for node in rng.sample(range(num_nodes), 500)
    ]
    baskets_df = create_local_frame(spark, "basket int, size int, node int", rows)

    members_df = centrality.find_candidate_members(
        centrality.compute_basket_remainders(baskets_df, max_small=200)
    )

    ((is_settled, row_count),) = values(members_df.groupBy("settled").count())
    assert is_settled and row_count < num_nodes**2 / 10


@pytest.mark.parametrize(
    "min_count, min_share, needed",
    [(4, Fraction(0), 4), (1, Fraction(5, 13), 5), (14, 0, 14)],
)
def test_finds_all_itemsets_meeting_both_support_thresholds(
    memberships, min_count, min_share, needed
):
    frequent_items = [
        m for m, n in Counter(m for b in BASKETS for m in set(b)).items() if n >= needed
    ]
    itemset_counts = Counter(
        itemset
        for basket in BASKETS
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(set(basket) & set(frequent_items)), size)
    )

    itemsets_df = find_frequent_itemsets(memberships, min_count, min_share)

    assert_same_rows(
        itemsets_df,
        [(m, n, n / len(BASKETS)) for m, n in itemset_counts.items() if n >= needed],
    )


def test_additional_page_rank_iterations_do_not_shuffle_individual_edges(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    memberships = spark.range(150).selectExpr("0 AS basket", "id AS member")

    def count_shuffled_rows(iterations):
        return measure_shuffle_rows(
            spark, lambda: centrality.page_rank(memberships, iterations, 0.85).collect()
        )

    assert count_shuffled_rows(6) - count_shuffled_rows(1) < 150 * 149 / 2


def test_page_rank_is_unchanged_when_node_parts_span_multiple_rows(spark, monkeypatch):
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(BASKETS)
        for member in basket
    ]
    memberships = create_local_frame(spark, "basket long, member long", rows)
    expected = centrality.page_rank(memberships, 2, 0.85).collect()

    monkeypatch.setattr(centrality, "PARTS_PER_ROW", 2)

    assert_same_rows(centrality.page_rank(memberships, 2, 0.85), expected)
