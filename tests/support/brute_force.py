"""Brute-force reference implementations."""

from collections import defaultdict
from itertools import permutations


def page_rank(baskets, iterations, damping=0.85):
    """Return (node, degree, PageRank score) for each node that shares a basket with another."""
    adjacency = defaultdict(set)
    for basket in baskets:
        for node, neighbour in permutations(set(basket), 2):
            adjacency[node].add(neighbour)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: (1 - damping) / len(adjacency)
            + damping
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]
