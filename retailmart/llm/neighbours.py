"""Shared near-duplicate search helpers: size-bounded candidate cells and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from retailmart.operators.components import connected_components
from retailmart.operators.joins import lookup_join
from retailmart.storage.scratch import materialize

CELL_SIDE = 512


def build_candidate_cells(
    nodes: DataFrame, payload: DataFrame | None, side: int
) -> DataFrame:
    """Group each bucket's indexed nodes with the nodes that probe it, in rows of bounded size.

    Each ``node`` is indexed in its ``homes`` buckets and also probes its ``visits`` buckets. Each
    output row holds up to about ``side`` of a ``bucket``'s indexed nodes (``residents``) and as
    many query nodes (``seekers``, both indexed and probing). Every indexed/query pair occurs in
    exactly one row, so a skewed bucket is split into a grid of cells across many tasks without
    materializing the pairs.

    The lists hold node IDs, or their ``payload`` rows, which are only sent to cells that need them
    for a comparison. Nodes with the same ``clique`` are already known to be connected. Pairs within
    a bucket's largest clique are skipped, so the grid grows only with the nodes outside it.
    """
    entries = nodes.select(
        "node",
        "clique",
        size("homes").alias("homes"),
        posexplode(concat("homes", "visits")),
    ).selectExpr("node", "clique", "col AS bucket", "pos < homes AS at_home")

    # Nodes outside the largest clique take the first grid rows and columns. Clique members are
    # compared only against those.
    in_largest_clique = coalesce(col("clique") == col("largest"), lit(False))

    def assign_grid_indices(axis: str) -> tuple[Column, Column]:
        clique_splits, other_splits = (
            ceil(col(f"{prefix}_{axis}") / side) for prefix in ("inner", "outer")
        )
        salt = pmod(
            xxhash64("node"),
            when(in_largest_clique, clique_splits).otherwise(other_splits),
        )
        num_targets = when(in_largest_clique, other_splits).otherwise(
            other_splits + clique_splits
        )
        return when(in_largest_clique, other_splits + salt).otherwise(
            salt
        ), _index_range(num_targets)

    (node_row, rows), (node_column, columns) = assign_grid_indices(
        "residents"
    ), assign_grid_indices("seekers")
    query_cells = transform(rows, lambda row: _cell_assignment(row, node_column, False))
    index_cells = transform(
        columns, lambda column: _cell_assignment(node_row, column, True)
    )
    node_cells = when(col("at_home"), concat(query_cells, index_cells)).otherwise(
        query_cells
    )
    # Force a sort-merge join: Spark estimates the exploded entries at the size of the nodes, and
    # would broadcast them based on that underestimate.
    bucket_counts = _count_bucket_members(entries).hint("merge")
    assignments = lookup_join(entries, bucket_counts, "bucket").select(
        "node", "bucket", inline(node_cells)
    )
    return _collect_cell_members(assignments, ["bucket", "row", "column"], payload)


def merge_cells(cells: DataFrame, payload: DataFrame) -> DataFrame:
    """Deduplicate cells by ``residents`` and ``seekers``, then join each node to its payload.

    ``buckets`` lists the source buckets. Near-duplicates collide in most hash tables, so merging
    their cells avoids shuffling the same payload once per table.
    """
    merged = cells.groupBy("residents", "seekers").agg(
        collect_list("bucket").alias("buckets")
    )
    assignments = merged.select(
        sort_array("buckets").alias("buckets"),
        array(col("residents")[0], col("seekers")[0]).alias("corner"),
        size("residents").alias("residents"),
        posexplode(concat("residents", "seekers")),
    ).selectExpr("buckets", "corner", "col AS node", "pos < residents AS resident")
    return _collect_cell_members(assignments, ["buckets", "corner"], payload)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first`` with the minimum ``first`` in its connected component."""
    components = connected_components(edges)
    connected_nodes = materialize(
        lookup_join(components, nodes.select("node", "first").hint("merge"), "node")
    )
    component_mins = connected_nodes.groupBy("component").agg(
        F.min("first").alias("least")
    )
    node_mins = lookup_join(connected_nodes, component_mins, "component").select(
        "node", "least"
    )
    first = coalesce("least", "first")
    return (
        lookup_join(nodes, node_mins, "node", "left")
        .withColumn("first", first)
        .drop("least")
    )


def _collect_cell_members(
    assignments: DataFrame, cell_keys: list[str], payload: DataFrame | None
) -> DataFrame:
    member = col("node")
    if payload is not None:
        assignments = lookup_join(assignments, payload, "node")
        member = struct(*payload.columns)
    return assignments.groupBy(cell_keys).agg(
        collect_list(when(col("resident"), member)).alias("residents"),
        collect_list(when(~col("resident"), member)).alias("seekers"),
    )


def _count_bucket_members(entries: DataFrame) -> DataFrame:
    """Count indexed and query nodes inside and outside each bucket's ``largest`` clique.

    Buckets with no indexed nodes or only one entry are dropped.
    """
    counts = F.count("*").alias("seekers"), count_if("at_home").alias("residents")
    bucket_counts = (
        entries.groupBy("bucket").agg(*counts).filter("residents > 0 AND seekers > 1")
    )
    clique_counts = (
        entries.filter("clique IS NOT NULL").groupBy("bucket", "clique").agg(*counts)
    )
    largest = F.max(struct("seekers", "residents", "clique")).alias("largest")
    bucket_counts = bucket_counts.join(
        clique_counts.groupBy("bucket").agg(largest).hint("merge"), "bucket", "left"
    )
    sizes = []
    for axis in ("residents", "seekers"):
        clique_size = zeroifnull(f"largest.{axis}")
        sizes += [
            clique_size.alias(f"inner_{axis}"),
            (col(axis) - clique_size).alias(f"outer_{axis}"),
        ]
    return bucket_counts.select(
        "bucket", col("largest.clique").alias("largest"), *sizes
    )


def _index_range(count: Column) -> Column:
    return array_remove(sequence(lit(0), count), count)


def _cell_assignment(row: Column, column: Column, is_indexed: bool) -> Column:
    return struct(
        row.alias("row"), column.alias("column"), lit(is_indexed).alias("resident")
    )
