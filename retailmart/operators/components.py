"""Connected components by iterative graph contraction.

In each step, every node merges into the node with the lowest hash among itself and its neighbours.
The hash changes between steps, so each step removes a constant fraction of the nodes and even a
long chain takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Alternate steps use the lowest ID instead, which contracts a star
centred on its lowest node in a single step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from retailmart.operators.joins import lookup_join
from retailmart.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node`` in a two-column edge list.

    The label is one of the component's node IDs and is deterministic across runs.
    """
    edges_df = materialize(_canonicalize_edges(edges_df, *edges_df.columns))
    contractions = []
    while not edges_df.isEmpty():
        mapping_df = _merge_targets(edges_df, step=len(contractions))
        contractions.append(mapping_df)
        remapped_df = lookup_join(edges_df, mapping_df.toDF("a", "new_a"), "a")
        remapped_df = lookup_join(remapped_df, mapping_df.toDF("b", "new_b"), "b")
        edges_df = materialize(_canonicalize_edges(remapped_df, "new_a", "new_b"))

    # Propagate labels in reverse so that each join is bounded by the node count at that step.
    labels_df = edges_df.toDF("node", "component")
    for mapping_df in reversed(contractions):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("target", "component"), "target", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels_df


def _canonicalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges ordered as ``a`` < ``b``, dropping self-loops."""
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return edges_df.select(*endpoints).filter("a < b").distinct()


def _merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    ranks = {
        name: xxhash64(lit(step), name) if step % 2 else lit(0) for name in ("a", "b")
    }
    endpoints = [
        struct(rank.alias("rank"), col(name).alias("id"))
        for name, rank in ranks.items()
    ]
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["id"].alias("target"))
    )
