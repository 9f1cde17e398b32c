"""Near-duplicate vector detection: cross-polytope LSH candidates, verified by exact cosine similarity.

Each vector probes tens of buckets, and in a large table none of them is empty. To limit shuffle
size, only a 32-byte sketch is sent to each bucket, and the full vector is sent only where a similar
sketch is found. Links are then counted and reduced to star graphs within each candidate cell, which
pairs indexed nodes (``residents``) with query nodes (``seekers``).

Identical vectors are deduplicated before the search. Large groups of near-duplicates skip pairwise
comparison: by the triangle inequality, vectors within half the threshold angle of one centroid are
all linked, so they are counted as a clique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from retailmart.llm import arrays
from retailmart.llm.cross_polytope import SKETCH_WORDS, CrossPolytopeLSH, sketch_radius
from retailmart.llm.neighbours import (
    CELL_SIDE,
    build_candidate_cells,
    find_component_roots,
    merge_cells,
    with_components,
)
from retailmart.llm.tasks import with_computed_columns
from retailmart.operators.joins import lookup_join
from retailmart.storage.scratch import materialize

# Cliques are built from the largest buckets, using a small sample of each to compute a centroid.
MAX_CLIQUES = 512
VECTORS_PER_CENTRE = 16
# Cells with at most this many candidate pairs are verified pair by pair; larger ones as a block.
SMALL_PAIR_COUNT = 16


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: CrossPolytopeLSH = CrossPolytopeLSH(),
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their ``embedding`` values collide in ``index`` and their double-precision
    cosine similarity is at least ``min_cosine``. ``n_links`` counts the other rows linked to a row,
    ``component_id`` is the minimum id in its connected component, and ``kept`` flags rows with that id.

    Vectors that are null, zero, or contain a null or non-finite value have no links, and vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. A row with a null
    id counts as a link but is not kept. Other columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    keyed_df = embeddings.select(
        "vec_id", vector, when(is_valid, digest).alias("digest")
    )

    nodes = _build_hashed_nodes(keyed_df.filter("digest IS NOT NULL"), index)
    nodes = _with_cliques(
        nodes, _find_bucket_centroids(nodes, cell_side // 4), min_cosine
    )
    sketches = nodes.select("node", "clique", "sketch")
    vectors = nodes.select(*sketches.columns, "copies", "embedding", "homes", "visits")
    radius = sketch_radius(min_cosine)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_filter_cells_by_sketch(batch, radius) for batch in batches)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_find_links(batch, min_cosine, radius, index) for batch in batches)

    cells = build_candidate_cells(nodes, sketches, cell_side)
    cells = cells.mapInArrow(
        filter_candidates, "bucket long, residents array<long>, seekers array<long>"
    )
    cells = merge_cells(cells, vectors)
    verified = cells.mapInArrow(verify_candidates, "node long, root long, links long")
    links = materialize(verified.union(_clique_links(nodes)))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(
        nodes.select("node", "digest", "copies", "first"), links.drop("links")
    )
    joined_df = lookup_join(
        keyed_df, lookup_join(components, degrees, "node", "left"), "digest", "left"
    )
    component_id = coalesce("first", "vec_id")
    return joined_df.select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _build_hashed_nodes(valid_df: DataFrame, index: CrossPolytopeLSH) -> DataFrame:
    """Return one row per distinct vector, with a unique ``node`` id, its LSH buckets and its sketch."""

    def hash_vectors(vectors: pa.Array) -> list[pa.Array]:
        keys = np.empty((len(vectors), index.tables, index.probes), np.int64)
        sketches = np.empty((len(vectors), SKETCH_WORDS), np.int64)
        for mask, matrix in _group_by_dimension(vectors):
            scaled = _rescale(matrix)
            keys[mask], sketches[mask] = index.buckets(scaled), index.sketches(scaled)
        outputs = keys[:, :, :1], keys[:, :, 1:], sketches
        return [
            arrays.to_lists(output.ravel(), np.full(len(output), output[0].size))
            for output in outputs
        ]

    nodes = valid_df.groupBy("digest", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    schema = "homes array<long>, visits array<long>, sketch array<long>"
    nodes = with_computed_columns(nodes, col("embedding"), hash_vectors, schema)
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _find_bucket_centroids(nodes: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Estimate centroids for the first hash table's largest buckets with over ``size_threshold`` nodes."""
    bucketed_df = nodes.select(col("homes")[0].alias("bucket"), "digest", "embedding")
    bucket_sizes = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > size_threshold)
    )
    largest_buckets = broadcast(
        bucket_sizes.orderBy(desc("count"), "bucket").limit(MAX_CLIQUES)
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("digest"))
    samples = (
        bucketed_df.join(largest_buckets, "bucket")
        .withColumn("turn", row_number)
        .filter(col("turn") <= VECTORS_PER_CENTRE)
        .groupBy("bucket", "count")
        .agg(sort_array(collect_list("embedding")).alias("vectors"))
        .toArrow()
        .sort_by([("count", "descending"), ("bucket", "ascending")])
    )
    return [
        _l2_normalize(np.array(vectors.as_py())).mean(axis=0)
        for vectors in samples["vectors"]
    ]


def _with_cliques(
    nodes: DataFrame, centroids: list[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add ``clique``: the index of the first centroid safely within half the threshold angle, or null."""
    if not centroids:
        return nodes.withColumn("clique", lit(None).cast("int"))
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)
    threshold = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign_cliques(vectors: pa.Array) -> list[pa.Array]:
        clique_ids = np.full(len(vectors), -1)
        for mask, matrix in _group_by_dimension(vectors):
            candidates = [
                i
                for i, centroid in enumerate(centroids_bc.value)
                if len(centroid) == matrix.shape[1]
            ]
            if candidates:
                is_near = (
                    _l2_normalize(matrix)
                    @ _l2_normalize(
                        np.array([centroids_bc.value[i] for i in candidates])
                    ).T
                    > threshold
                )
                clique_ids[mask] = np.where(
                    is_near.any(axis=1), np.take(candidates, is_near.argmax(axis=1)), -1
                )
        return [pa.array(clique_ids, mask=clique_ids < 0)]

    return materialize(
        with_computed_columns(nodes, col("embedding"), assign_cliques, "clique int")
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter("clique IS NOT NULL")
    agg_exprs = F.min("node").alias("root"), F.sum("copies").alias("size")
    cliques = lookup_join(members, members.groupBy("clique").agg(*agg_exprs), "clique")
    return cliques.selectExpr("node", "root", "size - copies AS links")


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a matrix of the matching vectors for each distinct dimension."""
    dims = arrays.list_lengths(vectors)
    for dim in np.unique(dims).tolist():
        mask = dims == dim
        yield mask, vectors.filter(mask).flatten().to_numpy().reshape(-1, dim)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class _SketchBatch(NamedTuple):
    nodes: np.ndarray
    # Group id shared by nodes in the same clique, and unique for every other node.
    settled: np.ndarray
    sketches: np.ndarray


class _VectorBatch(NamedTuple):
    sketched: _SketchBatch
    copies: np.ndarray
    vectors: np.ndarray
    buckets: np.ndarray


def _bounds(lists: pa.Array) -> Iterator[tuple[int, int]]:
    return pairwise(arrays.segment_offsets(arrays.list_lengths(lists)).tolist())


def _iter_sketch_batches(node_lists: pa.Array) -> Iterator[_SketchBatch]:
    """Yield one sketch batch per cell from the ``residents`` or ``seekers`` column."""
    nodes, cliques, sketches, *_ = node_lists.flatten().flatten()
    nodes = nodes.to_numpy()
    group_ids = np.where(cliques.is_valid(), ~cliques.fill_null(0).to_numpy(), nodes)
    sketches = sketches.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
    for start, end in _bounds(node_lists):
        yield _SketchBatch(nodes[start:end], group_ids[start:end], sketches[start:end])


def _iter_vector_batches(
    node_lists: pa.Array, index: CrossPolytopeLSH
) -> Iterator[_VectorBatch]:
    """Yield one vector batch per cell from the ``residents`` or ``seekers`` column."""
    *_, copies, vectors, home_keys, probe_keys = node_lists.flatten().flatten()
    shape = len(copies), index.tables
    home_keys = home_keys.flatten().to_numpy().reshape(*shape, 1)
    buckets = np.dstack(
        [home_keys, probe_keys.flatten().to_numpy().reshape(*shape, index.probes - 1)]
    )
    copies = copies.to_numpy()
    values = vectors.flatten().to_numpy()
    value_offsets = arrays.segment_offsets(arrays.list_lengths(vectors))
    for sketch_batch, (start, end) in zip(
        _iter_sketch_batches(node_lists), _bounds(node_lists)
    ):
        cell_vectors = values[value_offsets[start] : value_offsets[end]].reshape(
            end - start, -1
        )
        yield _VectorBatch(
            sketch_batch, copies[start:end], cell_vectors, buckets[start:end]
        )


def _candidate_pair_mask(
    indexed: _SketchBatch, queries: _SketchBatch, radius: int
) -> np.ndarray:
    """Return an ``[indexed, query]`` mask of pairs within the Hamming radius, except self and same-clique pairs."""
    distances = np.zeros((len(indexed.nodes), len(queries.nodes)), np.int16)
    for indexed_words, query_words in zip(indexed.sketches.T, queries.sketches.T):
        distances += np.bitwise_count(indexed_words[:, None] ^ query_words)
    return (distances <= radius) & (indexed.settled[:, None] != queries.settled)


def _filter_cells_by_sketch(cells: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Filter each cell to the nodes whose sketch is within ``radius`` of one on the other side."""
    filtered_cells = []
    sides = _iter_sketch_batches(cells["residents"]), _iter_sketch_batches(
        cells["seekers"]
    )
    for bucket, indexed, queries in zip(cells["bucket"].to_pylist(), *sides):
        is_candidate = _candidate_pair_mask(indexed, queries, radius)
        if np.count_nonzero(is_candidate) > SMALL_PAIR_COUNT:
            blocks = [(is_candidate.any(axis=1), is_candidate.any(axis=0))]
        else:
            blocks = np.argwhere(is_candidate)[:, :, None]
        filtered_cells += [
            (bucket, indexed.nodes[rows], queries.nodes[cols]) for rows, cols in blocks
        ]
    side_type = pa.list_(pa.int64())
    cell_type = pa.struct(
        {"bucket": pa.int64(), "residents": side_type, "seekers": side_type}
    )
    return pa.RecordBatch.from_struct_array(pa.array(filtered_cells, cell_type))


def _find_links(
    cells: pa.RecordBatch, min_cosine: float, radius: int, index: CrossPolytopeLSH
) -> pa.RecordBatch:
    """Return each linked node's component root and number of linked rows, computed per cell."""
    results = [np.empty((3, 0), np.int64)]
    sides = _iter_vector_batches(cells["residents"], index), _iter_vector_batches(
        cells["seekers"], index
    )
    for buckets, indexed, queries in zip(cells["buckets"].to_pylist(), *sides):
        left = _rescale(indexed.vectors)
        right = _rescale(queries.vectors)
        norms = np.sqrt(
            np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
        )
        is_match = left @ right.T / norms >= min_cosine
        # Reapply the sketch filter so the result does not depend on how the cells were split.
        is_match &= _candidate_pair_mask(indexed.sketched, queries.sketched, radius)
        if is_match.any():
            left_idx, right_idx = _deduplicate_pairs(
                buckets, indexed, queries, np.argwhere(is_match).T
            )
            endpoints = (
                indexed.sketched.nodes[left_idx],
                queries.sketched.nodes[right_idx],
            )
            nodes, roots = find_component_roots(*endpoints)
            weights = np.concatenate(
                [queries.copies[right_idx], indexed.copies[left_idx]]
            )
            degrees = np.bincount(
                np.searchsorted(nodes, np.concatenate(endpoints)), weights, len(nodes)
            )
            results.append(np.array([nodes, roots, degrees.astype(np.int64)]))
    return pa.record_batch(list(np.hstack(results)), ["node", "root", "links"])


def _deduplicate_pairs(
    buckets: list[int], indexed: _VectorBatch, queries: _VectorBatch, pairs: np.ndarray
) -> np.ndarray:
    """Keep only the pairs assigned to ``buckets``, so each pair is counted once across all buckets.

    A pair is assigned to the first table in which either node probes the other's home bucket. If
    both do, it is assigned to the home bucket of the node with the lower id.
    """
    assigned_pairs = []
    for table in range(indexed.buckets.shape[1]):
        left_idx, right_idx = pairs
        left_keys = indexed.buckets[left_idx, table]
        right_keys = queries.buckets[right_idx, table]
        left_probed = (right_keys == left_keys[:, :1]).any(axis=1)
        right_probed = (left_keys == right_keys[:, :1]).any(axis=1)
        is_lower = indexed.sketched.nodes[left_idx] < queries.sketched.nodes[right_idx]
        assigned_pairs.append(
            pairs[
                :,
                (left_keys[:, :1] == buckets).any(axis=1) & (is_lower | ~right_probed),
            ]
        )
        pairs = pairs[:, ~(left_probed | right_probed)]
        if not pairs.size:
            break
    return np.hstack(assigned_pairs)
