import math

import numpy as np
import pytest

from retailmart.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    sketch_radius,
)
from retailmart.llm.embedding_dedup import find_near_duplicate_vectors
from retailmart.operators.frames import create_local_frame
from tests.llm.support import (
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, values
from tests.support.shuffles import measure_shuffle_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]

    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("length", [8, 64, 300])
def test_recall_at_threshold_is_high_and_improved_by_multiprobe(length):
    rng = np.random.default_rng(length)
    vectors = l2_normalize(rng.normal(size=(600, length)))
    buckets, rotated_buckets = map(
        CrossPolytopeLSH().buckets, (vectors, rotate_to_cosine(rng, vectors, 0.95))
    )

    collisions = (buckets[:, :, :1] == rotated_buckets) | (
        rotated_buckets[:, :, :1] == buckets
    )

    assert collisions.any(axis=(1, 2)).mean() > 0.99
    assert collisions.any(axis=2).mean() > 1.5 * collisions[:, :, 0].mean()


@pytest.mark.parametrize("length", [2, 8, 64, 300])
def test_sketch_filter_accepts_similar_and_rejects_dissimilar_vectors(length):
    rng = np.random.default_rng(length)
    vectors = np.vstack([l2_normalize(rng.normal(size=(3000, length))), np.eye(length)])

    def compute_pass_rate(cosine):
        sketches, rotated_sketches = map(
            CrossPolytopeLSH().sketches,
            (vectors, rotate_to_cosine(rng, vectors, cosine)),
        )
        hamming_distances = np.bitwise_count(
            (sketches ^ rotated_sketches).view(np.uint64)
        ).sum(axis=1)
        return (hamming_distances <= sketch_radius(0.95)).mean()

    assert compute_pass_rate(0.95) == 1
    assert compute_pass_rate(0.5) < 0.001


def test_bucket_collisions_between_unrelated_vectors_do_not_affect_links(spark):
    rng = np.random.default_rng(3)
    unrelated = l2_normalize(rng.normal(size=(500, 64)))
    vectors = np.vstack([unrelated, rotate_to_cosine(rng, unrelated[:50], 0.96)])
    embeddings_df = create_local_frame(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )

    result_df = find_near_duplicate_vectors(
        embeddings_df, index=CrossPolytopeLSH(hashes=1)
    )

    assert_same_rows(
        result_df, [(n, int(n % 500 < 50), n % 500, n < 500) for n in range(550)]
    )


@pytest.mark.parametrize("cell_side", [7, 512])
def test_links_and_components_match_brute_force(spark, cell_side):
    rng = np.random.default_rng(1)
    unrelated = l2_normalize(rng.normal(size=(60, 48)))
    chain = [unrelated[0]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    cluster = np.vstack(
        [
            rotate_to_cosine(rng, np.tile(unrelated[1], (40, 1)), c)
            for c in (0.999, 0.988, 0.975)
        ]
    )
    near_threshold = rotate_to_cosine(rng, unrelated[2:12], 0.950001), rotate_to_cosine(
        rng, unrelated[12:22], 0.949999
    )
    duplicates = cluster[:9], 3 * cluster[:3]
    vectors = rng.permutation(
        np.vstack([unrelated, chain, cluster, *duplicates, *near_threshold])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    embeddings_df = create_local_frame(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )

    result_df = find_near_duplicate_vectors(
        embeddings_df, index=CrossPolytopeLSH(tables=16), cell_side=cell_side
    )

    component_ids = reference_connected_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]
    assert list(map(tuple, collect_sorted(result_df, "vec_id"))) == expected


def test_shuffle_rows_scale_linearly_with_near_duplicate_cluster_size(spark):
    rng, shuffle_rows = np.random.default_rng(2), {}
    centre = l2_normalize(rng.normal(size=16))
    for size in (100, 400):
        cluster = rotate_to_cosine(rng, np.tile(centre, (size, 1)), 0.996)
        embeddings_df = create_local_frame(
            spark, EMBEDDINGS_SCHEMA, list(enumerate(cluster.tolist()))
        )

        def run_search():
            result_df = find_near_duplicate_vectors(embeddings_df, cell_side=8)
            assert set(values(result_df, "n_links", "component_id")) == {(size - 1, 0)}

        shuffle_rows[size] = measure_shuffle_rows(spark, run_search)

    assert shuffle_rows[400] < 4.5 * shuffle_rows[100]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 0.0]), (21, [1e-300, 0.0]), (22, [1.0, 0.0, 0.0])]
    rows += [(30, [0.0, 1.0]), (30, [0.0, 1.0]), (None, [0.0, 2.0]), (31, [0.0, -1.0])]
    embeddings_df = with_conflicting_columns(
        create_local_frame(spark, EMBEDDINGS_SCHEMA, rows), "node", "digest", "kept"
    )

    expected = [(n, 0, n, True) for n in (*range(12), 22, 31)] + [(30, 2, 30, True)] * 2
    expected += [(20, 1, 20, True), (21, 1, 20, False), (None, 2, 30, False)]
    assert_same_rows(find_near_duplicate_vectors(embeddings_df), expected)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_frame(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )
