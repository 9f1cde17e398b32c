import random
from itertools import product

import numpy as np
import pytest
import xxhash

from retailmart.llm import simhash
from retailmart.llm.neighbours import build_candidate_cells, find_component_roots
from retailmart.operators.frames import create_local_frame
from retailmart.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    reference_connected_components,
    get_query_plan,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import values


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def make_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by one word, so fingerprints form chains."""
    rng = random.Random(seed)
    words = prose(seed, 250).split()
    for step in range(count):
        words[rng.randrange(len(words))] = f"changed{step}"
        yield " ".join(words)


@pytest.mark.parametrize("segments, cell_side", [(2, 3), (4, 512)])
def test_near_duplicate_groups_match_brute_force(spark, segments, cell_side):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tB  C\nD",
        "É b c",
        "é b c",
        prose(0, 70_000),
    ]
    texts += [
        *make_near_duplicate_chain(1, 60),
        *make_near_duplicate_chain(2, 40),
        *[prose(3)] * 5,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    expected = reference_connected_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "component_id", "node"
    )

    rows = collect_sorted(
        simhash.find_near_duplicate_groups(docs, segments=segments, cell_side=cell_side)
    )

    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == expected
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 3
        for n, root in enumerate(expected)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, 0),
        (5, 0),
        (3, 0),
        (7, 1),
        (7, 1),
        (7, 2),
        (None, 3),
        (None, 3),
        (None, 4),
    ]
    docs = make_documents(
        spark, [prose(seed) for _, seed in rows], ids=[id_ for id_, _ in rows]
    )
    docs = with_conflicting_columns(docs, "representative", "copy")

    deduplicated_df = simhash.drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    expected = [(3, 0), (7, 1), (7, 2), (None, 3), (None, 4)]
    assert values(deduplicated_df, "text", "doc_id") == sorted(
        (prose(seed), id_) for id_, seed in expected
    )


def test_full_fingerprint_table_is_not_broadcast(spark, capsys):
    docs = make_documents(spark, [*make_near_duplicate_chain(1, 10), prose(2)])

    plan = get_query_plan(simhash.find_near_duplicate_groups(docs), capsys)

    assert (
        "SortMergeJoin [fingerprint" in plan
        and "BroadcastHashJoin [fingerprint" not in plan
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "clique", [range(0), range(20, 140), range(100), range(150)], ids=len
)
def test_skewed_bucket_splits_into_small_cells_covering_each_non_clique_pair_once(
    spark, clique
):
    rows = [
        (n, 7 if n in clique else None, [n // 100 * n], [-(n < 100)])
        for n in range(150)
    ]
    nodes = create_local_frame(
        spark, "node long, clique int, homes array<long>, visits array<long>", rows
    )

    cells = build_candidate_cells(nodes, None, side=10).collect()

    candidate_pairs = [
        (left, right)
        for cell in cells
        for left in cell.residents
        for right in cell.seekers
    ]
    all_pairs = product(range(100), range(150))
    assert sorted(candidate_pairs) == [
        pair for pair in all_pairs if not all(node in clique for node in pair)
    ]
    assert all(len(cell.residents) + len(cell.seekers) < 45 for cell in cells)


def test_bucket_entries_from_small_materialized_table_are_not_broadcast(spark, capsys):
    nodes = materialize(
        spark.range(100).selectExpr("id AS node", "int(id % 3) AS clique")
    )
    probes_df = nodes.selectExpr(
        "*", "array(node) AS homes", "sequence(node, node + 999) AS visits"
    )

    assert "Broadcast" not in get_query_plan(
        build_candidate_cells(probes_df, None, side=10), capsys
    )


def test_component_root_is_minimum_node_id():
    edges = np.random.default_rng(0).integers(0, 200, (2, 150))
    pairs = set(zip(*edges.tolist()))

    nodes, roots = find_component_roots(*edges)

    expected = reference_connected_components(
        200, lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert roots.tolist() == [expected[node] for node in nodes]
