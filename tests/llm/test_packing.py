import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm.packing import Piece, plan_windows, balance_windows, pack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    prose,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 1


def window_loads(windows):
    return sorted(sum(piece.length for piece in window) for window in windows)


def reference_differencing_loads(sizes, num_windows):
    """Compute window loads with a naive multiway Karmarkar-Karp differencing implementation."""
    partitions = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda partition: partition[-1] - partition[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_balance_windows_matches_multiway_differencing(count):
    sizes = random.Random(count).sample(range(1, 10**9), 40)

    windows = balance_windows(
        [Piece(n, 0, size) for n, size in enumerate(sizes)], count
    )

    assert window_loads(windows) == reference_differencing_loads(sizes, count)


def test_window_count_increases_until_no_window_exceeds_capacity():
    assert window_loads(plan_windows([6, 6, 6], capacity=10, max_padding=0.9)) == [
        6,
        6,
        6,
    ]
    assert window_loads(plan_windows([6, 6, 6], capacity=10, max_padding=0.1)) == [
        8,
        10,
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, 150), max_size=60),
    max_padding=st.sampled_from([0, 0.05]),
)
def test_every_token_is_packed_exactly_once_and_padding_is_bounded(
    lengths, max_padding
):
    windows = plan_windows(lengths, 64, max_padding)

    packed_positions = [
        (d, t) for w in windows for d, start, n in w for t in range(start, start + n)
    ]
    assert sorted(packed_positions) == [
        (d, t) for d, length in enumerate(lengths) for t in range(length)
    ]
    assert all(0 < load <= 64 for load in window_loads(windows))
    assert 64 * len(windows) - sum(lengths) <= max(63, max_padding * 64 * len(windows))


def test_packed_sequences_reconstruct_documents_regardless_of_partitioning(
    spark, vocabulary, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 5 * n) for n in range(60)), prose(0, 20_000)]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "group", "sequence_id", "tokens"
    )
    options = {"end_id": EOS_TOKEN_ID, "capacity": 256, "group_bytes": 100_000}

    sequences = collect_sorted(pack(docs_df, vocabulary, **options), "sequence_id")

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = tokens[piece.offset : offset]
        assert offset == len(tokens) <= 256
    for doc_id, text in enumerate(texts):
        reconstructed = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert reconstructed == [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert (
        collect_sorted(
            pack(docs_df.repartition(5), vocabulary, **options), "sequence_id"
        )
        == sequences
    )


def test_large_group_of_duplicate_rows_is_packed_in_chunks(
    spark, vocabulary, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs_df = make_documents(spark, ["one two three"] * 400, ids=[None] * 400)

    sequences = pack(
        docs_df, vocabulary, EOS_TOKEN_ID, capacity=16, group_bytes=500
    ).collect()

    assert sum(len(sequence.tokens) for sequence in sequences) == 400 * 4 * 4
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_table(spark, vocabulary):
    assert pack(make_documents(spark, []), vocabulary, EOS_TOKEN_ID).collect() == []
