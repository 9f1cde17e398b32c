"""Pack documents into token sequences using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned into groups of a few megabytes, which mixes sources and makes the
result independent of the input partitioning. Each group is tokenized and packed separately.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
)

from retailmart.llm import arrays
from retailmart.llm.bpe import Vocabulary
from retailmart.llm.columns import clean_text
from retailmart.llm.tasks import coalesce_batches, split_batches, prepare_session

# A group fills hundreds of windows, so padding from one partially filled window is negligible.
GROUP_BYTES = 4 << 20
# Per-document overhead added to the text size, so groups of empty documents are also bounded.
DOCUMENT_BYTES = 256

SEQUENCE_SCHEMA = (
    "sequence_id long, tokens binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int


Window = list[Piece]


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack every document's tokens exactly once into sequences of at most ``capacity`` tokens.

    Each row has a unique ``sequence_id``, its unpadded ``tokens`` as little-endian 32-bit integers,
    and its ``pieces``. A piece is ``length`` tokens from position ``start`` of a document with
    ``doc_tokens`` tokens, placed at ``offset`` in the sequence. ``end_id`` is appended to every
    document, so null or empty text yields only that token. Duplicate rows are packed separately,
    a null ``doc_id`` stays null, and other columns are ignored. See :func:`plan_windows` for how
    documents are split.
    """
    broadcast_vocab = prepare_session(docs.sparkSession).sparkContext.broadcast(
        vocabulary
    )
    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + DOCUMENT_BYTES)).first()[0]
    num_groups = math.ceil((total_bytes or 1) / group_bytes)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py()
        # A group spans multiple chunks only if it has a huge document or many duplicate rows.
        for chunk in coalesce_batches(batches, 3 * group_bytes):
            chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            encoded = [
                broadcast_vocab.value.encode(batch["text"])
                for batch in split_batches(chunk.to_batches())
            ]
            token_ids = pa.concat_arrays(encoded)
            end_offsets = np.cumsum(arrays.list_lengths(token_ids))
            tokens = np.insert(token_ids.flatten().to_numpy(), end_offsets, end_id)
            lengths = arrays.list_lengths(token_ids) + 1
            windows = plan_windows(lengths.tolist(), capacity, max_padding)
            sequence_ids = next_id + num_groups * np.arange(len(windows))
            next_id += num_groups * len(windows)
            yield _build_sequence_batch(
                sequence_ids, windows, chunk["doc_id"], tokens, lengths
            )

    bucketed_texts = texts.withColumn(
        "group", pmod(xxhash64("doc_id", "text"), lit(num_groups))
    )
    return bucketed_texts.groupBy("group").applyInArrow(pack_group, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack` to one row per piece, with its ``tokens`` and checksum.

    Concatenating the pieces of a ``sequence_id`` in ``offset`` order reconstructs that sequence.
    """

    def with_tokens(piece: Column) -> Column:
        start = (4 * piece.offset + 1).cast("int")
        length = (4 * piece.length).cast("int")
        return piece.withField("tokens", substring("tokens", start, length))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_tokens)))
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[Window]:
    """Assign documents of the given lengths to windows of at most ``capacity`` tokens.

    Long documents are first split into full windows. The remainders are balanced across the minimum
    number of windows, and that number is increased until none overflows. Pieces are split further
    to fill the largest gaps only if the unused fraction of capacity then exceeds ``max_padding``.
    """
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_windows = [[piece] for piece in pieces if piece.length == capacity]
    remainders = [piece for piece in pieces if piece.length < capacity]
    if not remainders:
        return full_windows

    num_windows = min_windows = math.ceil(_total_length(remainders) / capacity)
    while (
        max(map(_total_length, windows := balance_windows(remainders, num_windows)))
        > capacity
    ):
        num_windows += 1 + (num_windows - min_windows) // 4
    window_budget = int(sum(lengths) / capacity / (1 - max_padding)) - len(full_windows)
    return full_windows + _fill_gaps(windows, max(min_windows, window_budget), capacity)


def balance_windows(pieces: Sequence[Piece], num_windows: int) -> list[Window]:
    """Partition pieces into at most ``num_windows`` windows of nearly equal load.

    Each piece starts as its own partition, with all other windows empty. The two partitions with
    the largest spread between maximum and minimum load are merged by pairing their windows in
    opposite load order, and this repeats until one partition remains. A partition is a heap of its
    non-empty windows, so a merge takes time proportional to the smaller partition.
    """
    partitions = sorted((-p.length, p, p.length, [(p.length, [p])]) for p in pieces)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        overlap = range(len(windows) + len(other_windows) - num_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = reversed([heapq.heappop(other_windows) for _ in overlap])
        merged = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(ascending, descending)]
        for window in other_windows + merged:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return [window for _, window in partitions[0][-1]]


def _fill_gaps(windows: list[Window], num_windows: int, capacity: int) -> list[Window]:
    """Keep the ``num_windows`` fullest windows and split the remaining pieces across their gaps."""
    windows = sorted(windows, key=_total_length, reverse=True)
    unassigned = [piece for window in windows[num_windows:] for piece in window]
    for window in reversed(windows[:num_windows]):
        gap = capacity - _total_length(window)
        while gap and unassigned:
            doc_index, start, length = unassigned.pop()
            window.append(Piece(doc_index, start, min(gap, length)))
            if length > gap:
                unassigned.append(Piece(doc_index, start + gap, length - gap))
            gap -= window[-1].length
    return windows[:num_windows]


def _total_length(pieces: Iterable[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _build_sequence_batch(
    sequence_ids: np.ndarray,
    windows: list[Window],
    doc_ids: pa.ChunkedArray,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
) -> pa.RecordBatch:
    piece_counts = np.array([len(window) for window in windows])
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T
    source_offsets = np.repeat(
        arrays.segment_offsets(doc_lengths)[doc_indices] + starts, lengths
    )
    packed = tokens[source_offsets + arrays.segment_positions(lengths)].astype("<u4")
    sequence_offsets = arrays.segment_offsets(
        arrays.segment_sums(lengths, piece_counts)
    )
    pieces = {
        "doc_id": doc_ids.combine_chunks().take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "offset": arrays.segment_offsets(lengths)[:-1]
        - np.repeat(sequence_offsets[:-1], piece_counts),
    }
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "tokens": arrays.from_bytes(packed, 4 * sequence_offsets).cast(pa.binary()),
            "pieces": arrays.to_lists(
                pa.record_batch(pieces).to_struct_array(), piece_counts
            ),
        }
    )
