"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ by at most d bits, at least one of their m segments differs by at most
d // m bits. Each segment is therefore indexed separately, each fingerprint probes the buckets
within that Hamming radius, and candidate pairs are verified against the full Hamming distance
(Norouzi, Punjani and Fleet, 2012). The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from retailmart.llm import arrays
from retailmart.llm.bloom import split_by_keys
from retailmart.llm.columns import document_key, pack_keyed_rows, clean_text
from retailmart.llm.neighbours import (
    CELL_SIDE,
    build_candidate_cells,
    find_component_roots,
    with_components,
)
from retailmart.llm.tasks import with_computed_columns
from retailmart.operators.joins import lookup_join
from retailmart.storage.scratch import materialize

SEED = 42
# Number of shingles hashed per block, regardless of text length.
SHINGLE_BLOCK = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text``.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates.
    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces. Shorter texts form
    a single shingle. Texts that are null or contain no words get fingerprint 0.
    """
    return with_computed_columns(
        docs,
        clean_text("text"),
        lambda texts: [_simhash(texts, shingle_words)],
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``representative``.
    Fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the component (nulls last), and ``representative`` is
    that row's document key. Duplicate rows share a fingerprint and therefore a group, as do texts
    with no words. Other input columns are ignored. ``segments`` and ``cell_side`` only affect
    performance.
    """
    hashed_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    hashed_df = materialize(
        hashed_df.select("doc_id", document_key().alias("key"), "fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "key")
    nodes = hashed_df.groupBy(col("fingerprint").alias("node")).agg(
        F.min(sort_key).alias("first")
    )

    def verify_candidates(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_links(batch, max_distance) for batch in cells)

    probes = nodes.select(
        "node", *_lsh_buckets(col("node"), segments, max_distance // segments)
    )
    probes = probes.withColumn("clique", lit(None).cast("int"))
    edges = build_candidate_cells(probes, None, cell_side).mapInArrow(
        verify_candidates, "node long, root long"
    )
    groups = with_components(nodes, edges).withColumnRenamed("node", "fingerprint")
    # Avoid a broadcast: one row per document needs far more driver memory than the Parquet size
    # suggests.
    return lookup_join(hashed_df, groups.hint("merge"), "fingerprint").select(
        "doc_id",
        "key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("first.key").alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Rows with identical id and text are deduplicated. Almost
    all rows in singleton groups bypass the shuffle.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    groups = materialize(groups.select("key", "representative"))
    duplicate_groups = groups.groupBy("representative").count().filter("count > 1")
    members = lookup_join(groups, duplicate_groups, "representative")
    keep_flags = materialize(
        members.selectExpr("key", "key = representative AS stays").distinct()
    )

    candidates_df, unmatched_df = split_by_keys(pack_keyed_rows(docs), keep_flags)
    retained_df = lookup_join(candidates_df, keep_flags, "key", "left").filter(
        "stays IS NOT FALSE"
    )
    key_window = Window.partitionBy("key").orderBy(F.hash(col("row").cast("string")))
    deduped_df = retained_df.withColumn("copy", row_number().over(key_window)).filter(
        "copy = 1"
    )
    return deduped_df.select("row.*").union(unmatched_df.select("row.*"))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = arrays.split_words(texts)
    joined, offsets = arrays.join_words(words)
    joined = joined.lower()
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    doc_idx = arrays.segment_ids(shingle_counts)
    first_words = arrays.segment_offsets(word_counts)[
        doc_idx
    ] + arrays.segment_positions(shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.minimum(word_counts, shingle_words)[doc_idx]] - 1

    hashes = np.empty(len(doc_idx), "<u8")
    for block_start in range(0, len(hashes), SHINGLE_BLOCK):
        block = slice(block_start, block_start + SHINGLE_BLOCK)
        spans = zip(starts[block].tolist(), ends[block].tolist())
        hashes[block] = [
            xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans
        ]

    # A histogram per byte takes one eighth as many steps as counting each bit separately.
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def _lsh_buckets(fingerprint: Column, segments: int, radius: int) -> list[Column]:
    """Return a fingerprint's index buckets (``homes``) and probe buckets (``visits``).

    A bucket id is the hash of a segment's offset and bits. For two values within the Hamming
    radius, only the larger needs to probe the other's bucket.
    """
    index_buckets, probe_buckets = [], []
    for low, high in pairwise(
        64 * segment // segments for segment in range(segments + 1)
    ):
        value = fingerprint.bitwiseAND(_bitmask(range(low, high)))
        index_buckets.append(xxhash64(lit(low), value))
        for distance in range(1, radius + 1):
            for flipped_bits in combinations(range(low, high), distance):
                neighbour = value.bitwiseXOR(_bitmask(flipped_bits))
                probe_buckets.append(
                    when(neighbour < value, xxhash64(lit(low), neighbour))
                )
    probe_array = array_compact(array(*probe_buckets).cast("array<long>"))
    return [array(*index_buckets).alias("homes"), probe_array.alias("visits")]


def _bitmask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask with only the given bit positions set."""
    return sum(
        -(1 << 63) if position == 63 else 1 << position for position in positions
    )


def _find_links(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    edges = [np.empty((2, 0), np.int64)]
    for indexed, probes in zip(cells["residents"], cells["seekers"]):
        indexed = indexed.values.to_numpy()
        probes = probes.values.to_numpy()
        distances = np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64))
        left_idx, right_idx = np.nonzero((distances > 0) & (distances <= max_distance))
        if len(left_idx):
            edges.append(
                np.array(find_component_roots(indexed[left_idx], probes[right_idx]))
            )
    return pa.record_batch(list(np.hstack(edges)), ["node", "root"])
