"""NumPy and Arrow helpers for executor-side code.

Ragged arrays, such as the words in a batch of documents, are represented as one flat array plus
the ``lengths`` of its segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``chunk_size``, excluding the last item."""
    boundaries = np.flatnonzero(np.diff(segment_offsets(sizes)[:-1] // chunk_size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 generator's step and output function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def segment_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte segment, deterministic across processes."""
    factors = splitmix64(np.arange(lengths.max(initial=0)))
    sums = segment_sums(factors[segment_positions(lengths)] * data, lengths)
    return splitmix64(sums + lengths.astype(np.uint64))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and each string's byte length. Input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets in ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return words.filter(non_empty), segment_sums(
        non_empty, list_lengths(word_lists), np.int64
    )


def join_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join words with spaces and return the bytes and word offsets.

    The slice ``offsets[a] : offsets[b] - 1`` covers words ``a`` through ``b - 1``.
    """
    joined = pc.binary_join(
        to_lists(words.cast(pa.binary()), np.array([len(words)])), b" "
    )
    return joined[0].as_py(), segment_offsets(byte_lengths(words) + 1)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
