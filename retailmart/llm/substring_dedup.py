"""Exact substring deduplication across a corpus using super-k-mer partitioning.

A window's minimiser is the smallest hash of its short word n-grams, so identical windows have the
same minimiser and go to the same bucket. Consecutive windows usually share a minimiser, and each
such run is shuffled as one string. The shuffle is therefore about three times the text size rather
than one copy per window. Within a bucket, windows are counted by sorting on their words. Hashes
are only used for partitioning, so the counts are exact.

Skew is mitigated in two ways. Strings are deduplicated both before and after the shuffle, and
windows whose minimiser is a hot key are partitioned by their own hash instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, struct, when

from retailmart.llm import arrays
from retailmart.llm.bloom import split_by_keys
from retailmart.llm.columns import (
    document_key,
    pack_keyed_rows,
    clean_text,
    unpack_rows,
)
from retailmart.llm.tasks import split_batches, prepare_session, with_computed_columns
from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.session import get_shuffle_partitions
from retailmart.storage.scratch import materialize

MINIMISER_WORDS = 4
# Sorting a bucket of this many windows takes about 100 MB.
BUCKET_WINDOWS = 400_000
# Maximum windows per run, and the byte budget for the strings packed in one batch.
RUN_WINDOWS = 1024
PACKED_BYTES = 16 << 20
# Maximum number of minimisers broadcast as hot keys; those with the most windows take priority.
MAX_HOT_KEYS = 1 << 20

# Run metadata: document key, start position, window count and a known-duplicate flag.
RUN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("hash", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("copied", "?"),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove all words in repeated windows from ``text``, and add ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words. It is repeated if the same sequence occurs at any
    other position in the input, including in the same document. Every occurrence is removed, so
    duplicate rows lose all their words unless they are shorter than a window. Texts with nothing
    to remove, including nulls, are unchanged; otherwise each remaining word keeps its trailing
    whitespace. ``doc_id`` may be null or non-unique. Existing ``n_words`` and ``n_removed``
    columns are replaced, and other columns pass through.
    """
    spark = prepare_session(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), clean_text("text").alias("text"))
    partitioner = spark.sparkContext.broadcast(
        WindowPartitioner(window).fitted(texts, bucket_windows)
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from partitioner.value.parcels(batch)

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeated_spans(batches, window, 2 * bucket_windows)

    spans = materialize(
        texts.mapInArrow(partition_runs, "bucket long, runs binary, strings binary")
        .groupBy("bucket")
        .applyInArrow(find_bucket_spans, "id long, hash long, start int, end int")
        .groupBy(struct("id", "hash").alias("key"))
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    candidates_df, unmatched_df = split_by_keys(pack_keyed_rows(docs), spans)
    df = union_all([lookup_join(candidates_df, spans, "key", "left"), unmatched_df])
    text_with_spans = struct(clean_text("row.text").alias("text"), "spans")
    df = with_computed_columns(
        df, text_with_spans, _remove_spans, "rest string, n_words long, n_removed long"
    )
    count_cols = {name: col(name) for name in ("n_words", "n_removed")}
    return unpack_rows(df, {"text": coalesce("rest", "row.text"), **count_cols})


@dataclass(frozen=True, eq=False)
class WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    window: int
    buckets: int = 1
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def fitted(self, texts: DataFrame, bucket_windows: int) -> WindowPartitioner:
        """Return a copy with the bucket count and hot keys set from per-minimiser window counts."""

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                for keys, runs, strings in self._packed(batch):
                    has_text = arrays.byte_lengths(strings) > 0
                    yield pa.record_batch(
                        [keys[has_text], runs["windows"][has_text]], ["key", "windows"]
                    )

        window_sum = F.sum("windows").alias("windows")
        key_counts = (
            texts.mapInArrow(count_windows, "key long, windows int")
            .groupBy("key")
            .agg(window_sum)
        )
        # Aggregate all infrequent minimisers under the null key.
        frequent_key = when(col("windows") > bucket_windows // 100, col("key")).alias(
            "key"
        )
        ranked_df = (
            key_counts.groupBy(frequent_key)
            .agg(window_sum)
            .orderBy(desc("windows"), "key")
        )
        top_keys = ranked_df.limit(MAX_HOT_KEYS).toArrow()
        total_windows = pc.sum(top_keys["windows"], min_count=0).as_py()
        num_buckets = max(
            math.ceil(total_windows / bucket_windows),
            4 * get_shuffle_partitions(texts.sparkSession),
        )
        hot_keys = top_keys.filter(
            pc.greater(top_keys["windows"], total_windows // num_buckets // 2)
        ).drop_null()
        # A hot-key window is shuffled with all its words, versus about three per window in a run.
        hot_windows = pc.sum(hot_keys["windows"], min_count=0).as_py()
        num_buckets += hot_windows * self.window // (3 * bucket_windows)
        return replace(self, buckets=num_buckets, crowded=hot_keys["key"].to_numpy())

    def parcels(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of serialized runs and their compressed strings, one row per bucket."""
        compressor = zstandard.ZstdCompressor(level=1)
        for keys, runs, strings in self._packed(batch):
            # A run with an empty string is a known duplicate, so any bucket can emit its span.
            keys = np.where(
                arrays.byte_lengths(strings) > 0, keys, runs["hash"] ^ runs["start"]
            )
            buckets = (arrays.splitmix64(keys) % self.buckets).view(np.int64)
            order = np.argsort(buckets, kind="stable")
            buckets, sizes = np.unique(buckets, return_counts=True)
            payloads = pc.binary_join(
                arrays.to_lists(strings.take(order), sizes), b"\n"
            )
            headers = arrays.from_bytes(
                runs[order], arrays.segment_offsets(sizes) * RUN_DTYPE.itemsize
            )
            compressed = pa.array(
                [compressor.compress(payload) for payload in payloads.to_pylist()]
            )
            columns = {
                "bucket": buckets,
                "runs": headers.cast(pa.binary()),
                "strings": compressed,
            }
            yield pa.record_batch(columns)

    def _packed(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield the partition keys, run metadata and strings of the super-k-mers, in chunks.

        Within a chunk, duplicates after the first occurrence get an empty string.
        """
        words, word_counts = arrays.split_words(batch["text"])
        window_counts = np.maximum(word_counts - self.window + 1, 0)
        if not window_counts.any():
            return
        doc_idx = arrays.segment_ids(window_counts)
        starts = arrays.segment_positions(window_counts)
        first_words = arrays.segment_offsets(word_counts)[doc_idx] + starts
        keys = self._keys(words)[first_words]
        run_starts = np.flatnonzero((keys != np.roll(keys, 1)) | (starts == 0))
        run_positions = arrays.segment_positions(np.diff(run_starts, append=len(keys)))
        run_starts = np.flatnonzero(run_positions % RUN_WINDOWS == 0)

        runs = np.zeros(len(run_starts), RUN_DTYPE)
        for name in ("id", "hash"):
            runs[name] = batch["key"].field(name).to_numpy()[doc_idx[run_starts]]
        runs["start"], runs["windows"] = starts[run_starts], np.diff(
            run_starts, append=len(keys)
        )
        joined, offsets = arrays.join_words(words)
        byte_starts = offsets[first_words[run_starts]]
        byte_ends = (
            offsets[first_words[run_starts] + runs["windows"] + self.window - 1] - 1
        )
        for chunk in arrays.slices(byte_ends - byte_starts, PACKED_BYTES):
            spans = zip(byte_starts[chunk].tolist(), byte_ends[chunk].tolist())
            strings = pa.array([joined[start:end] for start, end in spans], pa.binary())
            is_first = _mark_duplicates(runs[chunk], strings)
            yield keys[run_starts[chunk]], runs[chunk], pc.if_else(
                is_first, strings, b""
            )

    def _keys(self, words: pa.Array) -> np.ndarray:
        """Return the key for each window start: its minimiser, or the window hash for a hot key."""
        vocabulary, word_ids = arrays.distinct(words)
        hashes = arrays.segment_hashes(*arrays.to_bytes(vocabulary))[word_ids]
        ngram_size = min(MINIMISER_WORDS, self.window)
        ngram_hashes = _rolling_reduce(hashes, ngram_size, _combine_hashes)
        keys = _rolling_reduce(ngram_hashes, self.window - ngram_size + 1, np.minimum)
        is_hot = np.asarray(pc.is_in(keys.view(np.int64), pa.array(self.crowded)))
        if is_hot.any():
            keys = np.where(
                is_hot, _rolling_reduce(hashes, self.window, _combine_hashes), keys
            )
        return keys.view(np.int64)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(arrays.splitmix64(left) + right)


def _combine_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sort rank pairs and give equal pairs the same rank. Unique pairs get -1 and are pruned."""
    active_idx = np.flatnonzero((left >= 0) & (right >= 0))
    pairs = left[active_idx].astype(np.int64) << 32 | right[active_idx]
    order = np.argsort(pairs)
    is_boundary = np.diff(pairs[order], prepend=-1, append=-1) != 0
    ranks = np.full(len(left), -1, np.int32)
    ranks[active_idx[order]] = np.where(
        is_boundary[:-1] & is_boundary[1:], -1, np.cumsum(is_boundary[:-1])
    )
    return ranks


def _mark_duplicates(runs: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Flag runs with duplicate strings in place, and return a mask of first occurrences."""
    _, string_ids = arrays.distinct(strings)
    runs["copied"] |= np.bincount(string_ids)[string_ids] > 1
    return np.diff(np.maximum.accumulate(string_ids), prepend=-1) > 0


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int, chunk_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans of a bucket's repeated windows, buffering each distinct string once."""
    runs = np.empty(0, RUN_DTYPE)
    strings = pa.array([], pa.binary())
    for new_runs, new_strings in _unpack_runs(batches, chunk_windows):
        runs = np.concatenate([runs, new_runs])
        strings = pa.concat_arrays([strings, new_strings])
        keep_mask = _mark_duplicates(runs, strings) & (arrays.byte_lengths(strings) > 0)
        yield _build_span_batch(runs[~keep_mask], window)
        runs = runs[keep_mask]
        strings = strings.filter(keep_mask)

    _, word_ids = arrays.distinct(pc.split_pattern(strings, b" ").flatten())
    run_idx = arrays.segment_ids(runs["windows"])
    positions = arrays.segment_positions(runs["windows"])
    first_words = (
        arrays.segment_offsets(runs["windows"] + window - 1)[run_idx] + positions
    )
    ranks = _rolling_reduce(word_ids, window, _combine_ranks)[first_words]
    # The ranking included sequences that cross string boundaries, so recount only valid windows.
    is_repeated = (_combine_ranks(ranks, ranks) >= 0) | runs["copied"][run_idx]

    span_starts = np.flatnonzero(
        (is_repeated != np.roll(is_repeated, 1)) | (positions == 0)
    )
    spans = runs[run_idx[span_starts]]
    spans["start"] += positions[span_starts]
    spans["windows"] = np.diff(span_starts, append=len(is_repeated))
    yield _build_span_batch(spans[is_repeated[span_starts]], window)


def _unpack_runs(
    batches: Iterable[pa.RecordBatch], chunk_windows: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Deserialize shuffled runs and their strings in chunks of about ``chunk_windows`` windows."""
    decompressor = zstandard.ZstdDecompressor()
    headers, strings, num_windows = [], [], 0
    for batch in batches:
        for header, compressed in zip(
            batch["runs"].to_pylist(), batch["strings"].to_pylist()
        ):
            headers.append(header)
            strings += decompressor.decompress(compressed).split(b"\n")
            num_windows += np.frombuffer(header, RUN_DTYPE)["windows"].sum()
            if num_windows >= chunk_windows:
                yield np.frombuffer(b"".join(headers), RUN_DTYPE), pa.array(
                    strings, pa.binary()
                )
                headers, strings, num_windows = [], [], 0
    yield np.frombuffer(b"".join(headers), RUN_DTYPE), pa.array(strings, pa.binary())


def _build_span_batch(runs: np.ndarray, window: int) -> pa.RecordBatch:
    columns = {name: runs[name].copy() for name in ("id", "hash", "start")}
    return pa.record_batch(
        {**columns, "end": runs["start"] + runs["windows"] + (window - 1)}
    )


def _remove_spans(texts_with_spans: pa.StructArray) -> list:
    """Remove the words covered by each text's spans.

    Returns the remaining texts (null if unchanged), original word counts and removed word counts.
    """
    texts, spans = texts_with_spans.flatten()
    data, lengths = arrays.to_bytes(texts)
    offsets = arrays.segment_offsets(lengths)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    first_words = np.searchsorted(word_starts, offsets)
    word_counts = np.diff(first_words)

    base_offsets = np.repeat(first_words[:-1], arrays.list_lengths(spans))
    start_counts, end_counts = (
        np.bincount(base_offsets + endpoints.to_numpy(), minlength=len(word_starts) + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = arrays.segment_sums(is_removed, word_counts, np.int64)

    # A word's range includes its trailing whitespace, up to the next word or the end of its text.
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:], np.repeat(offsets[1:], word_counts)
    )
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[word_starts[is_removed]] += 1
    deltas[word_ends[is_removed]] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    removed_bytes = arrays.segment_sums(
        (word_ends - word_starts) * is_removed, word_counts
    )
    remaining_texts = arrays.from_bytes(
        data[keep_mask], arrays.segment_offsets(lengths - removed_bytes)
    )
    return [pc.if_else(n_removed > 0, remaining_texts, None), word_counts, n_removed]
