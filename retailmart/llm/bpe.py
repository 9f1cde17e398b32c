"""Byte-level BPE encoding and decoding, matching the output of the ``tokenizers`` library.

Texts are pre-tokenized into words, and each distinct word in a batch is encoded once. A word is
stored as a contiguous token array plus an array with the merge rank of each adjacent pair. Encoding
finds the lowest rank, merges that pair and updates the two neighbouring ranks, until no merge
applies. Each step is vectorized over all words with the same token count, as rows of one matrix.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retailmart.llm import arrays
from retailmart.llm.columns import clean_text
from retailmart.llm.pretokenizer import split_for_bpe
from retailmart.llm.tasks import with_computed_columns

# Scanning is quadratic in a word's byte length, so longer words use a heap of merge ranks.
SHORT_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.uint32).max

# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text gives an empty array.

    Special tokens are never inserted, but any that appear in the text are mapped to their ids. Rows
    are encoded independently without a shuffle, and an existing ``ids`` column is replaced.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        clean_text("text"),
        lambda texts: [vocab_bc.value.encode(texts)],
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``, including special tokens.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df, col("ids"), lambda ids: [vocab_bc.value.decode(ids)], "decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocab_bc.value.encode(texts)
        return [ids, vocab_bc.value.decode(ids)]

    return with_computed_columns(
        docs, clean_text("text"), encode_and_decode, "ids array<int>, decoded string"
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary. The merge of rank r turns ``pairs[r]`` into ``merged[r]``."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file; raise ValueError if it is not plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in PRINTABLE_BYTES}
        byte_to_char |= {
            byte: chr(0x100 + index) for index, byte in enumerate(unprintable)
        }
        to_latin1 = {ord(char): byte for byte, char in byte_to_char.items()}

        ids = spec["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            id_: token.translate(to_latin1).encode("latin1")
            for token, id_ in ids.items()
        }
        id_to_bytes |= {id_: token for token, id_ in special_ids.items()}
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
            ),
            byte_ids=np.array(
                [ids[byte_to_char[byte]] for byte in range(256)], np.int32
            ),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype="int64"
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int32),
            special_ids=special_ids,
        )

    @property
    def blank(self) -> int:
        """An out-of-vocabulary padding id that decodes to an empty string and is never merged."""
        return len(self.spellings) - 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )
        words, word_counts = split_for_bpe(texts, special_pattern)
        unique_words, inverse_idx = arrays.distinct(words)
        ids = self._encode_words(unique_words).take(inverse_idx)
        token_counts = arrays.segment_sums(arrays.list_lengths(ids), word_counts)
        return arrays.to_lists(ids.flatten(), token_counts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            np.where((ids >= 0) & (ids < self.blank), ids, self.blank)
        )
        texts = pc.binary_join(
            arrays.to_lists(token_bytes, arrays.list_lengths(id_lists)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_special = pc.is_in(words, pa.array(self.special_ids, words.type))
        is_short = (arrays.byte_lengths(words) <= SHORT_WORD_BYTES) & ~np.asarray(
            is_special
        )
        short_idx = np.flatnonzero(is_short)
        other_idx = np.flatnonzero(~is_short)
        other_tokens = [
            (
                [self.special_ids[word]]
                if word in self.special_ids
                else self._merge_by_heap(word)
            )
            for word in words.take(other_idx).to_pylist()
        ]
        positions = [other_idx]
        encoded = [pa.array(other_tokens, pa.list_(pa.int32()))]
        for finished_idx, ids in self._merge_by_scanning(words.take(short_idx)):
            positions.append(short_idx[finished_idx])
            encoded.append(
                arrays.to_lists(ids.ravel(), np.full(len(ids), ids.shape[1]))
            )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(positions)))

    def _merge_by_scanning(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and a matrix of their token ids, grouped by final token count.

        Each word is padded on both sides so that every token pair has two neighbouring pairs.
        """
        data, lengths = arrays.to_bytes(words)
        starts = arrays.segment_offsets(lengths)
        max_width = lengths.max(initial=0)
        active = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_idx), width + 2), self.blank, np.int32)
            new_tokens[:, 1:-1] = self.byte_ids[
                data[starts[new_idx, None] + np.arange(width)]
            ]
            active = np.concatenate([active, new_idx])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] != NO_MERGE
            yield active[~can_merge], tokens[~can_merge, 1:-1]

            active = active[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]
            rows = np.arange(len(pos))
            tokens[rows, pos] = merged = self.merged[ranks[rows, pos]]
            tokens = _drop_column_per_row(tokens, pos + 1)
            ranks = _drop_column_per_row(ranks, pos)
            ranks[rows, pos - 1] = self._ranks(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(merged, tokens[rows, pos + 1])

    def _merge_by_heap(self, word: bytes) -> list[int]:
        pad_id = self.blank
        padded = np.pad(
            self.byte_ids[np.frombuffer(word, np.uint8)], 1, constant_values=pad_id
        )
        tokens = padded.tolist()
        ranks = self._ranks(padded[:-1], padded[1:]).tolist()
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                int(self.merged[rank]),
                pad_id,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                pair = tokens[left] << 32 | tokens[next_pos[left]]
                ranks[left] = (
                    self.pairs.get_loc(pair) if pair in self.pairs else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token != pad_id]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        # get_indexer returns -1 for unknown pairs, which wraps around to NO_MERGE as uint32.
        return (
            self.pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(pairs.shape)
        )


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the element at ``columns[i]`` removed from each row ``i``."""
    height, width = matrix.shape
    return np.delete(matrix.ravel(), np.arange(height) * width + columns).reshape(
        height, width - 1
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
