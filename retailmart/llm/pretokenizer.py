r"""Pre-tokenization for byte-level BPE: split texts into the words that bound merges.

Words are the matches of the pattern below, computed with vectorized operations over a batch::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from retailmart.llm import arrays

LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def split_for_bpe(
    texts: pa.Array, special_pattern: re.Pattern | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as bytes, along with the word count of each text.

    Each ``special_pattern`` match is one word; the text on either side is split independently.
    """
    data, lengths = arrays.to_bytes(texts)
    offsets = arrays.segment_offsets(lengths)
    special_spans = [
        match.span()
        for start, end in (pairwise(offsets.tolist()) if special_pattern else ())
        for match in special_pattern.finditer(data, start, end)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True

    is_start = _word_starts(data, is_boundary)
    _join_contractions(data, is_boundary, is_start)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_start)
    return arrays.from_bytes(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split the last whitespace character before a word from the rest of the whitespace run.
    is_space = classes == SPACE
    last_space_idx = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    while (is_continuation := data[last_space_idx] >> 6 == 0b10).any():
        last_space_idx -= is_continuation
    is_start[last_space_idx] = True
    return is_start


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    classes = np.array([_classify_code_point(byte) for byte in range(256)], np.uint8)[
        data
    ]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    point_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )
    classes[non_ascii] = point_classes[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a character by probing ``tokenizers``, as Unicode versions differ on new ones."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1:
            return char_class
    return SPACE
