"""Extract a page's main text with a conditional random field (CRF) over its leaf blocks.

Each block is labelled as main text or boilerplate based on its ancestors' tags and attributes, its
own text and its neighbours' labels. Viterbi decoding finds the best labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from retailmart.llm import arrays
from retailmart.llm.columns import clean_text
from retailmart.llm.crf import LinearChainCRF, SequenceBatch, Features
from retailmart.llm.html_blocks import (
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from retailmart.llm.html_layouts import generate_synthetic_pages
from retailmart.llm.sampling import bounded_sample
from retailmart.llm.tasks import with_computed_columns


@dataclass(frozen=True, eq=False)
class MainTextModel:
    feature_ids: dict[str, int]
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        label: str | None = None,
        max_pages: int = 300,
        max_page_bytes: int = 256 << 10,
        composed: int = 900,
    ) -> MainTextModel:
        """Train on a sample of ``pages`` (``page_id``, ``html``) plus synthetic pages.

        ``label`` names a column with each page's main text, one block per line. Unlabelled pages
        are labelled from their content markup (``article``, ``main``, etc.), or skipped if they
        have none. Up to ``max_pages`` pages are sampled, then those larger than ``max_page_bytes``
        are dropped. ``composed`` is the number of synthetic pages to add.
        """
        main_text = col(label) if label else lit(None).cast("string")
        pages = pages.select(
            "page_id", clean_text("html").alias("html"), main_text.alias("main_text")
        )
        sample = bounded_sample(pages, "page_id", max_pages)
        sample = sample.filter(octet_length("html") <= max_page_bytes)
        sampled_pages = [
            (page.html, page.main_text) for page in sorted(sample.collect())
        ]

        parsed_pages, labels = [], []
        for html, text in sampled_pages + generate_synthetic_pages(composed):
            blocks = extract_leaf_blocks(html)
            is_main = _label_blocks(blocks, text)
            if text is not None or any(is_main):
                parsed_pages.append(blocks)
                labels += is_main
        feature_sets, feature_set_ids, lengths = _extract_feature_sets(parsed_pages)
        feature_names = sorted(
            {name for feature_set in feature_sets for name in feature_set}
        )
        feature_ids = {name: index for index, name in enumerate(feature_names)}
        crf = LinearChainCRF.fit(
            _encode_features(feature_sets, feature_ids),
            feature_set_ids,
            np.array(labels, np.int64),
            lengths,
            shape=(2, len(feature_names)),
            iterations=100,
            rate=0.5,
            penalty=0.3,
        )
        return cls(feature_ids, crf)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the main-text blocks of the full ``html``, one per line.

        Character references are decoded, and whitespace or a single ``<br>`` within a block
        collapses to one space. A page that is null or has no main text yields an empty string.
        Rows are processed independently, without a shuffle.
        """
        broadcast_model = pages.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            pages,
            clean_text("html"),
            lambda html: [broadcast_model.value._main_texts(html)],
            "text string",
        )

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        parsed_pages = [extract_leaf_blocks(page) for page in pages.to_pylist()]
        feature_sets, feature_set_ids, lengths = _extract_feature_sets(parsed_pages)
        scores = self.chain.scores(
            [_encode_features(feature_sets, self.feature_ids)], len(feature_sets)
        )
        labels = iter(
            self.chain.viterbi(scores[feature_set_ids], SequenceBatch(lengths)).tolist()
        )
        main_blocks = (
            compress(blocks, islice(labels, len(blocks))) for blocks in parsed_pages
        )
        return pa.array(
            ["\n".join(b.text for b in blocks) for blocks in main_blocks], pa.string()
        )


def _label_blocks(blocks: list[Block], main_text: str | None) -> list[bool]:
    if main_text is None:
        return [block.declared_main for block in blocks]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split("\n")
    )
    labels = [False] * len(blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _extract_feature_sets(
    pages: Sequence[list[Block]],
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the distinct feature sets, each block's index into them, and block counts per page."""
    seen: dict[tuple, int] = {}
    feature_set_ids = [
        seen.setdefault(row, len(seen))
        for page in pages
        for row in extract_block_features(page)
    ]
    return (
        list(seen),
        np.array(feature_set_ids, np.int64),
        np.array([len(page) for page in pages], np.int64),
    )


def _encode_features(
    feature_sets: Iterable[tuple], feature_ids: dict[str, int]
) -> Features:
    encoded = [
        sorted(feature_ids[n] for n in names if n in feature_ids)
        for names in feature_sets
    ]
    row_indices = arrays.segment_ids(np.array([len(ids) for ids in encoded], np.int64))
    return row_indices, np.array([id_ for ids in encoded for id_ in ids], np.int64)
