"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is a bag of hashed terms: its words and their shapes (case, digits, attached punctuation,
and whether the word is a repetition). Latent semantic analysis reduces the TF-IDF vectors to
low-dimensional embeddings. The embeddings of the labelled sample are broadcast, and documents are
scored against them by blockwise brute-force search.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from retailmart.llm import arrays
from retailmart.llm.columns import clean_text
from retailmart.llm.sampling import bounded_sample
from retailmart.llm.tasks import split_batches, prepare_session, with_computed_columns
from retailmart.operators.joins import semi_join
from retailmart.storage.scratch import temporary_copy

WORD_TERMS = 1024
FORM_TERMS = 1024
NUM_TERMS = WORD_TERMS + FORM_TERMS
# Use few tasks: the sample is bounded, and each task returns a matrix to the driver.
FITTING_TASKS = 4
# Number of cosine similarities held in memory at once.
BLOCK_PRODUCTS = 1 << 20
# Votes are weighted by similarity to this power, so a few close examples outweigh many distant ones.
SHARPNESS = 6
# Tolerance for treating cosine similarities as equal.
EPSILON = 1e-9

# Maps each byte to its word-shape symbol; non-ASCII bytes are treated as lowercase letters.
_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
    ),
    np.uint8,
)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """k-NN model whose ``basis`` projects TF-IDF vectors into the space of unit-norm ``examples``."""

    rarity: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> QualityModel:
        """Fit on the documents that ``labels`` (``doc_id``, ``label``) marks as 0 or 1.

        Document frequencies are computed over all of ``docs``. The latent space and k-NN examples
        use at most ``max_examples`` labelled documents, which bounds training cost and broadcast
        size. Other label values are ignored, and conflicting labels resolve to the lower one.
        """
        texts = docs.select("doc_id", clean_text("text").alias("text"))
        idf = _compute_idf(texts.select("text"))

        valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
        sampled_labels = bounded_sample(
            semi_join(valid_labels, docs, "doc_id"), "doc_id", max_examples
        )
        sample = texts.join(broadcast(sampled_labels), "doc_id")
        sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

        def vectorize(texts: pa.Array) -> list[pa.Array]:
            return [_packed(_compute_tf_idf(_count_terms(texts), idf))]

        features = with_computed_columns(
            sample, col("text"), vectorize, "bag binary"
        ).drop("text")
        with temporary_copy(docs.sparkSession, features) as features:
            basis = _top_singular_vectors(
                features.select("bag").coalesce(FITTING_TASKS), dimensions
            )

            def project(packed: pa.Array) -> list[pa.Array]:
                return [
                    _packed(_l2_normalize(_unpack_matrix(packed, NUM_TERMS) @ basis))
                ]

            examples = with_computed_columns(
                features, col("bag"), project, "vector binary"
            )
            examples = examples.drop("bag").toArrow().sort_by("doc_id")
        vectors = _unpack_matrix(examples["vector"].combine_chunks(), dimensions)
        return cls(idf, basis, vectors, examples["label"].to_numpy(), neighbours)

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted`` columns, computed only from the full ``text``.

        ``score`` is the similarity-weighted fraction of nearest neighbours with label 1, including
        ties with the k-th neighbour. A text with no similar example, such as a null or empty one,
        gets the overall positive rate, or 1 if there are no examples. ``predicted`` is 1 if
        ``score >= threshold``, else 0. Rows are scored independently, and existing columns with
        these names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            scores = broadcast_model.value._scores(texts)
            return [scores, (scores >= threshold).astype(np.int32)]

        return with_computed_columns(
            docs, clean_text("text"), predict_batch, "score double, predicted int"
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return unit-norm latent embeddings, with a zero vector for texts without words."""
        return _l2_normalize(
            _compute_tf_idf(_count_terms(texts), self.rarity) @ self.basis
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(texts))
        vectors = self.embed(texts)
        scores = np.full(len(texts), self.labels.mean())
        kth = -min(self.neighbours, len(self.labels))
        for block in arrays.slices(
            np.full(len(texts), len(self.labels)), BLOCK_PRODUCTS
        ):
            similarities = vectors[block] @ self.examples.T
            cutoffs = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - EPSILON, EPSILON
            )
            row_idx, neighbour_idx = np.nonzero(similarities >= cutoffs[:, None])
            weights = similarities[row_idx, neighbour_idx] ** SHARPNESS
            total_weight = np.bincount(row_idx, weights, len(similarities))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[neighbour_idx], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.round(9)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot holds the total document count.
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in split_batches(batches):
            counts += np.append(
                np.count_nonzero(_count_terms(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    prepare_session(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_documents, "term long, documents long")
    counts = np.zeros(NUM_TERMS + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        counts[term] = doc_count
    return 1 + np.log((1 + counts[NUM_TERMS]) / (1 + counts[:NUM_TERMS]))


def _count_terms(texts: pa.Array) -> np.ndarray:
    words, counts = arrays.split_words(texts)
    unique_words, inverse = arrays.distinct(words)
    doc_idx = arrays.segment_ids(counts)
    hashes = arrays.segment_hashes(*arrays.to_bytes(pc.ascii_lower(unique_words)))[
        inverse
    ]
    shapes = _shape_hashes(unique_words)[inverse] + _repetition_codes(hashes, doc_idx)
    flat_idx = [
        doc_idx * NUM_TERMS + (hashes % WORD_TERMS).view(np.int64),
        doc_idx * NUM_TERMS
        + (arrays.splitmix64(shapes) % FORM_TERMS).view(np.int64)
        + WORD_TERMS,
    ]
    return np.bincount(
        np.concatenate(flat_idx), minlength=len(texts) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash the shape of each word, such as "Aa!" for "Hello!!"."""
    data, lengths = arrays.to_bytes(words)
    shapes = _SHAPE_TABLE[data]
    is_run_start = (shapes != np.roll(shapes, 1)) | (
        arrays.segment_positions(lengths) == 0
    )
    return arrays.segment_hashes(
        shapes[is_run_start], arrays.segment_sums(is_run_start, lengths, np.int64)
    )


def _repetition_codes(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return 2 if a word equals the previous one, 1 if it ends a trigram its text repeats, else 0."""
    doc_word_hashes = hashes + arrays.splitmix64(doc_idx)
    trigrams = doc_word_hashes.copy()
    for lag in (1, 2):
        is_same_doc = doc_idx[lag:] == doc_idx[:-lag]
        trigrams[lag:] += arrays.splitmix64(doc_word_hashes[:-lag] + lag) * is_same_doc
    _, inverse = arrays.distinct(pa.array(trigrams))
    codes = (np.bincount(inverse)[inverse] > 1).astype(np.uint64)
    codes[1:][doc_word_hashes[1:] == doc_word_hashes[:-1]] = 2
    return codes


def _compute_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequency, weighting word and shape features equally."""
    return np.hstack(
        [_l2_normalize(part) for part in np.hsplit(np.sqrt(counts) * idf, [WORD_TERMS])]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return (
        rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), EPSILON)[:, None]
    )


def _top_singular_vectors(features: DataFrame, k: int) -> np.ndarray:
    """Return the top ``k`` right singular vectors as columns, using randomized subspace iteration."""
    sketch = np.random.default_rng(0).standard_normal((NUM_TERMS, k + 16))
    for _ in range(4):
        basis = np.linalg.qr(sketch)[0]
        sketch = _gram_product(features, basis)
    return basis @ np.linalg.eigh(basis.T @ sketch)[1][:, -k:]


def _gram_product(features: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``features.T @ features @ basis`` by summing one partial product per partition."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_unpack_matrix(batch["bag"], NUM_TERMS) for batch in batches)
        total = sum(
            (block.T @ (block @ basis) for block in blocks), np.zeros(basis.shape)
        )
        yield pa.record_batch({"part": [total.tobytes()]})

    partials = (
        np.frombuffer(row.part)
        for row in features.mapInArrow(multiply, "part binary").collect()
    )
    return sum(partials, np.zeros(basis.size)).reshape(basis.shape)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return arrays.to_bytes(rows)[0].view(float).reshape(-1, width)
