"""Linear-chain conditional random fields, vectorized over batches of sequences.

An item's emission score for a label is the sum of its feature weights. The score of a label
sequence is the sum of its emission scores and the transition scores between adjacent labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from retailmart.llm import arrays

# Sparse features as parallel arrays of item indices and feature ids.
Features = tuple[np.ndarray, np.ndarray]


class SequenceBatch:
    """Sequences packed in time-major order, longest first, so each time step is one array operation."""

    def __init__(self, lengths: np.ndarray):
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        offsets = arrays.segment_offsets(batch_sizes)
        self.slots = offsets[arrays.segment_positions(lengths)] + np.repeat(
            rank, lengths
        )
        self._bounds = offsets.tolist()

    def arranged(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-item values into the packed layout; indexing by ``slots`` restores their order."""
        packed = np.empty_like(values)
        packed[self.slots] = values
        return packed

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the slices of the previous and current items for each transition."""
        steps = range(len(self._bounds) - 2)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self._bounds[step : step + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """A CRF parameterized by ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        kinds: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        iterations: int,
        rate: float,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximize the L2-penalized log-likelihood of ``labels`` with Adagrad.

        ``features`` lists the features of each distinct item type once, and ``kinds`` maps every
        sequence item to its type. ``shape`` is ``(n_labels, n_features)``.
        """
        n_labels, n_features = shape
        batch, (kind_ids, feature_ids), n_kinds = (
            SequenceBatch(lengths),
            features,
            kinds.max(initial=-1) + 1,
        )
        one_hot = np.eye(n_labels)[labels]
        curr_idx = np.flatnonzero(arrays.segment_positions(lengths))
        transition_counts = one_hot[curr_idx - 1].T @ one_hot[curr_idx]
        model = cls(np.zeros(shape), np.log(_normalize_rows(transition_counts + 1)))

        parameters = model.weights, model.transitions
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        for _ in range(iterations):
            potentials = _potentials(model.scores([features], n_kinds))[kinds]
            forward, backward = (
                m[batch.slots] for m in model._messages(potentials, batch)
            )
            errors = [
                np.bincount(kinds, e)
                for e in (one_hot - _normalize_rows(forward * backward)).T
            ]
            weight_grad = [
                np.bincount(feature_ids, error[kind_ids], n_features)
                for error in errors
            ]

            exp_transitions = np.exp(model.transitions)
            prev_forward = forward[curr_idx - 1]
            curr_backward = (backward * potentials)[curr_idx]
            curr_backward /= (prev_forward @ exp_transitions * curr_backward).sum(
                axis=1, keepdims=True
            )
            transition_grad = transition_counts - exp_transitions * (
                prev_forward.T @ curr_backward
            )

            for param, gradient, grad_sq_sum in zip(
                parameters, (weight_grad, transition_grad), grad_sq_sums
            ):
                gradient = gradient - penalty * param
                grad_sq_sum += gradient**2
                param += rate * gradient / np.sqrt(grad_sq_sum)
        return model

    def scores(self, features: Iterable[Features], n_items: int) -> np.ndarray:
        """Compute the emission score for each item and label."""
        scores = np.zeros((len(self.weights), n_items))
        for item_idx, feature_ids in features:
            for label, weights in enumerate(self.weights):
                scores[label] += np.bincount(item_idx, weights[feature_ids], n_items)
        return np.ascontiguousarray(scores.T)

    def marginals(self, scores: np.ndarray, batch: SequenceBatch) -> np.ndarray:
        """Compute each item's marginal label probabilities, given its whole sequence."""
        return _normalize_rows(
            np.multiply(*self._messages(_potentials(scores), batch))
        )[batch.slots]

    def viterbi(self, scores: np.ndarray, batch: SequenceBatch) -> np.ndarray:
        """Return each item's label on its sequence's highest-scoring path; ties go to the lower label."""
        best_scores = batch.arranged(scores)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for prev, curr in batch.steps():
            candidates = best_scores[prev, :, None] + self.transitions
            backpointers[curr] = candidates.argmax(axis=1)
            best_scores[curr] += candidates.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for prev, curr in batch.steps(backwards=True):
            labels[prev] = backpointers[np.arange(curr.start, curr.stop), labels[curr]]
        return labels[batch.slots]

    def _messages(
        self, potentials: np.ndarray, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward and backward messages in the packed layout, each row up to a scale factor."""
        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(exp_transitions)
        potentials = batch.arranged(potentials)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in batch.steps():
            message = forward[prev].dot(exp_transitions) * potentials[curr]
            forward[curr] = message / message.dot(ones)
        for prev, curr in batch.steps(backwards=True):
            message = (backward[curr] * potentials[curr]).dot(exp_transitions.T)
            backward[prev] = message / message.dot(ones)
        return forward, backward


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones(matrix.shape[1]))[:, None]
