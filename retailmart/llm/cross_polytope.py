"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a vector and returns the nearest signed axis. A random rotation is
approximated by three rounds of random sign flips and a fast Hadamard transform.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from retailmart.llm import arrays

# Rotated coordinates used per hash; fixed so that hashing behaves the same for any dimension.
AXES = 64
# 64-bit words per sketch; each holds the signs of AXES coordinates under an additional rotation.
SKETCH_WORDS = 4
# False negative rate of the sketch filter for two vectors exactly at the cosine threshold.
SKETCH_MISS_PROBABILITY = 1e-6


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH index of ``tables`` hash tables, with ``hashes`` hashes and ``probes`` probes per table.

    With the defaults, two vectors with cosine similarity 0.95 collide in at least one table 99.9% of
    the time. A table has 128 ** ``hashes`` buckets: use 4 hashes and 12 tables above a billion vectors.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``[vector, table, probe]`` keys: the home bucket, then those likeliest to hold neighbours."""
        n_vectors, dim = vectors.shape
        padded = _pad_to_power_of_two(vectors)
        rng = np.random.default_rng(self.seed)
        signs = rng.choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, len(padded), 1)
        )

        buckets = np.empty((n_vectors, self.tables, self.probes), np.int64)
        for table, rotations in enumerate(signs):
            keys = arrays.splitmix64(np.full((n_vectors, 1), dim << 16 | table))
            costs = np.zeros((n_vectors, 1))
            for rotation in rotations:
                axes, gaps = self._nearest_axes(_rotate(padded, rotation)[:AXES].T)
                keys = arrays.splitmix64(keys[:, :, None] + axes[:, None, :]).reshape(
                    n_vectors, -1
                )
                costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                    n_vectors, -1
                )
                best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                keys = np.take_along_axis(keys, best, 1)
                costs = np.take_along_axis(costs, best, 1)
            buckets[:, table] = keys.view(np.int64)
        return buckets

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``[vector, word]`` bit sketches whose Hamming distance scales with the vectors' angle."""
        padded = _pad_to_power_of_two(vectors)
        rng = np.random.default_rng([self.seed, SKETCH_WORDS])
        signs = rng.choice(np.float32([-1, 1]), (SKETCH_WORDS, 3, len(padded), 1))
        bits = np.vstack([_rotate(padded, rotation)[:AXES] < 0 for rotation in signs])
        return np.ascontiguousarray(np.packbits(bits, axis=0).T).view(np.int64)

    def _nearest_axes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest signed axes and their magnitude gaps from the nearest one."""
        rows = np.arange(len(points))
        magnitudes = np.abs(points, order="C")
        axes = np.empty((len(points), self.probes), np.int64)
        for probe in range(self.probes):
            axes[:, probe] = magnitudes.argmax(axis=1)
            magnitudes[rows, axes[:, probe]] = -1
        values = np.take_along_axis(points, axes, 1)
        return (2 * axes + (values < 0)).astype(np.uint64), np.abs(
            values[:, :1]
        ) - np.abs(values)


def sketch_radius(min_cosine: float) -> int:
    """Return the Hamming radius for ``min_cosine`` with a miss rate of at most ``SKETCH_MISS_PROBABILITY``."""
    n_bits = AXES * SKETCH_WORDS
    p_flip = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(n_bits, n) * p_flip**n * (1 - p_flip) ** (n_bits - n)
        for n in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_MISS_PROBABILITY))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column; its length must be a power of two."""
    dim, n_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, n_vectors)


def _pad_to_power_of_two(vectors: np.ndarray) -> np.ndarray:
    """Return the vectors as columns, zero-padded to a power-of-two dimension of at least ``AXES``."""
    n_vectors, dim = vectors.shape
    padded = np.zeros((max(AXES, 1 << (dim - 1).bit_length()), n_vectors), np.float32)
    padded[:dim] = vectors.T
    return padded


def _rotate(columns: np.ndarray, signs_per_round: np.ndarray) -> np.ndarray:
    for signs in signs_per_round:
        columns = hadamard_transform(columns * signs)
    return columns
