"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is pseudo-randomly rotated, using three rounds of random sign flips and a fast Hadamard transform, and
hashed to the nearest signed axis. A table's bucket id concatenates several such hashes, the last of which may use
fewer axes. A query probes the buckets whose axes it is most aligned with.

Inner product search is first reduced to angular search: indexed vectors are scaled into the unit ball by a common
factor and augmented with an extra coordinate that gives them unit norm. Queries are zero in that coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``n_tables`` hash tables of 2^``bits`` buckets, for vectors up to ``dimension`` and ``max_norm``.

    Bucket ids are unique across tables.
    """

    dimension: int
    max_norm: float
    bits: int
    n_tables: int
    seed: int = 0

    @property
    def n_axes(self) -> int:
        """The padded dimension: the smallest power of two that fits the augmented vectors."""
        return 1 << self.dimension.bit_length()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self._best_buckets(np.column_stack([scaled, extra_coordinate]), 1)[
            :, :, 0
        ]

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets for each query and table, in descending score order."""
        return self._best_buckets(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), n_probes
        )

    def _best_buckets(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        codes_per_table = []
        for table in range(self.n_tables):
            codes = np.full((len(unit_vectors), 1), table)
            scores = np.zeros((len(unit_vectors), 1))
            for projections in self._alignments(unit_vectors, table):
                axes, projections = _top_k(projections, k)
                # Prune: the i-th best partial code with the j-th best axis ranks below i * j - 1 other pairs.
                ranks = np.outer(
                    np.arange(1, codes.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
                )
                code_idx, axis_idx = np.nonzero(ranks <= k)
                top_idx, scores = _top_k(
                    scores[:, code_idx] + projections[:, axis_idx], k
                )
                codes = np.take_along_axis(
                    codes[:, code_idx] * 2 * self.n_axes + axes[:, axis_idx],
                    top_idx,
                    axis=1,
                )
            codes_per_table.append(codes)
        return np.stack(codes_per_table, axis=1)

    def _alignments(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the vectors' inner products with the signed axes of each hash function in a table."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = self.n_axes.bit_length()
        for bits_left in range(self.bits, 0, -bits_per_hash):
            rotated = np.zeros((self.n_axes, len(unit_vectors)), np.float32)
            rotated[: unit_vectors.shape[1]] = unit_vectors.T
            for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.n_axes, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (min(bits_left, bits_per_hash) - 1)].T
            yield np.hstack([projections, -projections])


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in O(n log n). The length n must be a power of two."""
    half = len(columns) // 2
    result = columns / len(columns) ** 0.5
    buffer = np.empty_like(columns)
    for _ in range(half.bit_length()):
        np.add(result[:half], result[half:], out=buffer[0::2])
        np.subtract(result[:half], result[half:], out=buffer[1::2])
        result, buffer = buffer, result
    return result


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest scores in each row."""
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(scores, indices, axis=1)
