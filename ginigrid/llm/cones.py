"""Cluster vectors by direction and compute an upper bound on each cluster's inner products.

A *cone* contains vectors within a given angle of its axis and within a range of norms. A query's
inner product with a member never exceeds the cone's bound, so pruning by that bound is lossless.
"""

import math
from dataclasses import dataclass

import numpy as np

from ginigrid.llm.binary_codes import l2_norms

# Clustering stops once every vector has at least this cosine similarity to a cluster center, or
# the mean cluster size reaches the minimum.
_NARROW_COSINE = math.cos(math.radians(45))
_MIN_MEAN_CLUSTER_SIZE = 32
# Well above the rounding error of a cosine, even one computed from a sine near zero.
_TOLERANCE = 1e-6
_CHUNK_ROWS = 512


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = l2_norms(vectors)
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def order_by_nearest_neighbor(sample: np.ndarray) -> np.ndarray:
    """Return the normalized sample in greedy nearest-neighbor order, so clusters are contiguous."""
    unit_vectors = l2_normalize(sample).astype(np.float32)
    order = [0]
    visited_penalty = np.zeros(len(unit_vectors), np.float32)
    while len(order) < len(unit_vectors):
        visited_penalty[order[-1]] = -np.inf
        order.append(
            int(np.argmax(unit_vectors @ unit_vectors[order[-1]] + visited_penalty))
        )
    return unit_vectors[order[: len(unit_vectors)]]


def find_nearest_landmarks(vectors: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest landmark by cosine similarity."""
    unit_vectors = l2_normalize(vectors).astype(np.float32)
    nearest = np.zeros(len(vectors), np.int32)
    for start in range(0, len(unit_vectors), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        nearest[chunk] = (unit_vectors[chunk] @ landmarks.T).argmax(axis=1)
    return nearest


@dataclass(frozen=True)
class Cones:
    """Per-cone arrays: unit ``axis``, half-angle ``cosine``, min and max norm, and row count."""

    axis: np.ndarray
    cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Cones":
        """Build cones that cover the vectors using farthest-first clustering (Gonzalez, 1985)."""
        unit_vectors, norms = l2_normalize(vectors), l2_norms(vectors)
        labels = _cluster_farthest_first(unit_vectors.astype(np.float32))
        order = np.argsort(labels, kind="stable")
        _, starts, n_rows = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        unit_vectors, norms = unit_vectors[order], norms[order]
        axis = l2_normalize(np.add.reduceat(unit_vectors, starts))
        cosines = np.einsum("ij,ij->i", unit_vectors, np.repeat(axis, n_rows, axis=0))
        min_cosine = np.clip(np.minimum.reduceat(cosines, starts), -1, 1)
        min_norm, max_norm = (
            ufunc.reduceat(norms, starts) for ufunc in (np.minimum, np.maximum)
        )
        return cls(axis, min_cosine, min_norm, max_norm, n_rows)

    @classmethod
    def boundless(cls, dimensions: int) -> "Cones":
        """Return a single unbounded cone that is never pruned and has a row count of zero."""
        infinite_norm = np.array([np.inf])
        return cls(
            np.zeros((1, dimensions)),
            np.array([-1.0]),
            infinite_norm,
            infinite_norm,
            np.array([0]),
        )

    def scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an estimate of, and an upper bound on, member scores for each query and cone."""
        axis_cosine = np.clip(l2_normalize(queries) @ self.axis.T, -1, 1)
        boundary_cosine = axis_cosine * self.cosine + np.sqrt(
            (1 - axis_cosine * axis_cosine) * (1 - self.cosine**2)
        )
        upper_bound = (
            np.where(axis_cosine >= self.cosine, 1, boundary_cosine) + _TOLERANCE
        )
        with np.errstate(invalid="ignore", over="ignore"):
            upper_bound *= (
                np.where(upper_bound > 0, self.longest, self.shortest)
                * l2_norms(queries)[:, None]
            )
            estimate = np.nan_to_num(axis_cosine * self.longest)
        return estimate, np.where(np.isnan(upper_bound), np.inf, upper_bound)


def _cluster_farthest_first(unit_vectors: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(unit_vectors), np.int32)
    best_similarity = unit_vectors @ unit_vectors[0]
    for label in range(1, len(unit_vectors) // _MIN_MEAN_CLUSTER_SIZE):
        if best_similarity.min() >= _NARROW_COSINE:
            break
        similarity = unit_vectors @ unit_vectors[best_similarity.argmin()]
        labels[similarity > best_similarity] = label
        np.maximum(best_similarity, similarity, out=best_similarity)
    return labels
