"""Binary codes whose Hamming distance approximates angular distance, and a search index over them.

A code holds the sign bits of a vector after a learned rotation (iterative quantization; Gong and
Lazebnik, 2011). It is split into substrings, each indexed in its own hash table (multi-index
hashing; Norouzi, Punjani and Fleet, 2012).
"""

import math
from functools import cache

import numpy as np
import pyarrow as pa

from ginigrid.llm.text_batches import flatten_bytes

N_SUBSTRINGS = 20
SUBSTRING_BITS = 12
CODE_BITS = N_SUBSTRINGS * SUBSTRING_BITS

_ROTATION_STEPS = 8
_NOT_RETRIEVED = CODE_BITS + 1
_TABLE_OFFSETS = np.arange(N_SUBSTRINGS, dtype=np.int32) << SUBSTRING_BITS


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms along the last axis, avoiding overflow and underflow."""
    return np.hypot.reduce(vectors, axis=-1, initial=0.0)


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Refine a random orthonormal matrix to reduce quantization error on the normalized sample."""
    unit_vectors = sample / l2_norms(sample)[:, None]
    rotation = _orthonormalize(
        np.random.default_rng(seed).normal(size=(sample.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        # Adding the current rotation regularizes directions in which the sample has no variance.
        rotation = _orthonormalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of bit-packed substrings."""
    bits = (vectors @ rotation > 0).reshape(len(vectors), N_SUBSTRINGS, SUBSTRING_BITS)
    return bits @ (1 << np.arange(SUBSTRING_BITS, dtype=np.int16))


def hamming_radius_for_cosine(cosine: float, deviations: float) -> int:
    """Return the mean Hamming distance at ``cosine`` plus ``deviations`` standard deviations."""
    flip_prob = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
    stddev = math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
    return min(math.ceil(CODE_BITS * flip_prob + deviations * stddev), CODE_BITS)


class SubstringTables:
    """Inverted index from a substring's position and value to the rows of the matching codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        buckets = (codes + _TABLE_OFFSETS).reshape(-1)
        sizes = np.bincount(buckets, minlength=N_SUBSTRINGS << SUBSTRING_BITS)
        rows = np.argsort(buckets, kind="stable").astype(np.int32) // N_SUBSTRINGS
        # Store buckets as binary values: Arrow copies those in bulk, but lists element by element.
        buffers = [
            None,
            pa.py_buffer(np.r_[0, sizes.cumsum()] * rows.itemsize),
            pa.py_buffer(rows),
        ]
        self._buckets = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given buckets."""
        return (
            flatten_bytes(self._buckets.take(buckets))[0].view(np.int32).astype(np.intp)
        )


class HammingBall:
    """Incremental range search that retrieves the codes near a query as ``radius`` increases."""

    def __init__(self, tables: SubstringTables, code: np.ndarray) -> None:
        self.radius, self.n_retrieved = -1, 0
        self._tables, self._code = tables, code
        self._distances = np.full(tables.words.shape[1], _NOT_RETRIEVED, np.uint8)

    def widen(self, radius: int) -> np.ndarray:
        """Expand the search and return all rows with a distance in (previous radius, radius]."""
        ranks, table_ids, flip_masks = _build_probe_sequence()
        new_probes = slice(*np.searchsorted(ranks, [self.radius, radius], "right"))
        buckets = (self._code + _TABLE_OFFSETS).take(
            table_ids[new_probes]
        ) ^ flip_masks[new_probes]
        is_hit = np.zeros(len(self._distances), bool)
        is_hit[self._tables.rows_in(buckets)] = True
        new_rows = np.flatnonzero(is_hit & (self._distances == _NOT_RETRIEVED))
        self.n_retrieved += len(new_rows)
        self._distances[new_rows] = sum(
            np.bitwise_count(words.take(new_rows) ^ query_word)
            for words, query_word in zip(self._tables.words, self._code.view(np.uint64))
        )
        previous_radius, self.radius = self.radius, radius
        return np.flatnonzero(
            (self._distances > previous_radius) & (self._distances <= radius)
        )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@cache
def _build_probe_sequence() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank, table ID and XOR mask of every probe, sorted by rank.

    The rank is ``flipped_bits * N_SUBSTRINGS + table_id``. The probes up to rank r form r + 1
    steps, each allowing one more flipped bit in one table. A code missed by all of them differs by
    at least one bit per step, so by the pigeonhole principle they find every code within r bits.
    """
    probes = np.arange(N_SUBSTRINGS << SUBSTRING_BITS, dtype=np.int32)
    table_ids, flip_masks = np.divmod(probes, 1 << SUBSTRING_BITS)
    ranks = np.bitwise_count(flip_masks).astype(np.int64) * N_SUBSTRINGS + table_ids
    order = np.argsort(ranks, kind="stable")
    return ranks[order], table_ids[order].astype(np.int64), flip_masks[order]
