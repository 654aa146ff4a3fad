"""Sparse hashed byte n-gram features for text, and logistic regression on those features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ginigrid.llm.text_batches import flatten_bytes

MAX_NGRAM_LENGTH = 4

_CHUNK_BYTES = 1 << 20
_SPACE = ord(" ")
# ASCII digits, punctuation and whitespace are all normalised to a space.
_WORD_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_NORMALISATION_TABLE = np.array(
    [byte if byte in _WORD_BYTES else _SPACE for byte in range(256)], np.uint8
)
# Fibonacci hashing: 2**32 / golden ratio, an odd multiplier that mixes each bit into the higher bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BATCH_ROWS, _EPOCHS, _MIN_STEPS = 64, 4, 400
_LEARNING_RATE, _FIRST_SQUARES = 0.5, 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> "SparseRows":
        bounds = self.bounds[rows.start : rows.stop + 1]
        value_slice = slice(bounds[0], bounds[-1])
        return SparseRows(
            bounds - bounds[0], self.columns[value_slice], self.values[value_slice]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector. Rows must be non-empty."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )


def ngram_vectors(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Encode each full lowercased text as the square roots of its 1- to 4-gram relative frequencies.

    Every vector therefore has unit L2 norm, regardless of text length. An n-gram may include the
    space after a word but never extends into the next word. Texts must be non-null, valid UTF-8.
    """
    space, separator = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    content, offsets = flatten_bytes(padded)
    key_type = np.uint32 if len(texts) << hash_bits <= 1 << 32 else np.uint64
    keys = np.empty(0, key_type)
    counts = np.empty(0, np.int64)
    for start in range(0, len(content), _CHUNK_BYTES):
        chunk_keys = _ngram_keys(content, offsets, start, hash_bits, key_type)
        chunk_key_counts = np.unique(chunk_keys, return_counts=True)
        keys, counts = (
            _merge_counts(keys, counts, *chunk_key_counts)
            if start
            else chunk_key_counts
        )
    row_offsets = np.searchsorted(
        keys >> key_type(hash_bits), np.arange(len(texts) + 1, dtype=key_type)
    )
    row_totals = np.repeat(
        np.add.reduceat(counts, row_offsets[:-1]), np.diff(row_offsets)
    )
    columns = (keys & key_type((1 << hash_bits) - 1)).astype(np.int32)
    return SparseRows(
        row_offsets, columns, np.sqrt((counts / row_totals).astype(np.float32))
    )


def fit_logistic(
    batches: list[SparseRows],
    weighted_labels: list[np.ndarray],
    hash_bits: int,
    seed: int,
) -> np.ndarray:
    """Fit logistic regression with AdaGrad and return the weights.

    In ``weighted_labels``, each value's sign is the class and its magnitude is the sample weight.
    """
    weights = np.zeros(1 << hash_bits, np.float32)
    squared_gradient_sum = np.full(len(weights), _FIRST_SQUARES)
    minibatches = [
        (rows[start : start + _BATCH_ROWS], labels[start : start + _BATCH_ROWS])
        for rows, labels in zip(batches, weighted_labels)
        for start in range(0, len(rows), _BATCH_ROWS)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(max(_EPOCHS, -(-_MIN_STEPS // len(minibatches)))):
        for rows, labels in map(
            minibatches.__getitem__, rng.permutation(len(minibatches))
        ):
            error_probs = np.exp(
                -np.logaddexp(0, np.sign(labels) * rows.times(weights))
            )
            residuals = np.repeat(
                labels * error_probs / _BATCH_ROWS, np.diff(rows.bounds)
            )
            gradient = np.bincount(rows.columns, residuals * rows.values, len(weights))
            squared_gradient_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _ngram_keys(
    content: np.ndarray, offsets: np.ndarray, start: int, hash_bits: int, key_type: type
) -> np.ndarray:
    """Return a packed (row index, hash) key for each n-gram that begins in the chunk at ``start``."""
    size = min(_CHUNK_BYTES, len(content) - start)
    chunk = np.full(size + MAX_NGRAM_LENGTH - 1, _SPACE, np.uint8)
    raw_bytes = content[start : start + len(chunk)]
    chunk[: len(raw_bytes)] = _NORMALISATION_TABLE.take(raw_bytes)
    row_prefixes = np.arange(len(offsets) - 1, dtype=key_type) << key_type(hash_bits)
    prefix_per_byte = np.repeat(
        row_prefixes, np.diff(np.clip(offsets, start, start + size))
    )
    is_letter = chunk != _SPACE

    # Emit a placeholder n-gram with hash 0 for every text so that no vector is empty.
    keys = [row_prefixes[(offsets[:-1] >= start) & (offsets[:-1] < start + size)]]
    ngrams = np.zeros(size, np.uint32)
    is_valid = is_letter[:size]
    for last_index in range(MAX_NGRAM_LENGTH):
        ngrams = (ngrams << 8) | chunk[last_index : last_index + size]
        if last_index == 1:
            is_valid = is_valid | is_letter[1 : size + 1]
        elif last_index > 1:
            is_valid = is_valid & is_letter[last_index - 1 : last_index - 1 + size]
        keys.append(
            (prefix_per_byte | ((ngrams * _HASH_MULTIPLIER) >> (32 - hash_bits)))[
                is_valid
            ]
        )
    return np.concatenate(keys)


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    merged_keys, inverse_indices = np.unique(np.r_[keys, new_keys], return_inverse=True)
    return merged_keys, np.bincount(inverse_indices, np.r_[counts, new_counts]).astype(
        np.int64
    )
