"""Word vectors learned by random indexing (Kanerva et al., 2000) in one pass over a corpus.

Every token has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of adjacent tokens over all its occurrences, so tokens used in similar contexts get similar
vectors. Tokens are hashed into a fixed number of buckets, which bounds the size of the embedding
table regardless of corpus size.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.columns import text_bytes
from ginigrid.llm.text_batches import slice_by_bytes, flatten_bytes
from ginigrid.workspace import ship_library

N_HASH_BUCKETS = 1 << 15

_SLICE_BYTES = 2 << 20
_N_NONZEROS = 4

# A token is a run of bytes of one class: letters (including all non-ASCII bytes), digits, line
# breaks or symbols. Case is preserved because all-caps text is a quality signal.
_BLANK, _SYMBOL, _LETTER, _DIGIT, _LINE_BREAK = range(5)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(b" \t\r\x0b\x0c")] = _BLANK
_BYTE_CLASSES[[*string.ascii_letters.encode(), *range(0x80, 0x100)]] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[ord("\n")] = _LINE_BREAK
# A token's hash is the sum of this table's entries for its byte bigrams.
_PAIR_HASHES = np.random.RandomState(0).randint(0, 1 << 32, 1 << 16, dtype=np.uint32)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per token hash bucket."""

    table: np.ndarray = field(repr=False)

    @property
    def n_features(self) -> int:
        """The number of features in a pooled vector."""
        return 2 * self.table.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's token vectors into one feature row, or zeros if it has no tokens.

        The features are the mean and standard deviation of the vectors, the L2 norms of both, and
        the logs of the token count and the distinct-token ratio.
        """
        pooled = np.zeros((len(texts), self.n_features), np.float32)
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            buckets, offsets = _hash_tokens(texts[row_slice], len(self.table))
            for row, (start, end) in enumerate(pairwise(offsets), row_slice.start):
                if end > start:
                    pooled[row] = self._pool_one(buckets[start:end])
        return pooled

    def _pool_one(self, buckets: np.ndarray) -> np.ndarray:
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        vectors = self.table[unique_buckets]
        weights = (counts / len(buckets)).astype(np.float32)
        mean = weights @ vectors
        std = np.sqrt(np.maximum(weights @ np.square(vectors) - mean * mean, 0))
        norms = np.sqrt([mean @ mean, std @ std])
        count_features = np.log([len(buckets), len(unique_buckets) / len(buckets)])
        return np.concatenate([mean, std, norms, count_features])


def learn_word_vectors(
    docs_df: DataFrame,
    n_buckets: int = N_HASH_BUCKETS,
    dimensions: int = 64,
    seed: int = 0,
) -> WordVectors:
    """Learn unsupervised word vectors from the contexts of every token in the ``text`` column.

    Each task emits one row of integer sums per bucket, so the result is independent of
    partitioning.
    """
    ship_library(docs_df.sparkSession)
    rng = np.random.default_rng(seed)
    # Non-zero positions of each index vector: even rows contribute +1 and odd rows contribute -1.
    places = rng.integers(0, dimensions, (_N_NONZEROS, n_buckets), dtype=np.int32)
    partial_sums_df = docs_df.select(text_bytes().alias("text")).mapInArrow(
        partial(_sum_contexts, places, dimensions), "slot int, sums array<bigint>"
    )
    sum_exprs = [
        F.sum(F.get("sums", dim)).alias(f"sum_{dim}") for dim in range(dimensions)
    ]
    totals = partial_sums_df.groupBy("slot").agg(*sum_exprs).toArrow()
    buckets, *sums = (column.to_numpy() for column in totals.columns)

    context_vectors, index_vectors = np.zeros((2, n_buckets, dimensions), np.float32)
    for dim, column in enumerate(sums):
        context_vectors[buckets, dim] = column
    for row, dim in enumerate(places):
        index_vectors[np.arange(n_buckets), dim] += (-1) ** row
    # Frequent tokens bias all context vectors in one uninformative direction, so project it out.
    # Adding a token's own index vector distinguishes it from tokens with the same contexts.
    common_direction = _l2_normalise(context_vectors.sum(axis=0))
    context_vectors -= np.outer(context_vectors @ common_direction, common_direction)
    return WordVectors(
        _l2_normalise(_l2_normalise(context_vectors) + _l2_normalise(index_vectors))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _hash_tokens(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token buckets, and each text's start offset plus the final end."""
    content, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(content)
    is_start = np.ones(len(content) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    bigrams = content.astype(np.uint16)
    bigrams[1:] |= (bigrams[:-1] * ~is_start[1:-1]) << 8
    hashes = np.add.reduceat(_PAIR_HASHES.take(bigrams), starts, dtype=np.uint32)
    tokens = np.flatnonzero(byte_classes[starts] != _BLANK)
    return (hashes[tokens] % n_buckets).astype(np.int32), np.searchsorted(
        starts[tokens], offsets
    )


def _sum_contexts(
    places: np.ndarray, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_buckets = places.shape[1]
    sums = np.zeros((n_buckets, dimensions), np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            buckets, text_offsets = _hash_tokens(batch["text"][row_slice], n_buckets)
            has_previous = np.ones(len(buckets) + 1, bool)
            has_previous[text_offsets] = False
            left = buckets[:-1][has_previous[1:-1]]
            right = buckets[has_previous[:-1]]
            for token, neighbour in ((left, right), (right, left)):
                row_offset = token.astype(np.int64) * dimensions
                for row, dims in enumerate(places):
                    np.add.at(
                        sums.reshape(-1), row_offset + dims.take(neighbour), (-1) ** row
                    )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    offsets = np.arange(len(nonzero_buckets) + 1, dtype=np.int32) * dimensions
    yield pa.record_batch(
        {
            "slot": nonzero_buckets,
            "sums": pa.ListArray.from_arrays(
                offsets, sums[nonzero_buckets].reshape(-1)
            ),
        }
    )
