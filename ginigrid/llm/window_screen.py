"""Hashing of word windows (n-grams), and a Bloom filter to rule out texts with no known window."""

import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from xxhash import xxh64_intdigest

_N_PROBES = 8
# 2**64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A word is a sequence of ASCII letters, digits and non-ASCII bytes. Only A-Z is lowercased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

Words = list[bytes]
# Parallel arrays of n-gram hashes and the index of each n-gram's source text.
Hashes = tuple[np.ndarray, np.ndarray]


def normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace each non-word byte with a space."""
    return text.translate(_NORMALISATION_TABLE)


def split_words(text: bytes) -> Words:
    """Split a text into lowercase words."""
    return normalise_text(text).split()


def window_hashes(items: Sequence[Words], window: int) -> Hashes:
    """Hash every n-gram of ``window`` words in each item. Shorter items are hashed whole."""
    widths = np.array([min(len(words), window) for words in items], np.int64)
    parts = []
    for width, hashes, text_indices in _hash_ngrams(items, set(widths.tolist()) - {0}):
        is_window = widths[text_indices] == width
        parts.append((hashes[is_window], text_indices[is_window]))
    return _concat_hashes(parts)


def add_to_bloom_filter(partition: np.ndarray, hashes: np.ndarray) -> None:
    """Set the bits for ``hashes`` in one Bloom filter partition, in place."""
    hash_state = hashes.view(np.uint64)
    for _ in range(_N_PROBES):
        hash_state, byte_offsets, masks = _next_probe(hash_state, len(partition))
        np.bitwise_or.at(partition, byte_offsets, masks)


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter over windows of the given ``widths``, partitioned by ``hash % len(pieces)``.

    There are no false negatives. At four bytes per window, the false positive rate is about 1 in
    170,000; it rises as the filter fills up.
    """

    widths: frozenset[int]
    pieces: np.ndarray = field(repr=False)

    def passed(self, texts: Sequence[Words]) -> Hashes:
        """Return the hashes and text indices of the n-grams that may be in the filter."""
        (n_partitions, partition_bytes), bits, matches = (
            self.pieces.shape,
            self.pieces.reshape(-1),
            [],
        )
        for _, hashes, text_indices in _hash_ngrams(texts, self.widths):
            candidates = np.arange(len(hashes))
            hash_state = hashes.view(np.uint64)
            partition_offsets = hashes % n_partitions * partition_bytes
            for _ in range(_N_PROBES):
                hash_state, byte_offsets, masks = _next_probe(
                    hash_state, partition_bytes
                )
                hit_indices = np.flatnonzero(
                    bits[partition_offsets[candidates] + byte_offsets] & masks
                )
                candidates = candidates[hit_indices]
                hash_state = hash_state[hit_indices]
            matches.append((hashes[candidates], text_indices[candidates]))
        return _concat_hashes(matches)

    def suspects(self, texts: Sequence[Words]) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a known window."""
        _, text_indices = self.passed(texts)
        return np.bincount(text_indices, minlength=len(texts)) > 0


def _next_probe(
    hash_state: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rehash and return the new state, with the byte offsets and bit masks to probe."""
    hash_state = (hash_state ^ (hash_state >> 32)) * _HASH_MULTIPLIER
    byte_offsets = ((hash_state >> 32) * n_bytes) >> 32
    return (
        hash_state,
        byte_offsets.view(np.int64),
        1 << ((hash_state >> 29).astype(np.uint8) & 7),
    )


def _hash_ngrams(
    texts: Sequence[Words], widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the hashes and source text indices of all n-grams of that width."""
    text_indices = np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64)
    )
    word_hashes = np.fromiter(
        map(xxh64_intdigest, chain.from_iterable(texts)), np.uint64, len(text_indices)
    )
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width - 1 :]
        end_text_indices = text_indices[width - 1 :]
        if width in widths:
            in_same_text = text_indices[: len(hashes)] == end_text_indices
            yield width, hashes[in_same_text].view(np.int64), end_text_indices[
                in_same_text
            ]


def _concat_hashes(parts: list[Hashes]) -> Hashes:
    hashes, text_indices = zip((np.empty(0, np.int64),) * 2, *parts)
    return np.concatenate(hashes), np.concatenate(text_indices)
