"""Inverted index from benchmark window (word n-gram) hashes to the item blocks containing them.

The index table can be arbitrarily large. Each task prefilters with a size-bounded Bloom filter, so
only a few candidate n-grams reach the lookup join. Neither stage produces false negatives; a hash
collision only costs an unnecessary scan.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.spreading import salted_lookup_join
from ginigrid.llm.text_batches import slice_by_bytes
from ginigrid.llm.window_screen import (
    WindowBloomFilter,
    Words,
    add_to_bloom_filter,
    window_hashes,
    split_words,
)
from ginigrid.workspace import ship_library, store

# Sized for about 100 MB of items. Beyond that, more false positives reach the lookup join.
MAX_SCREEN_BYTES = 64 << 20

_BYTES_PER_WINDOW = 4
_PIECE_BYTES = 1 << 20
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class WindowIndex:
    """A stored table of each window's ``hash`` and ``blocks``, with a broadcast Bloom filter."""

    windows: DataFrame
    screen: Broadcast

    def may_match(self, text: Column) -> Column:
        """Return true if the binary ``text`` contains an indexed window, with few false positives."""
        bloom_filter = self.screen

        @F.arrow_udf("boolean")
        def may_match(texts: pa.Array) -> pa.Array:
            match_masks = [
                bloom_filter.value.suspects(tokenised)
                for _, tokenised in _split_into_words(texts)
            ]
            return pa.array(np.concatenate([np.empty(0, bool), *match_masks]))

        return may_match(text)

    def blocks_to_visit(self, texts: DataFrame) -> DataFrame:
        """Return distinct candidate (``digest``, ``block``) pairs for (``digest``, ``text``) rows."""
        probes_df = texts.mapInArrow(
            partial(_probe_bloom_filter, self.screen), "digest binary, hash bigint"
        )
        # Salt the join to handle skew: a single passage may appear in a third of all texts.
        matches_df = salted_lookup_join(
            store(probes_df, "window-probes"), self.windows, "hash", "digest"
        )
        return matches_df.select(
            "digest", F.explode("blocks").alias("block")
        ).distinct()


def build_window_index(items: DataFrame, window: int) -> WindowIndex:
    """Index rows of ``block`` and binary ``text``. Each task builds one Bloom filter partition."""
    spark = items.sparkSession
    ship_library(spark)
    hashes_df = items.mapInArrow(
        partial(_extract_windows, window), "hash long, block long, width long"
    )
    by_hash_df = hashes_df.groupBy("hash").agg(
        F.collect_set("block"), F.collect_set("width")
    )
    windows_df = store(by_hash_df.toDF("hash", "blocks", "widths"), "windows")
    counts_by_width = dict(
        windows_df.select(F.explode("widths")).groupBy("col").count().collect()
    )
    n_bytes = min(
        max(_BYTES_PER_WINDOW * sum(counts_by_width.values()), 1), MAX_SCREEN_BYTES
    )
    bloom_filter = WindowBloomFilter(
        frozenset(counts_by_width),
        _build_bloom_partitions(windows_df.select("hash"), n_bytes),
    )
    return WindowIndex(
        windows_df.drop("widths"), spark.sparkContext.broadcast(bloom_filter)
    )


def _build_bloom_partitions(hashes_df: DataFrame, n_bytes: int) -> np.ndarray:
    n_partitions = math.ceil(n_bytes / _PIECE_BYTES)
    partitions = np.zeros((n_partitions, n_bytes // n_partitions), np.uint8)
    partitioned_df = hashes_df.repartitionById(
        n_partitions, F.pmod("hash", F.lit(n_partitions)).cast("int")
    )
    bitsets_df = partitioned_df.mapInArrow(
        partial(_fill_bloom_partitions, *partitions.shape), "number long, bits binary"
    )
    for partition_id, bits in bitsets_df.collect():
        partitions[partition_id] |= np.frombuffer(bits, np.uint8)
    return partitions


def _split_into_words(texts: pa.Array) -> Iterator[tuple[slice, list[Words]]]:
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        yield row_slice, [split_words(text) for text in texts[row_slice].to_pylist()]


def _extract_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, items in _split_into_words(batch["text"]):
            hashes, text_indices = window_hashes(items, window)
            widths = np.array([min(len(words), window) for words in items], np.int64)
            blocks = batch["block"][row_slice].take(text_indices)
            yield pa.record_batch(
                {"hash": hashes, "block": blocks, "width": widths[text_indices]}
            )


def _fill_bloom_partitions(
    n_pieces: int, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitions = defaultdict(partial(np.zeros, piece_bytes, np.uint8))
    for batch in batches:
        hashes = batch["hash"].to_numpy()
        for partition_id in np.unique(hashes % n_pieces).tolist():
            add_to_bloom_filter(
                partitions[partition_id], hashes[hashes % n_pieces == partition_id]
            )
    for partition_id, bits in partitions.items():
        yield pa.record_batch({"number": [partition_id], "bits": [bits.tobytes()]})


def _probe_bloom_filter(
    screen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in _split_into_words(batch["text"]):
            hashes, text_indices = screen.value.passed(texts)
            yield pa.record_batch(
                {
                    "digest": batch["digest"][row_slice].take(text_indices),
                    "hash": hashes,
                }
            )
