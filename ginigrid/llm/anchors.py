"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the 2**26 codewords of the Hamming code of length 31, a covering code of radius 1:
every 31-bit value has exactly one anchor within one bit, its *home* anchor. Each fingerprint is
replicated to the anchors within the covering radius plus the threshold, which include the home
anchors of all its near duplicates. At each anchor, these *visitors* (the probe side) are compared
with the *residents* (the build side), the fingerprints that have it as their home anchor.

A single code over all 64 bits would need thousands of replicas per fingerprint, so the code is
applied to each half. Fingerprints within 4 bits differ in at most 2 bits of the low half or at most
1 bit of the high half, which gives the per-half thresholds. A pair only needs to be compared at the
higher of its two home anchors, so lower anchors are skipped. This gives a replication factor of
about 90 with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.columns import hash_fraction
from ginigrid.llm.components import reduce_to_star_edges
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.reshape import union_by_name
from ginigrid.workspace import ship_library

MAX_DISTANCE = 7
CODE_LENGTH = 31
COVERING_RADIUS = 1

_CHECK_BITS = 5
_SAMPLES_PER_TILE = 32
_PAIR_BATCH_SIZE = 1 << 20
_LINK_BATCH_SIZE = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return (``node``, ``parent``) edges that connect near-duplicate fingerprints.

    The edges have the same connected components as the set of all pairs within ``max_distance``.
    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. A skewed anchor
    is split into tiles of about ``tile_rows`` residents and as many visitors, which are compared in
    separate tasks. Each task reduces its pairs to at most one edge per fingerprint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    ship_library(fingerprints.sparkSession)
    skewed_anchors = _estimate_skewed_anchors(fingerprints, max_distance, tile_rows)
    replicas = lookup_join(
        replicate_to_anchors(fingerprints, max_distance), skewed_anchors, ["anchor"]
    )
    tiled = replicas.select(
        "anchor", _assign_tiles().alias("tile"), "is_resident", "fingerprint"
    )
    partitioned = tiled.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile", "is_resident"
    )
    return partitioned.mapInArrow(
        partial(_find_edges_in_tiles, max_distance), "node bigint, parent bigint"
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit each fingerprint as a resident of its home anchors and a visitor of nearby anchors."""
    replica_dfs = []
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        if threshold < 0:
            continue
        value = F.shiftright("fingerprint", 32 * half).bitwiseAND(
            (1 << CODE_LENGTH) - 1
        )
        decoded = fingerprints.select(
            "fingerprint",
            (value + (half << CODE_LENGTH)).alias("value"),
            _syndrome(value).alias("syndrome"),
        ).withColumn("home", F.expr("value ^ shiftright(shiftleft(1L, syndrome), 1)"))
        flip_mask = F.explode(
            F.get(_flips_by_syndrome(COVERING_RADIUS + threshold), "syndrome")
        )
        visitors = decoded.withColumn("flips", flip_mask).filter(
            "value ^ flips >= home"
        )
        replica_dfs += [
            decoded.selectExpr("home AS anchor", "true AS is_resident", "fingerprint"),
            visitors.selectExpr(
                "value ^ flips AS anchor", "false AS is_resident", "fingerprint"
            ),
        ]
    return union_by_name(replica_dfs)


def _syndrome(value: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits.

    The result is 0 for an anchor, and otherwise the position of the bit to flip to reach one.
    """
    parity_bits = []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        parity_bits.append(
            F.shiftleft(
                F.bit_count(value.bitwiseAND(parity_mask)).bitwiseAND(1), check_bit
            )
        )
    return reduce(add, parity_bits)


def _flips_by_syndrome(radius: int) -> Column:
    """Return, for each syndrome, all XOR masks of at most ``radius`` bits that yield an anchor."""
    flip_masks = [[] for _ in range(1 << _CHECK_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), n_bits):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return F.from_json(F.lit(str(flip_masks)), "array<array<int>>")


def _estimate_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Estimate the tile grid dimensions of each skewed anchor from a sample.

    An estimate is sufficient because the grid only affects load balancing, not correctness.
    """
    sample_rate = min(_SAMPLES_PER_TILE / tile_rows, 1.0)
    sample = fingerprints.filter(hash_fraction(0, "fingerprint") < sample_rate)
    n_rows, n_columns = (
        F.greatest(
            F.ceil(F.count_if(side_filter) / (sample_rate * tile_rows)), F.lit(1)
        )
        for side_filter in (F.col("is_resident"), ~F.col("is_resident"))
    )
    grids = (
        replicate_to_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(n_rows, n_columns)
    )
    return grids.toDF("anchor", "n_rows", "n_columns").filter("n_rows * n_columns > 1")


def _assign_tiles() -> Column:
    """Replicate residents across one row of their anchor's grid, and visitors across one column."""
    return F.expr("""explode(CASE
            WHEN n_rows IS NULL THEN array(0L)
            WHEN is_resident THEN sequence(
                pmod(xxhash64(fingerprint), n_rows) * n_columns,
                (pmod(xxhash64(fingerprint), n_rows) + 1) * n_columns - 1)
            ELSE sequence(pmod(xxhash64(fingerprint), n_columns), n_rows * n_columns - 1, n_columns)
        END)""")


def _find_edges_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for replicas, tile_ends in _rebatch_by_tile(batches):
        for pairs in _find_near_pairs(replicas, tile_ends, max_distance):
            edge_buffer.append(reduce_to_star_edges(pairs))
            n_buffered += edge_buffer[-1].shape[1]
            if n_buffered >= _LINK_BATCH_SIZE:
                yield _build_edge_batch(edge_buffer)
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _build_edge_batch(edge_buffer)


def _build_edge_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(reduce_to_star_edges(np.hstack(edges))), names=["node", "parent"]
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each with its tiles' end offsets."""
    remainder = None
    for batch in batches:
        replicas = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchors = replicas["anchor"].to_numpy()
        tiles = replicas["tile"].to_numpy()
        tile_ends = (
            np.flatnonzero((anchors[1:] != anchors[:-1]) | (tiles[1:] != tiles[:-1]))
            + 1
        )
        last_boundary = tile_ends.max(initial=0)
        yield replicas[:last_boundary], tile_ends
        remainder = replicas[last_boundary:]
    if remainder is not None:
        yield remainder, np.array([len(remainder)])


def _find_near_pairs(
    replicas: pa.RecordBatch, tile_ends: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the resident-visitor pairs in each tile that differ in 1 to ``max_distance`` bits.

    Visitors must be sorted before residents within each tile.
    """
    fingerprints = replicas["fingerprint"].to_numpy()
    is_resident = replicas["is_resident"].to_numpy(zero_copy_only=False)
    residents = np.flatnonzero(is_resident)
    visitors = np.flatnonzero(~is_resident)
    tile_indices = np.searchsorted(tile_ends, residents, "right")
    tile_starts = np.r_[0, tile_ends][tile_indices]
    visitor_counts = np.searchsorted(visitors, residents) - np.searchsorted(
        visitors, tile_starts
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(visitor_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for rows, starts, counts in zip(
        *(
            np.split(array, split_points)
            for array in (residents, tile_starts, visitor_counts)
        )
    ):
        left = np.repeat(fingerprints[rows], counts)
        right = fingerprints[
            np.arange(len(left))
            + np.repeat(starts - np.cumsum(counts) + counts, counts)
        ]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        matches = np.flatnonzero((distances > 0) & (distances <= max_distance))
        if len(matches):
            yield np.stack([left[matches], right[matches]])
