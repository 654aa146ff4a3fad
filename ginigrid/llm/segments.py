"""Executor-side vector index operations: compute bounding cones, route queries, search segments."""

import math
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ginigrid.llm import binary_codes
from ginigrid.llm.binary_codes import (
    CODE_BITS,
    N_SUBSTRINGS,
    HammingBall,
    SubstringTables,
)
from ginigrid.llm.cones import Cones

CONE_TYPE = pa.struct(
    {
        "axis": pa.list_(pa.float64()),
        "cosine": pa.float64(),
        "shortest": pa.float64(),
        "longest": pa.float64(),
        "n_rows": pa.int64(),
    }
)
ROUTES_SCHEMA = (
    "query_id bigint, segment bigint, turn bigint, promise double, bound double"
)
CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"

_RADIUS_STEP = 24
# Queries are batched so that each batch's matrix has roughly this many elements.
_ELEMENTS_PER_SLICE = 1 << 18


class SearchMetrics:
    """Accumulators that track search cost. Retried tasks are counted again.

    ``cones`` counts cone tests, ``visits`` counts query-segment pairs searched, and ``codes``
    counts the binary codes retrieved by probes.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.cones, self.visits, self.codes = (
            spark.sparkContext.accumulator(0) for _ in range(3)
        )


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width``."""
    if max_list_length(lists) > width:
        lists = pc.list_slice(lists, 0, width)
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    values = pa.array(matrix.reshape(-1))
    return pa.FixedSizeListArray.from_arrays(values, matrix.shape[1]).cast(
        pa.list_(values.type)
    )


def max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest list."""
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def with_cones(entries: pa.Table, dimensions: int) -> pa.Table:
    """Add a ``cone`` column with the segment's bounding cones, one per row, padded with nulls."""
    if max_list_length(entries["vector"]) > dimensions:
        cones = Cones.boundless(dimensions)
    else:
        cones = Cones.around(
            lists_to_matrix(entries.sort_by("vec_id")["vector"], dimensions)
        )
    columns = asdict(cones) | {"axis": matrix_to_lists(cones.axis)}
    structs = pa.StructArray.from_arrays(
        [columns[name] for name in CONE_TYPE.names], fields=list(CONE_TYPE)
    )
    padded = pa.concat_arrays(
        [structs, pa.nulls(len(entries) - len(structs), CONE_TYPE)]
    )
    return entries.append_column("cone", padded)


def route(
    page: pa.Table, queries: pa.Table, k: int, n_turns: float, effort: SearchMetrics
) -> pa.Table:
    """Route each query to the segments in a ``page`` of cones that may reach its score threshold.

    The threshold is the query's ``floor``. Segments are ranked by estimated score (``promise``),
    with the zero-based rank in ``turn``, and only the top ``n_turns`` are returned. A cone counts
    towards the estimate only if it could supply all ``k`` neighbours and so establish a threshold.
    """
    page = page.take(pc.sort_indices(page["segment"]))
    segments, starts = np.unique(page["segment"].to_numpy(), return_index=True)
    cones = _cones_from_structs(page["cone"])
    routes = []
    for batch in _slice_queries(queries, max(cones.axis.shape)):
        estimates, cone_bounds = cones.scores(
            lists_to_matrix(batch["vector"], cones.axis.shape[1])
        )
        priority = np.maximum.reduceat(
            np.where(cones.n_rows > k, estimates, -np.inf), starts, axis=1
        )
        order = np.argsort(-priority, axis=1, kind="stable")
        segment_bounds = np.take_along_axis(
            np.maximum.reduceat(cone_bounds, starts, axis=1), order, axis=1
        )
        is_candidate = segment_bounds >= batch["floor"].to_numpy()[:, None]
        ranks = is_candidate.cumsum(axis=1) - 1
        rows, cols = np.nonzero(is_candidate & (ranks < n_turns))
        segment_indices = order[rows, cols]
        columns = {
            "query_id": batch["query_id"].to_numpy()[rows],
            "segment": segments[segment_indices],
            "turn": ranks[rows, cols],
            "promise": priority[rows, segment_indices],
            "bound": segment_bounds[rows, cols],
        }
        routes.append(pa.table(columns))
    effort.cones.add(len(queries) * len(page))
    return pa.concat_tables(routes).combine_chunks()


def search(
    entries: pa.Table,
    queries: pa.Table,
    k: int,
    deviations: float,
    effort: SearchMetrics,
) -> pa.Table:
    """Return up to ``k`` entries of one segment per query that rank at or above its ``floor``."""
    index = _SegmentIndex(entries, k, deviations)
    results = []
    for batch in _slice_queries(queries, max(index.width, len(index.cones.axis))):
        vectors = lists_to_matrix(batch["vector"], index.width)
        _, upper_bounds = index.cones.scores(vectors[:, : index.dimensions])
        for query_id, threshold, threshold_id, *query_args in zip(
            *(batch[name].to_pylist() for name in ("query_id", "floor", "floor_id")),
            vectors,
            lists_to_matrix(batch["code"], N_SUBSTRINGS, np.int16),
            upper_bounds,
        ):
            ids, scores = index.nearest(query_id, threshold, *query_args)
            qualifies = (scores > threshold) | (
                (scores == threshold) & (ids <= threshold_id)
            )
            results.append(
                (np.full(qualifies.sum(), query_id), ids[qualifies], scores[qualifies])
            )
    effort.visits.add(len(queries))
    effort.codes.add(index.n_retrieved)
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


class _SegmentIndex:
    """An in-memory index of one segment: substring tables for probing, vectors for reranking."""

    def __init__(self, entries: pa.Table, k: int, deviations: float) -> None:
        self._k, self._deviations = k, deviations
        self.cones = _cones_from_structs(entries["cone"].drop_null())
        self.n_retrieved = 0
        self.dimensions = self.cones.axis.shape[1]
        self.width = max(max_list_length(entries["vector"]), self.dimensions)
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = lists_to_matrix(entries["vector"], self.width)
        self._tables = SubstringTables(
            lists_to_matrix(entries["code"], N_SUBSTRINGS, np.int16)
        )

    def nearest(
        self,
        query_id: int,
        threshold: float,
        vector: np.ndarray,
        code: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` nearest neighbours.

        The Hamming radius grows until it covers the entries that could beat the current top ``k``
        or ``threshold``.
        """
        norm = float(binary_codes.l2_norms(vector))
        ball = HammingBall(self._tables, code)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        while ball.radius < (
            target_radius := self._radius_to_beat(threshold, norm, upper_bounds)
        ):
            # Stop one step short of a known target radius, since closer matches may shrink it.
            interim_radius = (
                target_radius - _RADIUS_STEP if threshold > -math.inf else 0
            )
            rows = ball.widen(
                min(max(ball.radius + _RADIUS_STEP, interim_radius), target_radius)
            )
            rows = rows[self._ids[rows] != query_id]
            # Unlike `@`, einsum gives identical vectors identical scores regardless of row position.
            scores = np.append(
                scores, np.einsum("ij,j->i", self._vectors.take(rows, 0), vector)
            )
            ids = np.append(ids, self._ids[rows])
            if len(ids) >= self._k:
                threshold = max(
                    threshold, float(np.partition(scores, -self._k)[-self._k])
                )
            ids = ids[scores >= threshold]
            scores = scores[scores >= threshold]
        self.n_retrieved += ball.n_retrieved
        top_k = np.lexsort((ids, -scores))[: self._k]
        return ids[top_k], scores[top_k]

    def _radius_to_beat(
        self, threshold: float, norm: float, upper_bounds: np.ndarray
    ) -> int:
        """Return the Hamming radius for the widest angle at which ``threshold`` is reachable.

        Only cones whose upper bound meets the threshold are considered.
        """
        # Binary codes do not encode components beyond the indexed dimensions.
        if (
            threshold == -math.inf
            or self.width > self.dimensions
            or not 0 < norm < math.inf
        ):
            return CODE_BITS
        is_candidate = upper_bounds >= threshold
        cones = self.cones
        if not is_candidate.any():
            return -1
        best_norm = (
            cones.longest[is_candidate].max()
            if threshold > 0
            else cones.shortest[is_candidate].min()
        )
        return binary_codes.hamming_radius_for_cosine(
            threshold / norm / float(best_norm), self._deviations
        )


def _cones_from_structs(structs: pa.ChunkedArray) -> Cones:
    columns = dict(zip(CONE_TYPE.names, structs.flatten()))
    axis = columns.pop("axis")
    return Cones(
        lists_to_matrix(axis, max_list_length(axis)),
        *(column.to_numpy() for column in columns.values()),
    )


def _slice_queries(queries: pa.Table, elements_per_query: int) -> Iterator[pa.Table]:
    batch_size = max(_ELEMENTS_PER_SLICE // elements_per_query, 1)
    return (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    )
