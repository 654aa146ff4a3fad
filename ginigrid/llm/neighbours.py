"""Approximate maximum inner product search using multi-index hashing.

The index is partitioned into bounded-size segments of vectors with similar norm and direction.
Within a segment, a query retrieves all codes within a Hamming radius and reranks the candidates
using the original vectors. The radius is derived from the query's top-k threshold (the ``floor``
column), which is the score a candidate must beat.

Each query first probes its most promising segment to obtain an initial threshold. A directory of
:mod:`~ginigrid.llm.cones` then routes it only to the segments that could beat that threshold. These
are probed in rounds of increasing size, and each round tightens the threshold for the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from ginigrid.llm import binary_codes, cones, segments
from ginigrid.llm.segments import SearchMetrics, matrix_to_lists, lists_to_matrix
from ginigrid.llm.spreading import bounded_sample, meet_in_tasks
from ginigrid.operators.sequences import sort_with_positions
from ginigrid.workspace import ship_library, store

MAX_TRAINING_ROWS = 10_000

_MAX_LANDMARKS = 4096
# Norms within a band differ by less than a factor of sqrt(2).
_BANDS_PER_DOUBLING = 2
_N_BANDS = 1 << 13
_N_WIDTH_BANDS = 1 << 5
# Approximate number of cone axis components per page. Each task holds one page in memory.
_PAGE_NUMBERS = 1 << 21
_ROUND_GROWTH_FACTOR = 8
_MIN_BLOCK_ROWS = 64


@dataclass(frozen=True)
class VectorIndex:
    """The persisted index ``entries`` and the rotation matrix used to compute their binary codes.

    Each entry has a ``vec_id``, ``vector``, ``code``, ``digest`` and ``segment``. Some entries also
    store a bounding ``cone`` of their segment.
    """

    entries: DataFrame
    rotation: np.ndarray = field(repr=False)

    def search(
        self,
        queries: DataFrame,
        k: int,
        deviations: float = 1.5,
        block_rows: int = 32_768,
        effort: SearchMetrics | None = None,
    ) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours per query (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product
        in double precision. Ties are broken by the smaller id, and the entry with the query's own
        id is excluded. Queries are filtered as in :func:`build_index`. The result is empty if there
        are no valid queries or the index is empty.

        Increasing ``deviations`` widens the Hamming radius. At 1.5, recall is about 93% for the
        ``k``-th neighbour and higher for nearer ones. ``block_rows`` sets the queries per task.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        effort = effort or SearchMetrics(queries.sparkSession)
        encoded = _select_valid_vectors(queries).withColumn(
            "code", _code(self.rotation)
        )
        stored_queries = store(
            encoded.withColumnRenamed("vec_id", "query_id"), "queries"
        )
        directory = _SegmentDirectory(
            self._needed_cones(k), len(self.rotation), k, block_rows, effort
        )
        search_fn = partial(segments.search, k=k, deviations=deviations, effort=effort)

        def probe_segments(routes: DataFrame, top_k: DataFrame | None) -> DataFrame:
            probes = routes.join(
                _with_top_k_thresholds(stored_queries, top_k, k), "query_id"
            ).where("bound >= floor")
            candidates = _cogroup_in_blocks(
                self.entries,
                probes,
                "segment",
                search_fn,
                segments.CANDIDATES_SCHEMA,
                block_rows,
            )
            return _select_top_k(
                (
                    candidates
                    if top_k is None
                    else candidates.unionByName(top_k.drop("rank"))
                ),
                k,
            )

        initial_routes = directory.first_routes(
            _with_top_k_thresholds(stored_queries, None, k)
        )
        top_k = probe_segments(initial_routes, None)
        routes = directory.routes(_with_top_k_thresholds(stored_queries, top_k, k))
        remaining_routes = store(
            routes.join(initial_routes, ["query_id", "segment"], "left_anti"), "routes"
        )
        for probe_ranks in _search_rounds(
            remaining_routes.agg(F.max("turn") + 1).first()[0] or 0
        ):
            top_k = probe_segments(
                remaining_routes.where(
                    F.col("turn").between(probe_ranks[0], probe_ranks[-1])
                ),
                top_k,
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _needed_cones(self, k: int) -> DataFrame:
        """Return (``segment``, ``cone``) rows, pruning segments of duplicates that cannot win a tie."""
        segment_stats = self.entries.groupBy("segment").agg(
            F.collect_list("cone").alias("cones"),
            F.min("vec_id").alias("first_id"),
            F.when(F.count("*") > k, F.max("vec_id")).alias("enough_by"),
            F.expr(
                "if(min(digest) = max(digest), min(digest), xxhash64(segment)) AS content"
            ),
        )
        cutoff_id = F.min("enough_by").over(Window.partitionBy("content"))
        required_segments = segment_stats.withColumn(
            "late", F.col("first_id") > cutoff_id
        ).where("late IS NOT TRUE")
        return store(
            required_segments.select("segment", F.explode("cones").alias("cone")),
            "cones",
        )


def build_index(
    vectors: DataFrame,
    segment_rows: int = 32_768,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all rows (``vec_id``, ``embedding``).

    Only the rotation and the landmarks used to co-locate similar vectors are fitted on a sample,
    which has at most ``max_training_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or that contain
    a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. Vectors with more than twice the median number of components are placed
    in separate segments, which are searched exhaustively. Other columns are ignored, and empty input
    gives an empty index.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = store(_select_valid_vectors(vectors), "vectors")
    dimensions = _infer_dimensions(valid_vectors)
    truncated = valid_vectors.withColumn("vector", F.slice("vector", 1, dimensions))
    sample_table = bounded_sample(
        truncated, "vec_id", max_training_rows, seed
    ).toArrow()
    sample = lists_to_matrix(sample_table["vector"], dimensions)
    sample = sample[sample.any(axis=1)]
    rotation = binary_codes.learn_rotation(sample, seed)
    encoded = valid_vectors.withColumns(
        {"code": _code(rotation), "digest": F.xxhash64("vector")}
    )
    segmented = _with_segments(encoded, sample, segment_rows)
    schema = StructType(list(segmented.schema)).add(
        "cone", from_arrow_type(segments.CONE_TYPE)
    )

    def with_cones(entries: pa.Table) -> pa.Table:
        return segments.with_cones(entries, dimensions)

    entries = segmented.groupBy("segment").applyInArrow(with_cones, schema)
    return VectorIndex(store(entries, "vector-index"), rotation)


class _SegmentDirectory:
    """Routes queries to segments by cogrouping query blocks with bounded-size pages of cones."""

    def __init__(
        self,
        segment_cones: DataFrame,
        dimensions: int,
        k: int,
        block_rows: int,
        effort: SearchMetrics,
    ) -> None:
        self._n_pages = max(
            math.ceil(segment_cones.count() * dimensions / _PAGE_NUMBERS), 1
        )
        self._pages = segment_cones.withColumn(
            "page", F.pmod(F.xxhash64("segment"), F.lit(self._n_pages))
        )
        self._route = partial(segments.route, k=k, effort=effort)
        self._block_rows = block_rows

    def routes(self, queries: DataFrame, n_turns: float = math.inf) -> DataFrame:
        """Return the segments that could beat each query's threshold.

        The ``turn`` column is the segment's probe order within its page.
        """
        replicated_queries = queries.withColumn(
            "page", F.expr(f"explode(sequence(0L, {self._n_pages - 1}))")
        )
        route_fn = partial(self._route, n_turns=n_turns)
        return _cogroup_in_blocks(
            self._pages,
            replicated_queries,
            "page",
            route_fn,
            segments.ROUTES_SCHEMA,
            self._block_rows,
        )

    def first_routes(self, queries: DataFrame) -> DataFrame:
        """Return the most promising segment for each query."""
        best_route = F.max(F.struct("promise", "segment", "bound")).alias("choice")
        best_routes = (
            self.routes(queries, n_turns=1).groupBy("query_id").agg(best_route)
        )
        return store(best_routes.select("query_id", "choice.*"), "routes")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def _infer_dimensions(vectors: DataFrame) -> int:
    """Return the largest vector dimension that is at most twice the median."""
    size_stats = vectors.selectExpr(
        "collect_set(size(vector)) AS sizes", "median(size(vector)) AS usual"
    )
    return (
        size_stats.selectExpr(
            "array_max(filter(sizes, size -> size <= 2 * usual))"
        ).first()[0]
        or 1
    )


def _code(rotation: np.ndarray) -> Column:
    @F.arrow_udf("array<smallint>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            binary_codes.encode(lists_to_matrix(vectors, len(rotation)), rotation)
        )

    return encode_vectors("vector")


def _with_segments(
    entries: DataFrame, sample: np.ndarray, segment_rows: int
) -> DataFrame:
    """Add a ``segment`` column by sorting each band by landmark and splitting it into ranges."""
    dimensions = sample.shape[1]
    sample = sample if len(sample) else np.ones((1, dimensions))
    log_median_norm = math.log2(np.median(binary_codes.l2_norms(sample)))
    landmarks = entries.sparkSession.sparkContext.broadcast(
        cones.order_by_nearest_neighbor(sample[:_MAX_LANDMARKS])
    )

    @F.arrow_udf("band bigint, landmark int")
    def assign_band_and_landmark(vector_lists: pa.Array) -> pa.Array:
        vectors = lists_to_matrix(vector_lists, dimensions)
        dimension_ratios = pc.list_value_length(vector_lists).to_numpy() / dimensions
        bands = _assign_bands(
            binary_codes.l2_norms(vectors), log_median_norm, dimension_ratios
        )
        nearest_landmarks = cones.find_nearest_landmarks(vectors, landmarks.value)
        return pa.StructArray.from_arrays(
            [bands, nearest_landmarks], ["band", "landmark"]
        )

    assigned = entries.withColumn("place", assign_band_and_landmark("vector")).select(
        *entries.columns, "place.*"
    )
    sort_keys = "landmark", "code", "digest", "vec_id"
    sorted_entries = sort_with_positions(
        store(assigned, "vector-places"), ["band"], *sort_keys
    )
    # Halve the rows per segment each time the dimension doubles, to bound the segment's matrix size.
    n_rows_expr = f"greatest(shiftright({segment_rows}, int(band DIV {_N_BANDS})), 1)"
    segment_expr = f"(position - 1) DIV {n_rows_expr} * {_N_BANDS * _N_WIDTH_BANDS} + band AS segment"
    return sorted_entries.selectExpr(*entries.columns, segment_expr)


def _assign_bands(
    norms: np.ndarray, log_median_norm: float, dimension_ratios: np.ndarray
) -> np.ndarray:
    """Bucket vectors into log-scale norm bands centred on the median norm.

    Oversized vectors go into higher bands instead, one per doubling of the dimension.
    """
    with np.errstate(divide="ignore"):
        band_offsets = np.round(
            _BANDS_PER_DOUBLING * (np.log2(norms) - log_median_norm)
        )
    norm_bands = np.clip(np.nan_to_num(band_offsets) + _N_BANDS // 2, 0, _N_BANDS - 1)
    return np.where(
        dimension_ratios > 1, np.ceil(np.log2(dimension_ratios)) * _N_BANDS, norm_bands
    ).astype(np.int64)


def _cogroup_in_blocks(
    index_df: DataFrame,
    queries: DataFrame,
    key: str,
    func: partial,
    schema: str,
    block_rows: int,
) -> DataFrame:
    return meet_in_tasks(
        index_df, queries, key, func, schema, F.lit(1), block_rows, _MIN_BLOCK_ROWS
    )


def _with_top_k_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add the score and id of each query's current ``k``-th neighbour, which candidates must beat."""
    defaults = {"floor": F.lit(-math.inf), "floor_id": F.lit(np.iinfo(np.int64).max)}
    if top_k is None:
        return queries.withColumns(defaults)
    kth_neighbours = top_k.where(F.col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    joined = queries.join(
        kth_neighbours.toDF("query_id", *defaults), "query_id", "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return store(
        candidates.withColumn("rank", rank).where(F.col("rank") <= k), "neighbours"
    )


def _search_rounds(n_turns: int) -> Iterator[range]:
    start, stop = 0, _ROUND_GROWTH_FACTOR
    while start < n_turns:
        yield range(start, min(stop, n_turns))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR
