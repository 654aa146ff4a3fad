"""Tests for nearest-neighbour search with multi-index hashing, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ginigrid.llm import binary_codes, neighbours
from ginigrid.llm.cones import Cones
from ginigrid.llm.neighbours import build_index
from ginigrid.llm.segments import SearchMetrics
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def spread_out(rng):
    vectors = rng.normal(size=(3000, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered_and_uneven(rng):
    vectors = (
        rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)]
        + 0.4 * rng.normal(size=(3000, 24))
        + 0.5
    )
    return vectors * rng.lognormal(0, 0.3, (3000, 1))


def make_clustered_vectors(n_rows, rng):
    """Generate Gaussian clusters of about 100 vectors each."""
    centres = rng.normal(size=(n_rows // 100, 64))
    return centres[rng.integers(0, len(centres), n_rows)] + 0.3 * rng.normal(
        size=(n_rows, 64)
    )


def measure_recall_and_cost(spark, vectors, segment_rows, k=10):
    """Query every 20th vector and return recall@k against exact inner-product search, plus search metrics."""
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    metrics = SearchMetrics(spark)
    results = (
        build_index(df, segment_rows)
        .search(df.where("vec_id % 20 = 0"), k, effort=metrics)
        .collect()
    )
    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    expected = {
        (query_id, vec_id)
        for query_id, query_scores in zip(query_ids, scores)
        for vec_id in np.argsort(-query_scores)[:k]
    }
    assert len(results) == len(expected)
    return (
        len(expected & {(row.query_id, row.vec_id) for row in results}) / len(expected),
        metrics,
    )


def test_probing_retrieves_exactly_the_codes_within_the_radius():
    vectors = np.random.default_rng(0).normal(size=(3000, 3))
    codes = binary_codes.encode(vectors, binary_codes.learn_rotation(vectors, seed=0))
    tables = binary_codes.SubstringTables(codes)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    incremental_ball = binary_codes.HammingBall(tables, codes[0])
    for radius in range(binary_codes.CODE_BITS + 1):
        within_radius = binary_codes.HammingBall(tables, codes[0]).widen(radius)
        assert np.array_equal(within_radius, np.flatnonzero(distances <= radius))
        assert np.array_equal(
            incremental_ball.widen(radius), np.flatnonzero(distances == radius)
        )


def test_learned_rotation_is_orthonormal_and_reduces_quantization_loss():
    vectors = clustered_and_uneven(np.random.default_rng(0))
    learned, baseline = (
        binary_codes.learn_rotation(sample, seed=0) for sample in (vectors, vectors[:0])
    )
    assert np.allclose(learned @ learned.T, np.eye(24))
    assert np.abs(vectors @ learned).sum() > 1.05 * np.abs(vectors @ baseline).sum()


@pytest.mark.parametrize("make", [spread_out, clustered_and_uneven])
def test_scores_do_not_exceed_cone_upper_bounds(make):
    rng = np.random.default_rng(3)
    for vectors in (make(rng), make(rng)[:1], np.repeat(make(rng)[:2], 50, axis=0)):
        queries = np.r_[
            vectors[:50],
            -vectors[:50],
            7 * rng.normal(size=(50, vectors.shape[1])),
            0 * vectors[:1],
        ]
        cones = Cones.around(vectors)
        assert cones.n_rows.sum() == len(vectors)
        assert (
            cones.scores(queries)[1].max(axis=1) >= (queries @ vectors.T).max(axis=1)
        ).all()


def test_probe_cost_grows_less_than_6x_for_4x_clustered_rows(spark):
    (small_recall, small_cost), (large_recall, large_cost) = (
        measure_recall_and_cost(
            spark, make_clustered_vectors(n_rows, np.random.default_rng(4)), 1000
        )
        for n_rows in (6000, 24_000)
    )
    assert min(small_recall, large_recall) >= 0.95
    assert (
        large_cost.visits.value < 6 * small_cost.visits.value
        and large_cost.codes.value < 6 * small_cost.codes.value
    )
    assert large_cost.visits.value < 3 * 1200


def test_large_norm_outlier_does_not_inflate_probe_cost(spark):
    vectors = make_clustered_vectors(6000, np.random.default_rng(5))
    _, baseline_cost = measure_recall_and_cost(spark, vectors, 6000)
    vectors[1] *= 10
    recall, outlier_cost = measure_recall_and_cost(spark, vectors, 6000)
    assert (
        recall >= 0.95
        and outlier_cost.codes.value
        < 1.1 * baseline_cost.codes.value
        < 0.5 * 300 * 6000
    )


def test_oversized_vectors_use_separate_segment_and_are_scored_on_all_dimensions(spark):
    vectors = spread_out(np.random.default_rng(6))[:200].tolist()
    padding = [0.0] * 100_000
    df = table(
        spark,
        VECTOR_SCHEMA,
        enumerate(
            [*vectors, [*vectors[0], *padding, 3.0], [0.0] * 64 + [*padding, 5.0]]
        ),
    )
    index = build_index(df)
    segment_shapes = (
        index.entries.groupBy("segment")
        .agg(F.count("*"), F.max(F.size("vector")))
        .drop("segment")
    )
    assert (
        sorted(segment_shapes.collect()) == [(2, 100_065), (200, 64)]
        and len(index.rotation) == 64
    )
    results = sorted(index.search(df.where("vec_id IN (0, 200, 201)"), 1).collect())
    assert results == [
        (0, 1, 200, pytest.approx(1)),
        (200, 1, 201, 15),
        (201, 1, 200, 15),
    ]


@pytest.mark.parametrize("make", [spread_out, clustered_and_uneven])
def test_recall_is_high_and_scores_are_exact(spark, make, monkeypatch):
    monkeypatch.setattr(neighbours, "_PAGE_NUMBERS", 500)
    vectors = make(np.random.default_rng(1))
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, segment_rows=300, max_training_rows=500)
    sizes = [size for _, size in index.entries.groupBy("segment").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) == 300
    results = index.search(df.where("vec_id % 40 = 0"), 10, block_rows=40).toPandas()
    true_positives = 0
    for query_id, top_k in results.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        assert (
            top_k["rank"].tolist() == list(range(1, 11))
            and top_k.score.is_monotonic_decreasing
        )
        assert top_k.score.tolist() == pytest.approx(scores[top_k.vec_id], rel=1e-12)
        scores[query_id] = -np.inf
        true_positives += len(set(top_k.vec_id) & set(np.argsort(-scores)[:10]))
    assert true_positives / 750 >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, [0.0, 1e-200]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = with_conflicting_columns(
        table(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])],
        )
    )
    results = sorted(build_index(df).search(df, 20).collect())
    assert (
        results[:3] == [(0, 1, 2, 0.5), (0, 2, 3, 0.0), (0, 3, 1, -2.0)]
        and len(results) == 12
    )


def test_empty_index_or_queries_return_no_rows(spark):
    df = table(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        build_index(empty_df).search(df, 3).collect()
        == build_index(df).search(empty_df, 3).collect()
        == []
    )
