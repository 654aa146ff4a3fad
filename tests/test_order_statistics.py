"""Test medians, quantiles, ranks, Lorenz points and Gini coefficients against reference implementations."""

import random
import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ginigrid.operators.gini import weighted_gini
from ginigrid.operators.leave_out import leave_one_out_medians
from ginigrid.operators.lorenz import lorenz_points
from ginigrid.operators.quantiles import medians, strict_medians, weighted_quantiles
from ginigrid.operators.ranks import with_percent_rank
from ginigrid.operators.tally import count_values, tally
from tests import brute_force
from tests.building import collect_by_key, make_df
from tests.comparing import approx_list

SCHEMA = "g int, x bigint, w double"

values = st.one_of(st.sampled_from([-5, 0, 50_000]), st.integers(-(10**4), 10**7))
weights = st.one_of(st.sampled_from([0.0, -1.0, 1.0, 5000.0]), st.floats(0.01, 99))
groups = st.lists(
    st.lists(st.tuples(values, weights), min_size=1, max_size=25),
    min_size=15,
    max_size=25,
)


def make_samples_df(spark, samples):
    return make_df(
        spark,
        SCHEMA,
        [(g, *point) for g, points in enumerate(samples) for point in points],
    )


def tally_samples(spark, samples):
    return tally(make_samples_df(spark, samples), ["g"], "x", "w")


def test_weighted_median_on_worked_examples(any_scale):
    cases = [
        ([(10, 1), (20, 1), (30, 4)], 26),
        ([(10, 1), (20, 1), (30, 1), (40, 1)], 25),
        ([(10, 0), (20, 2), (30, 2)], 25),
        ([(10, 3), (10, 1), (20, 4)], 100 / 7),
        ([(1, 5), (900, 0), (7000, 0), (10**6, 5)], 500_000.5),
        ([(7, 0), (9, -1)], None),
    ]
    result = collect_by_key(
        medians(tally_samples(any_scale, [points for points, _ in cases]), ["g"]), "g"
    )
    assert [result[g].weighted_median for g in range(len(cases))] == pytest.approx(
        [m for _, m in cases]
    )


@given(groups)
def test_medians_and_quantiles_match_reference(any_scale, samples):
    probabilities = {"bottom": 0.0, "p10": 0.1, "p99": 0.99, "top": 1.0}
    counts = tally_samples(any_scale, samples)
    group_medians = collect_by_key(medians(counts, ["g"]), "g")
    group_quantiles = collect_by_key(
        weighted_quantiles(counts, ["g"], probabilities), "g"
    )
    for g, points in enumerate(samples):
        assert group_medians[g].n == len(points)
        assert group_medians[g].median == statistics.median(x for x, _ in points)
        expected = [
            brute_force.weighted_quantile(points, p)
            for p in (0.5, *probabilities.values())
        ]
        assert [
            group_medians[g].weighted_median,
            *group_quantiles[g][1:],
        ] == approx_list(expected, rel=1e-9, abs=1e-2)


@given(groups)
def test_gini_and_lorenz_curve_match_reference(any_scale, samples):
    counts = tally_samples(
        any_scale, [[(abs(x), w) for x, w in points] for points in samples]
    )
    ginis = collect_by_key(weighted_gini(counts, ["g"]), "g")
    curve = collect_by_key(
        lorenz_points(tally_samples(any_scale, samples), ["g"], range(0, 101, 10)),
        "g",
        "pct",
    )
    for g, points in enumerate(samples):
        weighted = [(x, w) for x, w in points if w > 0]
        assert ginis[g].gini == pytest.approx(
            brute_force.gini([(abs(x), w) for x, w in weighted])
        )
        expected = {
            pct: brute_force.cumulative_income(points, pct) for pct in range(0, 101, 10)
        }
        actual = {pct: row.income for (group, pct), row in curve.items() if group == g}
        assert actual == pytest.approx(expected if weighted else {}, rel=1e-9, abs=1e-3)


def test_gini_is_scale_invariant_in_values_and_weights(spark):
    points = [(-30, 1.5), (100, 2), (100, 1), (9000, 0.25)]
    scaled = [
        points,
        [(7 * x, w) for x, w in points],
        [(x, w / 3) for x, w in points],
        [(5, 0.1)] * 3,
    ]
    counts = count_values(
        make_samples_df(spark, scaled).repartition(5), ["g"], "x", "w"
    )
    result = collect_by_key(weighted_gini(counts, ["g"]), "g")
    assert [result[g].gini for g in range(3)] == pytest.approx(
        [brute_force.gini(points)] * 3
    )
    assert result[3].gini == 0


def test_percent_rank_skips_nulls_and_keeps_null_keys(any_scale):
    rows = [(g, x, 1.0) for g in (1, None) for x in (None, 10, 10, 20, 30)]
    rows += [(2, 5, 1.0)] + [(3, x, 1.0) for x in range(11)]
    ranked = with_percent_rank(make_df(any_scale, SCHEMA, rows), ["g"], "x").collect()
    assert len(ranked) == len(rows)
    expected = {
        (g, x): rank
        for g in (1, None)
        for x, rank in {None: None, 10: 0, 20: 2 / 3, 30: 1}.items()
    }
    expected |= {(2, 5): None} | {(3, x): x / 10 for x in range(11)}
    assert {(row.g, row.x): row.pctile for row in ranked} == expected


def test_strict_medians_propagate_nulls(spark):
    samples = [[(1, 1), (3, 1)], [(1, 1), (None, 1)], [(1, 1), (3, None)], [(None, 1)]]
    result = collect_by_key(
        strict_medians(make_samples_df(spark, samples), ["g"], "x", "w"), "g"
    )
    assert [result[g][1:] for g in range(4)] == [
        (2, 2),
        (None, None),
        (2, None),
        (None, None),
    ]


def test_leave_one_out_medians_match_full_recomputation(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.randint(0, 3),
            rng.choice([0, 0, 0, 1, 2, None]),
            rng.choice([500, rng.randint(-50, 2000)]),
            rng.choice([0.0, 300.0, *[rng.uniform(0.1, 9)] * 20]),
        )
        for _ in range(600)
    ] + [(4, 1, 10, 1.0), (5, 1, 10, 1.0), (5, 2, 10**6, 1.0)]
    counts = tally(
        make_df(spark, "g int, part int, x bigint, w double", rows),
        ["g", "part"],
        "x",
        "w",
    )
    result = collect_by_key(
        leave_one_out_medians(counts, ["g"], "part", [0, 1, 2, 9]), "g", "left_out"
    )
    expected = {
        (g, excluded): brute_force.weighted_quantile(
            [(x, w) for group, part, x, w in rows if group == g and part != excluded]
        )
        for g in range(6)
        for excluded in (0, 1, 2, 9)
    }
    assert expected.pop((4, 1)) is None
    assert {key: row.weighted_median for key, row in result.items()} == pytest.approx(
        expected
    )
