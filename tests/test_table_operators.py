"""Tests for deduplication, join, sequence, reshape and fixed-effects operators."""

import random
from collections import Counter

import pytest

from ginigrid.errors import DuplicateKeyError, LayoutError
from ginigrid.operators.dedupe import first_per_key, latest_per_key, require_unique
from ginigrid.operators.fixed_effects import two_way_residuals
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.reshape import (
    normalise_headers,
    select_by_position,
    pivot_bins,
    union_with_source,
)
from ginigrid.operators.sequences import with_lag_and_lead
from ginigrid.operators.slices import choose_bucket_size
from tests import brute_force
from tests.building import collect_by_key, make_df


def test_first_and_latest_per_key_preserve_entire_rows(spark):
    rows = [
        (1, 2, 5, "b", 2),
        (1, 1, 9, None, 1),
        (1, 3, 9, "c", None),
        (None, 4, 1, "d", 4),
    ]
    df = make_df(
        spark, "k int, arrival int, issue int, text string, amount int", rows
    ).repartition(3)
    for packed in (False, True):
        assert set(first_per_key(df, ["k"], "arrival", packed).collect()) == {
            rows[1],
            rows[3],
        }
    assert set(latest_per_key(df, ["k"], ["issue", "arrival"]).collect()) == {
        rows[2],
        rows[3],
    }


def test_require_unique_reports_duplicate_key(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, 2)])
    require_unique(df, ["a", "b"])
    with pytest.raises(DuplicateKeyError, match="'a': 1"):
        require_unique(df, ["a"])


@pytest.mark.parametrize("matches", [None, "n"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join_at_any_scale(any_scale, how, matches):
    keys = [0] * 40 + [None] * 10 + list(range(30))
    df = make_df(any_scale, "id int, k int", enumerate(keys))
    lookup_df = make_df(any_scale, "k int, n int", Counter(keys[:-5]).items())
    joined_df = lookup_join(df, lookup_df, ["k"], how, matches)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "k", how).collect()
    )


@pytest.mark.parametrize("slice_size", [None, 1, 14])
def test_lag_and_lead_cross_bucket_boundaries(spark_at_scale, slice_size):
    group_sizes = {"long": 200, "short": 2, None: 1}
    rows = [
        (key, pos, pos * 10) for key, size in group_sizes.items() for pos in range(size)
    ]
    df = make_df(spark_at_scale, "k string, at int, x int", rows)
    assert (choose_bucket_size(df, ["k"]), choose_bucket_size(df, ["k", "at"])) == (
        14,
        None,
    )
    expected = {
        (
            key,
            pos,
            x,
            pos + 1,
            x - 10 if pos else None,
            x + 10 if pos + 1 < group_sizes[key] else None,
        )
        for key, pos, x in rows
    }
    assert Counter(
        with_lag_and_lead(df, ["k"], "at", "x", slice_size).collect()
    ) == Counter(expected)


def test_aligns_schemas_by_column_name_or_position(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)])
    raw_df = df.toDF("\N{BYTE ORDER MARK}FIPS", " Sample ", "c")
    assert normalise_headers(raw_df, {"sample": "sample_id"}).columns == [
        "fips",
        "sample_id",
        "c",
    ]
    assert select_by_position(df, {"last": 2}, keep=["a"]).first().asDict() == {
        "a": 1,
        "last": 3,
    }
    with pytest.raises(LayoutError, match="needs 3 positions"):
        select_by_position(df, {"beyond": 3}, keep=["a"])
    union_df = union_with_source(
        {"one": df.select("a", "b"), "two": df.select("c", "a")}, "source"
    )
    assert union_df.collect() == [("one", 1, 2, None), ("two", 1, None, 3)]


def test_pivot_bins_distinguishes_missing_bins_from_null_values(spark):
    df = make_df(
        spark, "k int, bin_id int, x double", [(1, 16, 9), (1, 2, None), (1, 1, 4)]
    )
    assert pivot_bins(df, ["k"], ["x"]).collect() == [
        (1, [1, 2, 16], [4] + [None] * 14 + [9])
    ]


def test_two_way_residuals_match_dummy_variable_regression(any_scale):
    rng = random.Random(5)
    keys = [
        ("gappy", unit, year)
        for unit in range(25)
        for year in range(8)
        if rng.random() < 0.6
    ]
    keys += [
        ("chain", unit, unit + offset) for unit in range(10) for offset in (0, 1, 2)
    ]
    keys += [
        ("apart", unit, unit // 3 * 5 + offset)
        for unit in range(6)
        for offset in (0, 1)
    ]
    keys += [("apart", 99, 0), ("apart", 0, 77), ("alone", 1, 1)]
    rows = [(*key, rng.random(), rng.gauss(900, 50)) for key in keys]
    panel_df = make_df(
        any_scale, "block string, unit int, year int, a double, b double", rows
    )
    result = collect_by_key(
        two_way_residuals(panel_df, ["block"], "unit", "year", ["a", "b"]),
        "block",
        "unit",
        "year",
    )
    assert len(result) == len(rows)
    for block in ("gappy", "chain", "apart", "alone"):
        _, units, years, *columns = zip(*[row for row in rows if row[0] == block])
        for residual_col, values in zip(("a_residual", "b_residual"), columns):
            actual = [
                result[block, unit, year][residual_col]
                for unit, year in zip(units, years)
            ]
            assert actual == pytest.approx(
                brute_force.fixed_effect_residuals(values, units, years), abs=1e-9
            )
