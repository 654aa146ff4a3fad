"""Test the balanced panel and codebook against hand-computed results for synthetic areas."""

import statistics

import pytest

from ginigrid.analysis.balancing import interpolate_bin_counts
from ginigrid.analysis.codebook import describe_panel
from tests.building import collect_by_key, make_df


def test_gaps_are_linearly_interpolated_and_invalid_years_are_ignored(spark):
    counts_by_year = {
        2005: [9] * 16,
        2007: [0] * 15 + [6],
        2008: [None] + [50] * 15,
        2009: [0] * 16,
        2010: [3] * 15 + [0],
    }
    rows = [("a", year, counts) for year, counts in counts_by_year.items()] + [
        ("never usable", 2007, [0] * 16)
    ]
    interpolated_df = interpolate_bin_counts(
        make_df(spark, "geoid string, year int, counts array<double>", rows),
        "geoid",
        2006,
        2011,
    )
    assert sorted(interpolated_df.collect()) == [
        (2006, "a", "outside", [None] * 16, None),
        (2007, "a", "observed", [0] * 15 + [6], 6),
        (2008, "a", "interpolated", [1] * 15 + [4], 19),
        (2009, "a", "interpolated", [2] * 15 + [2], 32),
        (2010, "a", "observed", [3] * 15 + [0], 45),
        (2011, "a", "outside", [None] * 16, None),
    ]


def test_describe_panel_decomposes_between_and_within_variation(any_scale):
    rows = [
        (2007, "a", 0, 5),
        (2008, "a", 2, None),
        (2009, "a", None, None),
        (2008, "b", -4, None),
        (2010, "c", 10, None),
    ]
    panel = make_df(
        any_scale, "year int, fips string, x double, lone int, never double", rows
    )
    summary = {
        name: row[1:]
        for name, row in collect_by_key(
            describe_panel(panel, "fips", panel.columns[2:]), "variable"
        ).items()
    }
    std_devs = [
        statistics.stdev(values)
        for values in ([0, 2, -4, 10], [1, -4, 10], [-1, 1, 0, 0])
    ]
    assert summary == {
        "x": pytest.approx((4, 1, 3, 2007, 2010, 2, -4, 1, 10, *std_devs)),
        "lone": (1, 4, 1, 2007, 2007, 5, 5, 5, 5, None, None, None),
        "never": (0, 5, 0, *[None] * 9),
    }
    assert describe_panel(panel.limit(0), "fips", ["x"]).collect() == [
        ("x", 0, 0, 0, *[None] * 9)
    ]
