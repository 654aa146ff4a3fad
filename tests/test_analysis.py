"""Tests for the analysis measures, using examples small enough to verify by hand."""

import pytest

from ginigrid.analysis import bands, housing, instrument, tracts
from ginigrid.analysis.observed import income_tally
from ginigrid.definitions import BAND_BREAKS, BIN_EDGES
from ginigrid.sources import profiles, survey
from ginigrid.sources.tracts import get_current_tracts
from tests import brute_force
from tests.building import (
    collect_by_key,
    make_df,
    make_person_row,
    make_raw_df,
    make_tract_row,
)

EDGE_SCHEMA = "year int, hhincome bigint, percentile double"
COUNTY_SCHEMA = "year int, fips string, state string, counts array<double>"


def make_bands(spark, percentiles):
    edges = [
        (2006, edge, percentile) for edge, percentile in zip(BIN_EDGES, percentiles)
    ]
    return bands.build_bands_from_edges(make_df(spark, EDGE_SCHEMA, edges))


def test_2006_edge_percentiles_reproduce_fixed_bands(spark):
    # The national percent ranks of the 15 bin edges in the 2006 American Community Survey.
    percentiles = [
        0.07368598,
        0.13225002,
        0.18720892,
        0.24455319,
        0.29891812,
        0.35496698,
        0.40622620,
        0.45732123,
        0.50292004,
        0.58907011,
        0.69592003,
        0.81543862,
        0.88733580,
        0.92560915,
        0.96189771,
    ]
    bands_df = make_bands(spark, percentiles)
    assert bands.get_valid_breaks(bands_df) == list(BAND_BREAKS)
    assert [row.lbound for row in sorted(bands_df.collect())] == [0, *BAND_BREAKS]


def test_band_bounds_round_half_to_even(spark):
    assert [
        row.ubound
        for row in sorted(make_bands(spark, [149 / 2000, 151 / 2000]).collect())
    ] == [0.074, 0.076, 1]


def test_empty_edges_return_single_band(spark):
    assert make_bands(spark, []).collect() == [(1, 0, 0, 0, 1)]


@pytest.mark.parametrize(
    ("percentiles", "reason"),
    [
        (BAND_BREAKS[:-1], "1 of the bin edges"),
        ((0.1321, *BAND_BREAKS[1:]), "do not rise"),
        ((*BAND_BREAKS[:-1], 0.9999), "do not rise"),
    ],
)
def test_invalid_breaks_are_rejected_and_logged(spark, caplog, percentiles, reason):
    assert bands.get_valid_breaks(make_bands(spark, percentiles)) is None
    assert reason in caplog.text


def test_observed_and_instrument_ginis_require_different_inputs(any_scale):
    bin_incomes = [5000, *BIN_EDGES]
    persons = [
        make_person_row(serial, income, 2008)
        for serial, income in enumerate(bin_incomes)
    ]
    households = survey.households(
        {"survey_persons": make_raw_df(any_scale, "survey_persons", persons)}
    )
    base_counts = list(range(16, 0, -1))
    current_counts = [1] * 16
    rows = [
        (2006, "03001", "03", base_counts),
        (2006, "88001", "88", [3 * count for count in base_counts]),
    ]
    rows += [
        (2008, fips, fips[:2], current_counts) for fips in ("03001", "03003", "88001")
    ]
    midpoint_breaks = [(rank + 0.5) / 15 for rank in range(15)]
    ginis = instrument.county_ginis(
        make_df(any_scale, COUNTY_SCHEMA, rows),
        income_tally(households, "state"),
        breaks=midpoint_breaks,
    )
    observed, predicted = (
        pytest.approx(brute_force.gini(zip(bin_incomes, w)))
        for w in (current_counts, base_counts)
    )
    assert {
        fips: tuple(row) for fips, row in collect_by_key(ginis, "fips").items()
    } == {
        "03001": (2008, "03001", observed, observed, predicted, predicted),
        "03003": (2008, "03003", observed, observed, None, None),
        "88001": (2008, "88001", None, None, predicted, predicted),
    }


def test_empty_band_is_excluded_even_if_count_is_null(spark):
    counties = make_df(
        spark, COUNTY_SCHEMA, [(2006, "03001", "03", [50, None, 30] + [9] * 12 + [20])]
    )
    rows = [(2007, 1, 5000, 5000), (2007, 3, 60000, None), (2007, 16, 300000, 1)]
    medians = make_df(
        spark, "year int, bin_id int, median_income double, w_median_inc double", rows
    )
    (row,) = instrument.compute_instrument_ginis(counties, "fips", medians).collect()
    assert (row.iv_gini_uw, row.iv_gini_w) == (pytest.approx(149 / 230), None)


def test_severe_burden_double_count_fix_is_opt_in(spark):
    rows = [{"file_name": "a.csv", "c001": "3001", "c183": "10", "c188": "3"}]
    measures = profiles.parse_measures(
        make_raw_df(spark, "county_profiles", rows), {"a.csv": 2007}
    )
    assert housing.county_covariates(measures).first().burdened_owners2 == 20
    assert (
        housing.county_covariates(measures, fix_severe_burden=True)
        .first()
        .burdened_owners2
        == 13
    )


def test_tract_medians_are_interpolated_within_their_bin(spark):
    counts = [[1, 4] + [0] * 13 + [1], [2] + [0] * 14 + [2], [0] * 15 + [5], [0] * 16]
    raw_df = make_raw_df(
        spark, "tract_bins", [make_tract_row(*args) for args in enumerate(counts)]
    )
    medians = sorted(tracts.interpolate_medians(get_current_tracts(raw_df)).collect())
    assert [row[2:] for row in medians] == [
        (2, 12500),
        (1, 10000),
        (16, 200000),
        (None, None),
    ]


def test_segregation_index_ranges_from_zero_to_one(any_scale):
    low_income = [4] + [0] * 15
    high_income = [0] * 15 + [4]
    mixed_income = [1] + [0] * 14 + [3]
    tract_specs = [
        (1, low_income, "1"),
        (2, high_income, "1"),
        (1, mixed_income, "3"),
        (2, mixed_income, "3"),
        (1, high_income, "5"),
    ]
    rows = [
        make_tract_row(tract_id, counts, countya=county)
        for tract_id, counts, county in tract_specs
    ]
    result = sorted(
        tracts.compute_segregation_indices(
            get_current_tracts(make_raw_df(any_scale, "tract_bins", rows))
        ).collect()
    )
    assert [row[2:] for row in result] == [(2, 1, 1), (2, 0, 0.25), (1, None, None)]
