"""Check query results on two small synthetic datasets against hand-calculated values.

The Gini coefficient of two equally weighted incomes a and b is (b - a) / (2 * (a + b)).
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from math import log, sqrt

import pytest

from ginigrid.catalog import JOBS, QUERIES
from ginigrid.definitions import BIN_EDGES
from tests.building import (
    RELEASED_AT,
    make_count_cells,
    append_raw_rows,
    make_person_row,
    make_tract_row,
)

A, B, C = "03001", "03003", "07001"
T1, T2, T3, T4 = (f"{A}00000{number}" for number in range(1, 5))
RELEASE_DATES = [RELEASED_AT + timedelta(days=days) for days in range(3)]
MISSING_ROW = "no such row"

# These counts distribute 101 households so that percentile band k matches bin k exactly.
COUNTS_PER_BIN = (8, 6, 5, 6, 5, 6, 5, 5, 5, 8, 11, 12, 7, 4, 4, 4)


def count_per_bin(*bin_ids):
    return [bin_ids.count(bin_id) for bin_id in range(1, 17)]


def write_counties(data_dir):
    """Write the county dataset, omitting 2010. Base incomes are 5,000 in bin 1 and the lower edge in other bins."""
    incomes = [
        income
        for income, n in zip([5000, *BIN_EDGES], COUNTS_PER_BIN)
        for _ in range(n)
    ]
    households = {
        (year, n): make_person_row(n, x, year)
        for year in (2006, 2007, 2008, 2009, 2011)
        for n, x in enumerate(incomes)
    }
    households[2007, 0].update(hhincome=2500, countyfip=3)
    for n in range(4):
        households[2008, n].update(hhincome=2500, hhwt=10.0, statefip=7)
        households[2009, 97 + n].update(hhincome=400_000)
        households[2011, 97 + n].update(hhincome=700_000 if n < 2 else 900_000)
    append_raw_rows(data_dir, "survey_persons", households.values())
    append_raw_rows(data_dir, "survey_persons_2018", [])

    published_bins = {
        (2006, A): (1, 3),
        (2007, A): (1, 3),
        (2008, A): (1, 4),
        (2009, A): (1, 9),
        (2011, A): (15, 16),
        (2007, B): (1, 9),
        (2008, B): (1, 9),
        (2009, B): (),
        (2006, C): (1, 3),
        (2008, C): (1, 3),
    }
    county_rows = {
        (year, fips): {
            "file_name": "a_county.csv",
            "year": str(year),
            "statea": fips[:2],
            "countya": fips[2:],
        }
        | make_count_cells(count_per_bin(*bin_ids))
        for (year, fips), bin_ids in published_bins.items()
    }
    county_rows[2008, B]["e05"] = "N"
    append_raw_rows(data_dir, "county_bins_late", county_rows.values())
    append_raw_rows(data_dir, "county_bins_early", [])

    renter_counts = {
        200: 110,
        221: 4,
        222: 6,
        201: 10,
        **dict.fromkeys((204, 208, 212, 216, 220), 5),
    }
    profiles = [
        (
            "2007",
            {
                1: A,
                54: 300,
                56: 10,
                57: 999,
                85: 60,
                245: 300,
                259: 30,
                177: 0.3,
                **renter_counts,
            },
        ),
        ("2007", {1: B, 54: 100, 56: 0, 245: 100, 259: 50, 177: 0.5}),
        ("2007", {1: "03005", 259: 7}),
        ("2008", {1: A, 54: 300, 245: 300, 259: 45}),
    ]
    profile_rows = [
        {
            "file_name": f"{year}.csv",
            **{f"c{position:03d}": str(x) for position, x in row.items()},
        }
        for year, row in profiles
    ]
    append_raw_rows(data_dir, "county_profiles", profile_rows)
    write_rents(
        data_dir,
        {
            2007: [f"{A}00001,800", f"{A}00002,1000", f"{B}00001,n/a"],
            2008: [f"{A}00001,1100"],
        },
    )
    gdp_lines = [
        f"{fips},Name,1,T,1,...,All industry total,Unit,,,,,,,2000000,3000000,(D)"
        for fips in (A, "03000")
    ]
    append_raw_rows(data_dir, "gdp_lines", [{"line_text": line} for line in gdp_lines])
    append_raw_rows(
        data_dir, "rural_codes", [{"fips": fips, "rucc_2013": "2"} for fips in (A, B)]
    )

    tracts = [
        (1, 2006, 1, 3),
        (1, 2007, 1, 9),
        (1, 2009, 1, 3),
        (2, 2006, 1, 9),
        (2, 2007, 1, 3),
        (3, 2007, 1, 1, 3, 3),
    ]
    revisions = [
        make_tract_row(4, year=2011, issued_at=release_date, e01=cell)
        for release_date, cell in zip(RELEASE_DATES, ("N", ".", "1"))
    ]
    append_raw_rows(
        data_dir,
        "tract_bins",
        [
            make_tract_row(n, count_per_bin(*bin_ids), year)
            for n, year, *bin_ids in tracts
        ]
        + revisions[::-1],
    )


def write_households(data_dir):
    def make_household_rows(serial, income, year, ages, **overrides):
        return [
            make_person_row(serial, income, year, pernum=n, age=age, **overrides)
            for n, age in enumerate(ages, 1)
        ]

    append_raw_rows(
        data_dir,
        "survey_persons",
        [
            make_person_row(1, 10_000, ownershp=2, housing_cost=250),
            *make_household_rows(
                2, 30_000, 2010, (40, 38, 9, 7), ownershp=2, housing_cost=1250
            ),
            make_person_row(3, 20_000, hhwt=2.0, countyfip=3, ownershp=1),
            make_person_row(4, 60_000, hhwt=4.0, statefip=7, countyfip=None),
            make_person_row(5, 25_000, hhwt=0.0, perwt=0.0),
            make_person_row(6, 9999999),
            *make_household_rows(1, 8000, 2011, (50, 18, 17, None)),
            make_person_row(2, 10_000, 2011),
            make_person_row(3, 20_000, 2011, perwt=10.0, statefip=7),
            make_person_row(4, 20_000, 2011, perwt=10.0, statefip=7),
            make_person_row(1, 10_000, 2012),
            make_person_row(2, 14_000, 2012),
            make_person_row(3, 30_000, 2012),
            make_person_row(1, 40_000, 2013, hhwt=10.0),
            make_person_row(2, 40_000, 2013, hhwt=10.0),
            make_person_row(3, 12_000, 2013, ownershp=2, housing_cost=500),
            make_person_row(4, 50_000, 2013, ownershp=2, housing_cost=300),
            make_person_row(1, 60_000, 2014, hhwt=2.0, countyfip=3, housing_cost=700),
            make_person_row(1, 10_000, 2006, age=34),
            make_person_row(2, 30_000, 2006, age=65),
            make_person_row(3, 20_000, 2006, age=35, hhwt=2.0),
            make_person_row(1, 10_000, 2007, age=20, hhwt=3.0),
            make_person_row(2, 50_000, 2007, age=90),
        ],
    )
    append_raw_rows(
        data_dir,
        "survey_persons_2018",
        [
            make_person_row(1, None, 2018),
            make_person_row(1, None, 2018),
            make_person_row(2, None, 2018),
            make_person_row(2, 9999999, 2018, pernum=2),
            make_person_row(3, -5, 2018, hhwt=0.0, countyfip=0),
        ],
    )
    write_rents(data_dir, {2007: [], 2008: [], 2009: [], 2010: [f"{A}00001,750"]})


def write_rents(data_dir, lines_by_year):
    append_raw_rows(
        data_dir,
        "rent_files",
        [
            {"file_name": f"{year}.csv", "header_text": "fips,rent50_2"}
            for year in lines_by_year
        ],
    )
    append_raw_rows(
        data_dir,
        "rent_lines",
        [
            {"file_name": f"{y}.csv", "line_text": text}
            for y in lines_by_year
            for text in lines_by_year[y]
        ],
    )


# Query name -> (key columns, columns to check, expected values for selected keys).
COUNTY_CASES = {
    "county_panel": (
        "year fips",
        "gini_w iv_gini_uw iv_gini_w pop_density poverty_rate pct_black pct_burdened_renters pct_poor_burdened "
        "med_rent_2br real_gdp rucc_2013 acs_gini",
        {
            (2007, A): (0.25, 0.25, 0.25, 30, 10, 20, 25, 50, 1000, 2, 2, 0.3),
            (2008, A): (0.3, 0.3, 5 / 14, None, 15, None, None, None, 1100, 3, 2, None),
            (2007, B): (
                0.4,
                None,
                None,
                None,
                50,
                None,
                None,
                None,
                None,
                None,
                2,
                0.5,
            ),
            (2006, A): MISSING_ROW,
            (2007, "03005"): MISSING_ROW,
        },
    ),
    "county_bin_shares": (
        "year fips bin_id",
        "pct_hh",
        {(2007, A, 3): (0.5,), (2009, B, 1): (None,)},
    ),
    "county_running_shares": (
        "year fips bin_id",
        "cum_share pct_richer",
        {(2007, A, 2): (0.5, 0.5), (2007, A, 3): (1, 0), (2008, B, 1): (None, None)},
    ),
    "county_bin_scores": (
        "year fips bin_id",
        "pct_inc score total_score",
        {(2008, A, 1): (0.2, 0.3, 0.7), (2008, A, 4): (0.8, 0.4, 0.7)},
    ),
    "predicted_distribution": (
        "year fips bin_id",
        "n_households median_income w_median_inc",
        {
            (2008, A, 1): (1, 3750, 2500),
            (2008, A, 4): (0, 20_000, 20_000),
            (2008, B, 1): MISSING_ROW,
            (2006, A, 1): MISSING_ROW,
        },
    ),
    "band_income_growth": (
        "year bin_id",
        "growth_1y growth_since_2006",
        {(2008, 1): (0.5, 0.5), (2009, 1): (2, 1), (2011, 16): (None, 4)},
    ),
    "growth_instrument_gini": (
        "year fips",
        "iv_gini_growth",
        {(2008, A): (5 / 14,), (2008, C): (None,)},
    ),
    "leave_state_out_instrument": (
        "year fips",
        "iv_gini_outside",
        {(2008, C): (0.25,), (2008, A): (None,)},
    ),
    # An income equal to a breakpoint goes into the lower band, so band 9 is valued at bin 10's 50,000.
    "instrument_by_base_year": (
        "base_year year fips",
        "iv_gini_w",
        {
            (2007, 2009, B): (9 / 22,),
            (2008, 2009, B): (None,),
            (2009, 2007, A): MISSING_ROW,
        },
    ),
    "county_valued_gini": (
        "year fips",
        "gini_w gini_local n_local_bins",
        {(2007, B): (0.4, 17 / 38, 1), (2007, A): (0.25, 0.25, 16)},
    ),
    "pareto_top_bin_gini": (
        "year fips",
        "alpha top_income gini_pareto",
        {
            (2007, A): (None, 200_000, 0.25),
            (2009, A): (1 / log(2), 200_000 / (1 - log(2)), 0.4),
            (2011, A): (2 / log(3.5 * 4.5), 800_000, 13 / 38),
        },
    ),
    "gini_jackknife_errors": (
        "year fips",
        "n_replicates std_error",
        {
            (2011, A): (
                20,
                sqrt(1.9 * ((5 / 14 - 13 / 38) ** 2 + (11 / 34 - 13 / 38) ** 2)),
            ),
            (2008, C): (0, None),
        },
    ),
    "null_gini_causes": (
        "year fips",
        "n_missing_counts n_missing_medians cause",
        {
            (2006, C): (0, 16, "no_survey"),
            (2008, C): (0, 15, "empty_state_bin"),
            (2008, B): (1, 0, "missing_count"),
            (2009, B): (0, 0, "zero_total"),
            (2007, A): MISSING_ROW,
        },
    ),
    "panel_changes": (
        "year fips",
        "d_gini_w d_iv_gini_w d_poverty_rate rent_growth gdp_growth gini_w_3y",
        {
            (2008, A): (0.05, 3 / 28, 5, 1.1, 1.5, None),
            (2009, A): (0.1, -3 / 28, None, None, None, 0.95 / 3),
            (2011, A): (None,) * 6,
        },
    ),
    "state_panel_rates": (
        "year state",
        "n_counties poverty_rate pct_burdened_renters pct_burdened_owners pop_density",
        {(2007, "03"): (3, 20, 25, None, 40), (2008, "all"): (1, 15, None, None, None)},
    ),
    "rural_urban_summary": (
        "year rucc_2013",
        "n_counties population mean_gini_w mean_iv_gini_w mean_rent",
        {
            (2007, 2): (2, 400, 0.2875, 0.25, 1000),
            (2008, 0): (1, None, None, None, None),
        },
    ),
    "gini_measure_agreement": (
        "year measure",
        "n_counties mean_diff rmse correlation",
        {
            (2007, "gini_w"): (2, -0.075, sqrt(0.00625), 1),
            (2007, "iv_gini_w"): (1, -0.05, 0.05, None),
            (2009, "gini_w"): (0, None, None, None),
        },
    ),
    "panel_join_audit": (
        "year source",
        "n_spine n_matched n_null_value n_unmatched n_unused",
        {
            (2007, "rent"): (2, 1, 1, 0, 0),
            (2007, "gdp"): (2, 1, 0, 1, 1),
            (2011, "rural"): (1, 1, 0, 0, 1),
        },
    ),
    "survey_vs_published_bins": (
        "year fips",
        "found survey_total published_total distance",
        {(2007, B): ("both", 1, 2, 0.5), (2006, C): ("published", None, 2, None)},
    ),
    "household_analysis_file": (
        "year serial",
        "n_persons n_children head_age burdened in_panel gini_w med_rent_2br",
        {
            (2007, 50): (1, 0, None, None, True, 0.25, 1000),
            (2006, 50): (1, 0, None, None, False, None, None),
        },
    ),
    "tract_bin_scores": (
        "year geoid bin_id",
        "pct_hh pct_inc cum_share pct_richer score total_score",
        {
            (2007, T1, 1): (0.5, 0.1, 0.5, 0.5, 0.15, 0.6),
            (2007, T1, 9): (0.5, 0.9, 1, 0, 0.45, 0.6),
        },
    ),
    "tract_rollup_gini": (
        "year fips",
        "n_tracts n_households gini_pooled mean_tract_gini",
        {(2007, A): (3, 8, 37 / 88, 0.2875), (2009, A): (1, 2, 0.25, 0.25)},
    ),
    "most_unequal_tracts": (
        "year place",
        "geoid gini_w",
        {(2007, 1): (T1, 0.4), (2007, 2): (T2, 0.25), (2007, 3): (T3, 0.25)},
    ),
    "tract_gini_transitions": (
        "year from_fifth",
        "to_fifth n_tracts share",
        {(2007, 1): (4, 1, 1), (2007, 3): (1, 1, 1), (2009, 4): MISSING_ROW},
    ),
    "tract_year_gaps": (
        "geoid first_year",
        "last_year gap_before balanced",
        {(T1, 2006): (2007, None, False), (T1, 2009): (2009, 1, False)},
    ),
    "tract_revision_history": (
        "year geoid version",
        "valid_from valid_to n_changed",
        {
            (2011, T4, 1): (RELEASE_DATES[0], RELEASE_DATES[2], None),
            (2011, T4, 2): (RELEASE_DATES[2], None, 1),
            (2011, T4, 3): MISSING_ROW,
        },
    ),
}
HOUSEHOLD_CASES = {
    "theil_decomposition": (
        "year",
        "n_households theil between_states between_counties within_counties",
        {
            (2010,): (
                4,
                (log(0.25) + 3 * log(0.75) + 4 * log(0.5) + 24 * log(1.5)) / 32,
                (log(0.5) + 3 * log(1.5)) / 4,
                0,
                (log(0.5) + 3 * log(1.5)) / 32,
            ),
        },
    ),
    "equivalised_income_gini": (
        "year state",
        "n_persons mean_income gini",
        {(2010, "03"): (6, 15_000, 5 / 54)},
    ),
    "pooled_five_year_gini": (
        "end_year fips",
        "n_years n_households gini",
        {(2014, B): (2, 2, 0.25), (2015, B): (1, 1, 0), (2009, A): MISSING_ROW},
    ),
    "state_income_shares": (
        "year state",
        "q1_share q2_share q3_share q4_share q5_share top5_share top1_share palma",
        {(2010, "03"): (0.1, 0.175, 0.2, 0.225, 0.3, 0.075, 0.015, 6 / 11)},
    ),
    "county_median_housing_cost": (
        "year fips",
        "median weighted_median",
        {(2014, B): (700, 700), (2010, A): (None, None), (2010, None): MISSING_ROW},
    ),
    "binning_bias": (
        "year state",
        "gini_exact gini_binned bias",
        {(2012, "03"): (20 / 81, 18 / 81, -2 / 81)},
    ),
    "weighted_percent_rank": (
        "year serial",
        "national_rank state_rank",
        {
            (2010, 1): (0, 0),
            (2010, 5): (0.375, 0.75),
            (2010, 2): (0.375, 0.75),
            (2010, 4): (0.5, 0),
            (2010, 6): (None, None),
        },
    ),
    "tabulate_household_bins": (
        "year fips",
        "n_households e00 e01 e02 e04 e06",
        {
            (2010, A): (2, 2, 0, 1, 0, 1),
            (2010, B): (1, 2, 0, 0, 2, 0),
            (2010, None): MISSING_ROW,
        },
    ),
    # The two renters pay exactly 30% and exactly 50% of their incomes.
    "housing_burden_by_bin": (
        "year tenure bin_id",
        "undetermined units burdened severely_burdened pct_burdened",
        {
            (2010, "renter", 2): (0, 1, 1, 0, 100),
            (2010, "renter", 6): (0, 1, 1, 1, 100),
            (2010, "owner", 4): (2, 0, 0, 0, None),
        },
    ),
    "rent_affordability": (
        "year fips",
        "renters med_rent_2br priced_out pct_priced_out",
        {(2010, A): (2, 750, 1, 50), (2013, A): (2, None, None, None)},
    ),
    "survey_poverty_rates": (
        "year area",
        "n_persons poverty_line poverty_rate extreme_pov_rate child_poverty_rate poverty_gap",
        {
            (2011, "all"): (7, 10_000, 16, 16, 100, 9.6),
            (2011, A): (5, 10_000, 80, 80, 100, 48),
            (2011, "07"): (2, 10_000, 0, 0, None, 0),
        },
    ),
    "affordable_rental_shortage": (
        "year fips pct_of_median",
        "income_limit low_income_renters affordable_homes taken_by_richer shortage available_per_100",
        {
            (2013, A, 30): (12_000, 1, 1, 1, 1, 0),
            (2013, A, 50): (20_000, 1, 2, 1, 0, 100),
            (2010, A, 30): (6000, 0, 0, 0, 0, None),
        },
    ),
    "gini_change_decomposition": (
        "year state",
        "gini gini_base gini_fixed_mix base_coverage composition remainder",
        {
            (2007, "03"): (3 / 8, 3 / 16, 1 / 3, 0.5, 1 / 24, 7 / 48),
            (2012, "all"): (20 / 81, 3 / 16, None, 0, None, None),
            (2010, "07"): MISSING_ROW,
        },
    ),
    "household_conflicts": (
        "source serial",
        "n_rows n_incomes n_weights n_places first_income last_income",
        {
            ("survey_persons_2018", 2): (2, 2, 1, 1, None, 9999999),
            ("survey_persons_2018", 1): MISSING_ROW,
        },
    ),
    "survey_quality_report": (
        "year",
        "n_rows n_persons n_households n_income_null n_income_code n_income_negative n_no_weight n_no_county",
        {(2018,): (5, 4, 3, 2, 0, 1, 1, 1), (2010,): (9, 9, 6, 0, 1, 0, 1, 1)},
    ),
}
CASES = COUNTY_CASES | HOUSEHOLD_CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query. Queries run in a thread pool because each mostly waits on planning."""
    county_dir, household_dir = (
        tmp_path_factory.mktemp(name) for name in ("counties", "households")
    )
    write_counties(county_dir)
    write_households(household_dir)

    def run_query(name):
        return (QUERIES | JOBS)[name](
            spark, str(county_dir if name in COUNTY_CASES else household_dir)
        ).collect()

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_a_query_gives_the_figures_worked_out
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_a_query_gives_the_figures_worked_out(results, name):
    key_cols, value_cols, expected_by_key = CASES[name]
    rows = results[name].result()
    for key, expected_values in expected_by_key.items():
        actual_rows = [
            [row[c] for c in value_cols.split()]
            for row in rows
            if tuple(row[k] for k in key_cols.split()) == key
        ]
        expected_row = [
            pytest.approx(value) if type(value) in (int, float) else value
            for value in expected_values
        ]
        assert actual_rows == (
            [] if expected_values is MISSING_ROW else [expected_row]
        ), key
