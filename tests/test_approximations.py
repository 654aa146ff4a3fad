"""Tests that approximate statistics stay within their error bounds on adversarial synthetic distributions."""

import numpy as np
import pandas as pd
import pytest

from ginigrid.analysis import approximate, bands, distribution, uncertainty
from ginigrid.definitions import BAND_BREAKS, BIN_EDGES, MARGIN_COLUMNS
from ginigrid.jobs import summaries
from ginigrid.plans import estimates, microdata
from ginigrid.sources.survey import read_households
from tests.building import (
    collect_by_key,
    make_count_cells,
    append_raw_rows,
    make_df,
    make_person_row,
)

HOUSEHOLD_SCHEMA = "source string, sample_id int, serial int, year int, state string, fips string, hhincome bigint, hhwt double"


@pytest.fixture(scope="module")
def population():
    rng = np.random.default_rng(11)
    incomes_by_group = {
        (2010, "01"): rng.lognormal(10.8, 0.9, 30_000),
        (2010, "02"): np.where(
            rng.random(20_000) < 0.4, 50_000, rng.normal(40_000, 30_000, 20_000)
        ),
        (2011, "01"): 1_000 * (1 + rng.pareto(0.7, 9_000)),
        (2011, "02"): 10**9 + np.arange(6_000),
        (2012, "01"): [0, 0, 0],
        (2013, "01"): [7],
        (2014, "01"): [5, 9],
    }
    pdf = pd.concat(
        [
            pd.DataFrame({"year": y, "state": s, "hhincome": np.int64(x)})
            for (y, s), x in incomes_by_group.items()
        ],
        ignore_index=True,
    )
    return pdf.assign(hhwt=rng.lognormal(2, 1.5, len(pdf)))


def make_households_df(spark, pdf):
    records = [
        ("made up", 1, i, y, s, None, x, w) for i, y, s, x, w in pdf.itertuples()
    ]
    return make_df(spark, HOUSEHOLD_SCHEMA, records).repartition(6)


def group_by_year_and_state(pdf):
    return dict(
        list(pd.concat([pdf, pdf.assign(state="all")]).groupby(["year", "state"]))
    )


def reference_gini(x, w):
    order = np.argsort(x)
    x, w = x[order], w[order]
    return np.sum(x * w * (2 * np.cumsum(w) - w)) / (w.sum() * np.sum(x * w)) - 1


def test_quantiles_are_within_rank_error_bound(spark, population):
    result = collect_by_key(
        approximate.approx_income_quantiles(make_households_df(spark, population)),
        "year",
        "state",
        "pct",
    )
    groups = group_by_year_and_state(population)
    assert len(result) == len(groups) * len(distribution.REPORTED_PERCENTILES)
    for (year, state, pct), row in result.items():
        group = groups[year, state]
        weight_pct = 100 * group.hhwt / group.hhwt.sum()
        assert row.n_households == len(group)
        assert weight_pct[group.hhincome < row.income].sum() <= pct + 0.4
        assert weight_pct[group.hhincome <= row.income].sum() >= pct - 1e-9
        assert row.income >= result[year, state, 10].income


def test_approx_ranks_are_accurate_monotonic_and_equal_for_ties(any_scale, population):
    null_income_df = make_df(
        any_scale,
        HOUSEHOLD_SCHEMA,
        [("made up", 1, -1, year, "01", None, None, 1) for year in (2010, 1999)],
    )
    ranked = approximate.with_approx_bands(
        make_households_df(any_scale, population).union(null_income_df)
    ).toPandas()
    assert len(ranked) == len(population) + 2
    for _, group in ranked.sort_values("hhincome").groupby("year"):
        exact = (group.hhincome.rank(method="min") - 1) / (group.hhincome.count() - 1)
        assert np.allclose(group.pctile, exact, rtol=0, atol=0.0013, equal_nan=True)
        non_null = group.dropna(subset="pctile")
        assert (
            non_null.pctile.is_monotonic_increasing
            and non_null.pctile.between(0, 1).all()
        )
        assert (non_null.groupby("hhincome").pctile.nunique() == 1).all()
        assert (
            non_null.bin_id == np.searchsorted(BAND_BREAKS, non_null.pctile) + 1
        ).all()


def test_histogram_ginis_are_within_error_bound(spark, population):
    histograms = approximate.build_income_histograms(
        make_households_df(spark, population)
    )
    result = collect_by_key(
        approximate.compute_histogram_ginis(histograms), "year", "state"
    )
    groups = group_by_year_and_state(population[population.hhincome >= 0])
    assert result.keys() == groups.keys()
    for key, group in groups.items():
        exact = (
            reference_gini(group.hhincome.values, group.hhwt.values)
            if group.hhincome.any()
            else None
        )
        assert result[key][2:] == (len(group), pytest.approx(exact, abs=0.001))


def test_stored_sketches_count_distinct_households_at_every_rollup_level(
    spark, tmp_path
):
    rows = [
        make_person_row(serial % 4000, 1, year, statefip=3 + serial % 3)
        for serial in range(9000)
        for year in (2010, 2011)
    ]
    append_raw_rows(tmp_path, "survey_persons", rows)
    append_raw_rows(
        tmp_path, "survey_persons_2018", [make_person_row(1, None, 2018), rows[0]]
    )
    result = collect_by_key(
        summaries.approx_household_counts(spark, str(tmp_path), f"{tmp_path}/out"),
        "year",
        "state",
    )
    expected = {
        (2010, "03"): (3001, 3000),
        (2010, "all"): (9001, 4000),
        (2018, "03"): (1, 1),
        (0, "04"): (6000, 6000),
        (0, "all"): (18002, 8001),
    }
    assert len(result) == 7 + 3 + 3 + 1
    for key, (n_rows, n_households) in expected.items():
        assert result[key][2:] == (n_rows, pytest.approx(n_households, rel=0.03))
    assert spark.read.parquet(f"{tmp_path}/out/household_sketches").count() == 7


def test_bootstrap_standard_errors_match_naive_resampling_and_are_reproducible(
    spark_at_scale, population
):
    sample_pdf = population.query("year != 2011").groupby(["year", "state"]).head(1500)
    sample_pdf = sample_pdf.assign(hhwt=sample_pdf.hhwt.clip(upper=20))
    households = make_households_df(spark_at_scale, sample_pdf)
    result = collect_by_key(
        uncertainty.compute_bootstrap_intervals(households), "year", "state"
    )
    coalesced = collect_by_key(
        uncertainty.compute_bootstrap_intervals(households.coalesce(1)), "year", "state"
    )
    reseeded = collect_by_key(
        uncertainty.compute_bootstrap_intervals(households, seed=1), "year", "state"
    )
    rng = np.random.default_rng(2)
    for key, group in sample_pdf.query("year == 2010").groupby(["year", "state"]):
        x, w, row = group.hhincome.values, group.hhwt.values, result[key]
        draws = rng.integers(len(x), size=(1000, len(x)))
        assert (row.n_households, row.gini) == (
            len(x),
            pytest.approx(reference_gini(x, w), rel=1e-10),
        )
        assert row.std_error == pytest.approx(
            np.std([reference_gini(x[i], w[i]) for i in draws]), rel=0.2
        )
        assert (
            row.ci_high - row.gini
            == pytest.approx(row.gini - row.ci_low)
            == 1.96 * row.std_error
        )
        assert (
            coalesced[key].std_error
            == pytest.approx(row.std_error, rel=1e-10)
            != reseeded[key].std_error
        )
    assert result[2012, "01"][2:] == (3, None, None, None, None)
    assert result[2013, "01"][2:] == (1, 0, 0, 0, 0)


def test_gini_count_errors_match_monte_carlo_simulation(spark, tmp_path):
    incomes = np.array([-500, *BIN_EDGES])
    counts = np.arange(900, 100, -50)
    margins = np.arange(20, 36)
    county = {
        "file_name": "a_county.csv",
        "year": "2010",
        "statea": "3",
        **make_count_cells(counts),
    }
    county |= dict(zip(MARGIN_COLUMNS[1:], map(str, margins)))
    variants = [
        {"countya": "1"},
        {"countya": "3"},
        {"countya": "3"},
        {"countya": "5", "m07": "***"},
    ]
    variants += [
        {"countya": "7", **make_count_cells([0] * 16)},
        {"countya": "1", "statea": "88"},
    ]
    append_raw_rows(
        tmp_path, "county_bins_late", [county | variant for variant in variants]
    )
    append_raw_rows(
        tmp_path,
        "survey_persons",
        [make_person_row(*args) for args in enumerate(incomes.tolist())],
    )
    for table_name in ("county_bins_early", "survey_persons_2018"):
        append_raw_rows(tmp_path, table_name, [])
    std_errors = {
        row.fips: row.std_error
        for row in estimates.gini_count_errors(spark, str(tmp_path)).collect()
    }
    draws = np.random.default_rng(9).normal(counts, margins / 1.645, (20_000, 16))
    simulated = np.std([reference_gini(incomes, draw) for draw in draws])
    assert (
        std_errors.pop("03001")
        == pytest.approx(simulated, rel=0.02)
        == std_errors.pop("03003") * 2**0.5
    )
    assert std_errors == dict.fromkeys(["03005", "03007", "88001"])


def test_approx_queries_match_exact_queries(spark, awkward_data):
    exact = microdata.microdata_gini_rollup(spark, awkward_data).where(
        "level = 'state'"
    )
    exact = collect_by_key(exact, "year", "area")
    intervals = collect_by_key(
        estimates.gini_bootstrap_intervals(spark, awkward_data), "year", "state"
    )
    assert {key: row[2:4] for key, row in intervals.items()} == {
        key: (row.n_households, pytest.approx(row.gini)) for key, row in exact.items()
    }
    quantiles = (
        microdata.approx_state_quantiles(spark, awkward_data)
        .where("state != 'all'")
        .collect()
    )
    assert {(row.year, row.state, row.n_households) for row in quantiles} == {
        (*key, row.n_households) for key, row in exact.items()
    }
    households = read_households(spark, awkward_data)
    key_columns = ("source", "sample_id", "serial")
    ranks = collect_by_key(
        microdata.approx_percent_rank(spark, awkward_data), *key_columns
    )
    expected = {
        household: row.pctile
        for household, row in collect_by_key(
            bands.with_bands(households), *key_columns
        ).items()
    }
    assert {household: row.pctile for household, row in ranks.items()} == pytest.approx(
        expected, abs=0.002
    )
    exact_ginis = distribution.compute_ginis_by_level(
        households.where("hhincome >= 0")
    ).where("level != 'county'")
    approx_ginis = {
        row[:2]: row.gini
        for row in summaries.approx_microdata_gini(spark, awkward_data).collect()
    }
    assert approx_ginis == pytest.approx(
        {(row.year, row.area): row.gini for row in exact_ginis.collect()}, abs=0.001
    )
