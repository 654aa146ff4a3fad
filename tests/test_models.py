"""Test fitted models against brute-force references on synthetic data and check their holdout accuracy."""

import math
import random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ginigrid.definitions import BIN_EDGES
from ginigrid.models import clusters, households, lognormal, regressions, small_area
from ginigrid.plans import counties, estimates, inputs, instruments, tracts
from ginigrid.sources.tracts import read_current_tracts
from ginigrid.workspace import materialize
from tests import brute_force
from tests.building import collect_by_key, make_df, make_person_row, make_raw_df

TRACT_SCHEMA = "year int, geoid string, counts array<double>, n_households double"


def make_tracts_df(spark, counts):
    rows = [
        (2010, str(i), row, None if None in row else sum(row))
        for i, row in enumerate(counts)
    ]
    return make_df(spark, TRACT_SCHEMA, rows)


def log_likelihood(counts, mu, sigma):
    """Compute the mean log-likelihood by numerically integrating the density over each bin."""
    z_edges = [
        -math.inf,
        *((math.log(edge) - mu) / sigma for edge in BIN_EDGES),
        math.inf,
    ]
    nodes, weights = np.polynomial.legendre.leggauss(400)
    total = 0.0
    for count, low, high in zip(counts, z_edges, z_edges[1:]):
        low, high = max(low, min(high, 0) - 12), min(high, max(low, 0) + 12)
        z = (low + high) / 2 + nodes * (high - low) / 2
        terms = -z * z / 2 + np.log(weights * (high - low) / 2 / math.sqrt(2 * math.pi))
        total += count * np.logaddexp.reduce(terms)
    return total / sum(counts)


def test_lognormal_fit_recovers_known_parameters(spark):
    true_params = [(10.9, 0.8), (8.5, 1.7), (12.6, 0.5), (10.6, 0.1)]
    shares = [
        np.diff([0, *(NormalDist(*p).cdf(math.log(edge)) for edge in BIN_EDGES), 1])
        for p in true_params
    ]
    fitted = collect_by_key(
        lognormal.fit_lognormals(
            make_tracts_df(spark, [list(row * 900) for row in shares])
        ),
        "geoid",
    )
    for index, (mu, sigma) in enumerate(true_params):
        gini = 2 * NormalDist().cdf(sigma / math.sqrt(2)) - 1
        assert fitted[str(index)][2:] == pytest.approx((mu, sigma, gini), rel=1e-9)


def test_lognormal_fit_maximises_likelihood_for_extreme_counts(spark):
    rng = random.Random(4)
    valid = [
        [1] + [0] * 7 + [10**6] + [0] * 6 + [1],
        [500] + [0] * 7 + [1] + [0] * 6 + [500],
    ]
    valid += [[10**5, 1, 1] + [0] * 13, [0] * 13 + [1, 1, 10**5], [1e-9] * 16]
    valid += [
        rng.sample([rng.randint(1, 300) for _ in range(3)] + [0] * 13, 16)
        for _ in range(10)
    ]
    invalid = [[0] * 16, [5, 5] + [0] * 14, [None] + [5] * 15]
    fitted = collect_by_key(
        lognormal.fit_lognormals(make_tracts_df(spark, invalid + valid)), "geoid"
    )
    assert all(fitted[str(index)][2:] == (None, None, None) for index in range(3))
    for index, counts in enumerate(valid, start=3):
        mu, sigma = fitted[str(index)][2:4]
        perturbations = [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)]
        perturbed_logliks = [
            log_likelihood(counts, mu + a * sigma, sigma * (1 + b))
            for a, b in perturbations
        ]
        assert log_likelihood(counts, mu, sigma) > max(perturbed_logliks)


def assert_valid_clusters(counts, result):
    cdfs = np.cumsum(counts, axis=1)[:, :-1] / np.sum(counts, axis=1, keepdims=True)
    labels = np.array([row.cluster_id for row in result])
    centroids = np.array(
        [cdfs[labels == cluster].mean(axis=0) for cluster in range(1, labels.max() + 1)]
    )
    distances = ((cdfs[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels - 1]
    assert (np.diff(centroids.sum(axis=1)) < 0).all()
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert assigned_distances.sum() <= ((cdfs - cdfs.mean(axis=0)) ** 2).sum() / 4


def test_sample_tract_clusters_are_compact_and_ordered(spark, sample_data):
    valid_tracts = collect_by_key(
        read_current_tracts(spark, sample_data).where("n_households > 0"),
        "year",
        "geoid",
    )
    result = collect_by_key(
        estimates.tract_distribution_clusters(spark, sample_data), "year", "geoid"
    )
    assert result.keys() == valid_tracts.keys() and {
        row.cluster_id for row in result.values()
    } == {1, 2, 3, 4, 5}
    assert_valid_clusters(
        [valid_tracts[key].counts for key in result], list(result.values())
    )


def test_clustering_handles_fewer_distinct_distributions_than_clusters(spark):
    counts = [[9] + [1] * 15, [18] + [2] * 15, [1] * 15 + [40]]
    result = sorted(
        clusters.cluster_income_distributions(
            make_tracts_df(spark, [*counts, [0] * 16, [None] * 16])
        ).collect()
    )
    assert [row.cluster_id for row in result] == [1, 1, 2]
    assert_valid_clusters(counts, result)


def reference_fixed_effect_slopes(panel, y, x, z):
    pdf = panel.dropna(subset=[y, x, z])
    y, x, z = (
        brute_force.fixed_effect_residuals(pdf[name], pdf.fips, pdf.year)
        for name in (y, x, z)
    )
    slope = z @ y / (z @ x)
    scores = pd.Series(z * (y - slope * x)).groupby(pdf.fips.values).sum()
    return (
        len(pdf),
        pdf.fips.nunique(),
        x @ y / (x @ x),
        slope,
        np.linalg.norm(scores) / abs(z @ x),
    )


def test_iv_regression_removes_confounding_and_returns_null_for_degenerate_models(
    spark,
):
    rng = random.Random(6)
    rows = []
    for county in range(80):
        for year in rng.sample(range(10), rng.randint(1, 9)):
            z, confounder = rng.gauss(0, 1), rng.gauss(0, 1)
            x = z + confounder + county
            rows.append(
                (
                    str(county),
                    year,
                    rng.choice([2 * x + 3 * confounder + year**2] * 9 + [None]),
                    x,
                    z,
                )
            )
    panel = make_df(spark, "fips string, year int, y double, x double, z double", rows)
    models = {
        "real": ("y", "x", "z"),
        "absorbed": ("y", "x", "double(year)"),
        "empty": ("double(null)", "x", "z"),
    }
    result = collect_by_key(regressions.fit_iv_regressions(panel, models), "model")
    fit = result["real"]
    assert fit[1:] == pytest.approx(
        reference_fixed_effect_slopes(panel.toPandas(), "y", "x", "z")
    )
    assert abs(fit.iv_slope - 2) < 3 * fit.iv_std_error < abs(fit.ols_slope - 2)
    assert result["absorbed"][3:] == (pytest.approx(fit.ols_slope), None, None)
    assert result["empty"][1:] == (0, 0, None, None, None)


def test_panel_regressions_match_dummy_variable_regressions(spark, sample_data):
    panel = counties.county_panel(spark, sample_data).toPandas()
    first_stages = collect_by_key(
        estimates.first_stage_regression(spark, sample_data), "variant"
    )
    effects = collect_by_key(
        estimates.iv_rent_burden_effect(spark, sample_data), "outcome"
    )
    for variant in ("uw", "w"):
        n, n_counties, _, slope, std_error = reference_fixed_effect_slopes(
            panel, f"gini_{variant}", *[f"iv_gini_{variant}"] * 2
        )
        assert first_stages[variant][1:] == pytest.approx(
            (n, n_counties, slope, std_error, (slope / std_error) ** 2)
        )
    for outcome in regressions.RENT_OUTCOMES:
        n, _, *slopes = reference_fixed_effect_slopes(
            panel, outcome, "gini_w", "iv_gini_w"
        )
        assert effects[outcome][1:] == pytest.approx((n, *slopes))


def test_tract_residuals_match_dummy_variable_regression(spark, awkward_data):
    result = tracts.tract_two_way_demeaning(spark, awkward_data).toPandas()
    assert (
        len(result)
        == tracts.tract_gini(spark, awkward_data).where("gini_w IS NOT NULL").count()
    )
    expected = brute_force.fixed_effect_residuals(
        result.gini_w, result.geoid, result.geoid.str[:2] + result.year.astype(str)
    )
    assert result.residual.values == pytest.approx(expected, abs=1e-10)
    assert (result.fitted + result.residual).values == pytest.approx(
        result.gini_w.values
    )


def test_raking_matches_household_level_reference(any_scale, awkward_data):
    pdf = inputs.household_microdata(any_scale, awkward_data).toPandas()
    pdf = pdf.dropna(subset="hhincome").query("hhwt > 0 and ownershp in (1, 2)")
    pdf = pdf.assign(bin_id=np.searchsorted(BIN_EDGES, pdf.hhincome, side="right") + 1)
    bins = (
        inputs.income_bins_long(any_scale, awkward_data)
        .toPandas()
        .query("n_households > 0")
    )
    profiles = inputs.profile_measures(any_scale, awkward_data).toPandas()
    expected = {}
    for (year, state), group in pdf.groupby(["year", "state"]):
        state_profiles = profiles[
            (profiles.year == year) & (profiles.fips.str[:2] == state)
        ]
        tenure_totals = (
            state_profiles[["owner_occupied_units", "renter_occupied_units"]]
            .clip(lower=0)
            .sum()
        )
        bin_totals = (
            bins[(bins.year == year) & (bins.state == state)]
            .groupby("bin_id")
            .n_households.sum()
        )
        weights = group.hhwt
        for column, marginals in [
            ("bin_id", bin_totals),
            ("ownershp", tenure_totals.set_axis([1, 2])),
        ] * 20:
            totals = weights.groupby(group[column]).sum()
            targets = marginals.reindex(totals.index)
            if (targets > 0).all():
                weights = weights * group[column].map(
                    targets / targets.sum() * totals.sum() / totals
                )
        expected |= dict(zip(zip(group.source, group.sample_id, group.serial), weights))
    result = collect_by_key(
        estimates.rake_household_weights(any_scale, awkward_data),
        "source",
        "sample_id",
        "serial",
    )
    assert {key: row.raked_weight for key, row in result.items()} == pytest.approx(
        expected, rel=1e-9
    )


def test_income_imputation_outperforms_mean_baseline_on_holdout(spark, sample_data):
    result = estimates.impute_missing_income(spark, sample_data).toPandas()
    assert set(result.role) == {"train", "test", "missing"}
    assert (
        np.isfinite(result.predicted_income).all()
        and (result.predicted_income > 0).all()
    )
    holdout = result[result.role == "test"]
    baseline = np.log(result[result.role == "train"].hhincome).mean()
    errors = np.log(holdout.hhincome) - np.log(holdout.predicted_income)
    assert np.linalg.norm(errors) < 0.7 * np.linalg.norm(
        np.log(holdout.hhincome) - baseline
    )


def test_rent_burden_classifier_meets_auc_and_brier_thresholds_on_holdout(
    spark, sample_data
):
    result = estimates.rent_burden_classifier(spark, sample_data).toPandas()
    assert result.probability.between(0, 1).all() and result.burdened.isna().equals(
        result.role == "unknown"
    )
    holdout = result[result.role == "test"]
    labels = holdout.burdened.astype(bool).values
    probabilities = holdout.probability.values
    assert np.mean(probabilities[labels][:, None] > probabilities[~labels]) > 0.88
    base_rate = result[result.role == "train"].burdened.mean()
    assert np.mean((probabilities - labels) ** 2) < 0.6 * np.mean(
        (base_rate - labels) ** 2
    )


def test_holdout_labels_do_not_leak_and_outliers_get_predictions(spark):
    def make_persons_df(holdout_income=30_000, holdout_cost=900):
        rows = [
            make_person_row(
                serial,
                9_000 * (serial % 7 + 1),
                rooms=serial % 7 + 1,
                housing_cost=900,
                ownershp=2,
            )
            for serial in range(1, 80)
            if serial % 5
        ]
        rows += [
            make_person_row(5, holdout_income, housing_cost=holdout_cost, ownershp=2),
            make_person_row(102, 9999999),
        ]
        rows += [
            make_person_row(101, None, rooms=2**31 - 1, age=2**31 - 1, housing_cost=-1),
            make_person_row(103, 1, ownershp=2),
        ]
        return make_raw_df(spark, "survey_persons", rows)

    incomes = [
        collect_by_key(
            households.impute_incomes(make_persons_df(holdout_income=x)), "serial"
        )
        for x in (1, 10**6)
    ]
    assert (incomes[0][5].role, incomes[0][101].role, 102 in incomes[0]) == (
        "test",
        "missing",
        False,
    )
    burdens = [
        collect_by_key(
            households.predict_rent_burden(
                {"survey_persons": make_persons_df(holdout_cost=x)}
            ),
            "serial",
        )
        for x in (1, 10**6)
    ]
    assert (burdens[0][5].burdened, burdens[1][5].burdened, burdens[0][103].role) == (
        False,
        True,
        "unknown",
    )
    for low_run, high_run in (incomes, burdens):
        assert all(0 <= low_run[key][-1] < math.inf for key in low_run)
        assert [low_run[key][-1] for key in low_run] == pytest.approx(
            [high_run[key][-1] for key in low_run]
        )


def test_five_distinct_distributions_produce_five_clusters(spark):
    counts_sql = ", ".join(
        f"double(if({b} = id * 3, 500, 0) + pmod(hash(id, {b}), 9) + 1)"
        for b in range(16)
    )
    df = spark.range(5).selectExpr(
        "2010 AS year", "string(id) AS geoid", f"array({counts_sql}) AS counts"
    )
    df = df.withColumn("n_households", F.expr("aggregate(counts, 0D, (a, b) -> a + b)"))
    assert [
        row.cluster_id
        for row in sorted(clusters.cluster_income_distributions(df).collect())
    ] == [1, 2, 3, 4, 5]


def test_vectorised_log_normal_sf_has_full_precision():
    z = np.linspace(0, 37, 3001)
    expected = [math.log(0.5 * math.erfc(value / math.sqrt(2))) for value in z]
    assert lognormal._log_normal_sf(z) == pytest.approx(expected, rel=1e-13)


def test_unconverged_fit_is_logged_and_returns_nan(monkeypatch, caplog):
    monkeypatch.setattr(lognormal, "_MAX_STEPS", 1)
    assert (
        np.isnan(lognormal._maximise_likelihood(np.full((1, 16), 1 / 16))).all()
        and "did not converge" in caplog.text
    )


def test_small_area_estimates_meet_rmse_and_interval_coverage_thresholds(spark):
    rng = random.Random(8)
    rows, true_ginis = [], {}
    for county in range(400):
        fips = f"{county % 4:02d}{county:03d}"
        rucc = rng.randint(1, 9)
        county_effect = rng.gauss(0, 0.02)
        for year in range(2007, 2015):
            gini = (
                0.45
                + 0.01 * (county % 4)
                - 0.004 * rucc
                + county_effect
                + rng.gauss(0, 0.008)
            )
            sample_size = rng.randint(10, 60) if county % 3 else 0
            survey_gini = (
                gini - 0.02 + rng.gauss(0, 0.3 / math.sqrt(sample_size))
                if sample_size
                else None
            )
            true_ginis[year, fips] = gini
            published_gini = gini if county < 200 and year > 2007 else None
            rows.append(
                (
                    year,
                    fips,
                    published_gini,
                    survey_gini,
                    sample_size,
                    rucc,
                    None,
                    rng.choice([None, 0, 2.0]),
                    800,
                )
            )
    schema = (
        "year int, fips string, gini_published double, gini_surveyed double, n_surveyed bigint, "
        "rucc_2013 int, population_2010 double, real_gdp double, med_rent_2br double, gini3 double"
    )
    result = small_area.estimate_county_ginis(make_df(spark, schema, rows)).toPandas()
    result["error"] = result.gini - [
        true_ginis[key] for key in zip(result.year, result.fips)
    ]
    rmse = result.groupby("basis").error.apply(
        lambda errors: math.sqrt((errors**2).mean())
    )
    assert rmse.published == 0 and rmse.other_years < 0.012
    assert rmse.survey < 0.85 * rmse.regression < 0.025
    modelled = result[result.basis != "published"]
    assert 0.9 < (modelled.error.abs() < modelled.ci_high - modelled.gini).mean() < 0.99


@pytest.mark.parametrize("first_profiled", [0, 11, 12])
def test_profiles_are_used_when_few_profiled_counties_have_published_ginis(
    spark, caplog, first_profiled
):
    rng = random.Random(5)
    rows, true_ginis = [], {}
    for county in range(60):
        fips = f"01{county:03d}"
        county_mean = rng.gauss(0.45, 0.025)
        for year in range(2007, 2015):
            gini = true_ginis[year, fips] = county_mean + rng.gauss(0, 0.005)
            profile_gini = (
                gini + rng.gauss(0.003, 0.005)
                if first_profiled <= county < 50
                else None
            )
            rows.append(
                (
                    year,
                    fips,
                    gini if county < 12 else None,
                    None,
                    0,
                    1,
                    None,
                    None,
                    800,
                    profile_gini,
                )
            )
    schema = (
        "year int, fips string, gini_published double, gini_surveyed double, n_surveyed bigint, "
        "rucc_2013 int, population_2010 double, real_gdp double, med_rent_2br double, gini3 double"
    )
    result = small_area.estimate_county_ginis(make_df(spark, schema, rows)).toPandas()
    result["error"] = result.gini - [
        true_ginis[key] for key in zip(result.year, result.fips)
    ]
    profiled = result[result.fips.between("01012", "01049")]
    unprofiled = result[result.fips >= "01050"]
    assert math.sqrt((profiled.error**2).mean()) < 0.008 and set(profiled.basis) == {
        "profile"
    }
    assert (profiled.error.abs() < profiled.ci_high - profiled.gini).mean() > 0.9
    assert math.sqrt((unprofiled.error**2).mean()) < 0.04 and set(
        unprofiled.basis
    ) == {"regression"}
    assert len(result) == len(rows) and "shifting profiles" in caplog.text


def test_small_area_model_covers_all_sample_counties_and_preserves_published_ginis(
    spark, sample_data
):
    result = collect_by_key(
        estimates.small_area_gini_model(spark, sample_data), "year", "fips"
    )
    county_rows = inputs.rural_urban_codes(spark, sample_data).collect()
    assert {
        (year, row.fips) for row in county_rows for year in range(2007, 2019)
    } <= result.keys()
    assert all(
        0.2 < row.ci_low <= row.gini <= row.ci_high < 0.7 for row in result.values()
    )
    for row in (
        instruments.county_gini(spark, sample_data)
        .where("gini_w IS NOT NULL")
        .collect()
    ):
        assert result[row.year, row.fips].gini == pytest.approx(row.gini_w)


@pytest.fixture(scope="module")
def evidence(spark, sample_data):
    return materialize(estimates.small_area_evidence(spark, sample_data))


@pytest.mark.parametrize(("has_profile", "of_plain_mean"), [(True, 0.7), (False, 0.99)])
def test_confidence_intervals_cover_holdout_county_ginis(
    evidence, has_profile, of_plain_mean
):
    masked_columns = ["gini_published"] if has_profile else ["gini_published", "gini3"]
    folds = []
    for fold in range(3):
        is_holdout = F.pmod(F.hash("fips"), 3) == fold
        masked_df = evidence.withColumns(
            {name: F.when(~is_holdout, F.col(name)) for name in masked_columns}
        )
        folds.append(
            small_area.estimate_county_ginis(masked_df).where(is_holdout).toPandas()
        )
    result = (
        pd.concat(folds)
        .merge(evidence.toPandas(), on=["year", "fips"])
        .dropna(subset="gini_published")
    )
    result = result[(result.basis == "profile") == has_profile]
    assert (
        len(result) > 3000
        and 0.92
        < result.gini_published.between(result.ci_low, result.ci_high).mean()
        < 0.98
    )
    assert (
        math.sqrt(((result.gini - result.gini_published) ** 2).mean())
        < of_plain_mean * result.gini_published.std()
    )
