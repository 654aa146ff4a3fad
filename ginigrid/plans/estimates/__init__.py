"""Sampling errors, calibrated weights and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import observed, raking, uncertainty
from ginigrid.models import clusters, households, lognormal, regressions, small_area
from ginigrid.operators.tally import merge_groups
from ginigrid.plans.counties import county_panel
from ginigrid.plans.instruments import county_gini
from ginigrid.plans.shared import (
    county_counts,
    county_incomes,
    run_plans_concurrently,
    state_incomes,
    stored,
)
from ginigrid.sources.county_bins import read_published_rows
from ginigrid.sources.gdp import read_real_gdp
from ginigrid.sources.profiles import read_measures
from ginigrid.sources.rents import read_county_rents
from ginigrid.sources.rural import read_counties
from ginigrid.sources.survey import HOUSEHOLD_KEY, read_households, read_vintages
from ginigrid.sources.tables import read_table
from ginigrid.sources.tracts import read_current_tracts


def gini_jackknife_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error in each county's Gini due to the survey's bin medians."""
    counties, households_df = run_plans_concurrently(
        spark, data_dir, county_counts, read_households
    )
    return uncertainty.compute_jackknife_errors(counties, households_df)


def gini_count_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error in each county's Gini due to the published bin counts."""
    return uncertainty.propagate_count_errors(
        *run_plans_concurrently(spark, data_dir, read_published_rows, state_incomes)
    )


def gini_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap standard errors and 95% intervals for the Gini per state and year."""
    return uncertainty.compute_bootstrap_intervals(read_households(spark, data_dir))


def rake_household_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake survey weights to each state's published income and tenure shares."""
    households_df, published, measures = run_plans_concurrently(
        spark, data_dir, read_households, read_published_rows, read_measures
    )
    output_cols = ["source", *HOUSEHOLD_KEY, "year", "state", "hhwt"]
    raked = raking.rake_weights(
        households_df.select(*output_cols, "hhincome", "ownershp"), published, measures
    )
    return raked.select(*output_cols, "raked_weight")


def tract_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lognormal to each tract's bins, giving a Gini that includes within-bin inequality."""
    return lognormal.fit_lognormals(read_current_tracts(spark, data_dir))


def tract_distribution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tract-years into five clusters by the shape of their income distribution."""
    return clusters.cluster_income_distributions(
        read_current_tracts(spark, data_dir), types=5
    )


def first_stage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the observed Gini on the instrument Gini to measure instrument strength.

    The model includes county and year fixed effects.
    """
    return regressions.fit_first_stage(county_gini(spark, data_dir))


def iv_rent_burden_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inequality's effect on rent burden and rent, instrumented by the fixed-base Gini."""
    return regressions.estimate_inequality_effects(county_panel(spark, data_dir))


def impute_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict household income from other features, including for non-responding households."""
    return households.impute_incomes(read_table(spark, data_dir, "survey_persons"))


def rent_burden_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each renter's probability of cost burden, even where housing cost is unknown."""
    return households.predict_rent_burden(read_vintages(spark, data_dir))


def small_area_gini_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gini and its uncertainty for every county-year, including unpublished ones."""
    return small_area.estimate_county_ginis(small_area_evidence(spark, data_dir))


def small_area_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the small-area model's input features for each county and year."""
    covariate_plans = map(
        stored, (read_counties, read_real_gdp, read_county_rents, read_measures)
    )
    counties, incomes, county_list, *yearly_covariates = run_plans_concurrently(
        spark, data_dir, county_counts, county_incomes, *covariate_plans
    )
    observed_ginis = observed.compute_observed_ginis(
        counties, merge_groups(incomes, observed.STATE_YEAR)
    )
    survey_ginis = small_area.compute_survey_ginis(incomes)
    return small_area.build_county_features(
        county_list, observed_ginis, survey_ginis, *yearly_covariates
    )
