"""Observed county Ginis and the bin medians used to compute them."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import observed
from ginigrid.plans.shared import (
    county_counts,
    county_incomes,
    run_plans_concurrently,
    state_incomes,
)

_MEDIAN_COLUMNS = ("bin_id", "inc_group", "median_inc", "w_median_inc")


def county_bin_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and survey-weighted median income per year, county and bin."""
    medians = observed.compute_bin_medians(county_incomes(spark, data_dir), "fips")
    return medians.select("year", "fips", *_MEDIAN_COLUMNS)


def state_bin_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bin values: unweighted and survey-weighted median income per year, state and bin."""
    medians = observed.compute_bin_medians(state_incomes(spark, data_dir), "state")
    return medians.select("year", "state", *_MEDIAN_COLUMNS)


def observed_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed household income Gini for each published county and year."""
    return observed.compute_observed_ginis(
        *run_plans_concurrently(spark, data_dir, county_counts, state_incomes)
    )


def county_valued_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed Gini using county bin medians where the survey identifies the county."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, county_incomes
    )
    return observed.compute_local_median_ginis(counties, incomes)


def pareto_top_bin_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed Gini using a fitted Pareto tail's mean for the open-ended top bin."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, state_incomes
    )
    return observed.compute_pareto_adjusted_ginis(counties, incomes)
