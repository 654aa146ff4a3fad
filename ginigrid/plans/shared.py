"""Inputs shared by multiple plans."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis.bands import compute_band_medians, assign_income_bands
from ginigrid.analysis.observed import income_tally, compute_state_bin_values
from ginigrid.sources.county_bins import read_county_counts
from ginigrid.sources.survey import read_households
from ginigrid.workspace import materialize, run_concurrently

Plan = Callable[[SparkSession, str], DataFrame]


def run_plans_concurrently(
    spark: SparkSession, data_dir: str, *plans: Plan
) -> list[DataFrame]:
    """Run the plans concurrently and return their DataFrames."""
    return run_concurrently(spark, *[partial(plan, spark, data_dir) for plan in plans])


def stored(plan: Plan) -> Plan:
    """Wrap a plan so its result is materialized eagerly.

    With :func:`run_plans_concurrently`, small tables are then computed without waiting for
    other inputs.
    """
    return lambda spark, data_dir: materialize(plan(spark, data_dir))


def county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the published bin counts per county and year."""
    return materialize(read_county_counts(spark, data_dir))


def national_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the household income frequency table by year."""
    return income_tally(read_households(spark, data_dir))


def state_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the household income frequency table by year and state."""
    return income_tally(read_households(spark, data_dir), "state")


def county_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income frequency table by year, state and county, keeping unidentified counties."""
    return income_tally(read_households(spark, data_dir), "state", "fips")


def bin_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median income of each bin, per year and state."""
    return compute_state_bin_values(state_incomes(spark, data_dir))


def national_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median income of each percentile band, per year."""
    return compute_band_medians(assign_income_bands(national_incomes(spark, data_dir)))
