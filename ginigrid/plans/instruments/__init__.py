"""Percentile bands, the instrument Gini and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis import bands, instrument
from ginigrid.definitions import BAND_BREAKS, BASE_YEAR
from ginigrid.plans.shared import (
    county_counts,
    national_incomes,
    national_medians,
    run_plans_concurrently,
    state_incomes,
)
from ginigrid.sources.survey import HOUSEHOLD_KEY, read_households


def edge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dollar bin edges to national percentiles in the base year."""
    return _compute_base_year_edges(spark, data_dir).drop("year")


def percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous, rounded percentile bands from the base year's bin edges."""
    return bands.build_bands_from_edges(_compute_base_year_edges(spark, data_dir))


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household its exact national income rank and percentile band within its year."""
    households = read_households(spark, data_dir)
    return bands.with_bands(
        households.select("source", *HOUSEHOLD_KEY, "year", "hhincome")
    )


def national_band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unweighted and survey-weighted national median income per year and percentile band."""
    return bands.build_band_report(national_medians(spark, data_dir))


def band_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and cumulative growth of the national median income in each band."""
    return bands.with_band_growth(national_medians(spark, data_dir)).selectExpr(
        "year",
        "bin_id",
        "w_median_inc",
        "growth_1y",
        f"growth_since_base AS growth_since_{BASE_YEAR}",
    )


def predicted_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each county's base-year bin counts to the national band medians of all other years."""
    counties, medians = run_plans_concurrently(
        spark, data_dir, county_counts, national_medians
    )
    return instrument.build_predicted_bins(counties, "fips", medians)


def instrument_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's Gini as if its base-year distribution tracked only national incomes."""
    counties, medians = run_plans_concurrently(
        spark, data_dir, county_counts, national_medians
    )
    return instrument.compute_instrument_ginis(counties, "fips", medians)


def county_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed and instrument Ginis for each county-year in the panel."""
    return instrument.county_ginis(
        *run_plans_concurrently(spark, data_dir, county_counts, state_incomes)
    )


def calibrated_instrument_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instrument using bands derived from this survey's base year.

    If the derived bands are unusable, fall back to the fixed bands and set ``calibrated`` to false.
    """
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, national_incomes
    )
    derived_breaks = bands.derive_breaks(incomes)
    medians = bands.compute_band_medians(
        bands.assign_income_bands(incomes, derived_breaks or BAND_BREAKS)
    )
    ginis = instrument.compute_instrument_ginis(counties, "fips", medians)
    return ginis.withColumn("calibrated", F.lit(derived_breaks is not None))


def growth_instrument_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instrument by applying national growth to each county's base-year bin incomes."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, state_incomes
    )
    return instrument.compute_growth_instrument_ginis(counties, incomes)


def leave_state_out_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instrument using national band medians that exclude the county's own state."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, state_incomes
    )
    return instrument.compute_leave_state_out_ginis(counties, incomes)


def instrument_by_base_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted instrument with each year as the base, for sensitivity analysis."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, national_incomes
    )
    return instrument.compute_ginis_by_base_year(counties, incomes)


def _compute_base_year_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    households = read_households(spark, data_dir, F.col("year") == BASE_YEAR)
    return bands.compute_edge_percentiles(
        households.selectExpr("year", "hhincome AS value", "1 AS n")
    )
