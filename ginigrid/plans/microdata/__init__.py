"""Income distribution and housing cost statistics computed directly from survey microdata."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import (
    approximate,
    composition,
    distribution,
    housing,
    members,
    poverty,
)
from ginigrid.plans.shared import run_plans_concurrently
from ginigrid.sources.rents import read_county_rents
from ginigrid.sources.survey import HOUSEHOLD_KEY, read_households, read_vintages


def county_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unweighted and survey-weighted median household income per county and year."""
    return distribution.compute_county_medians(read_households(spark, data_dir))


def microdata_gini_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact survey-weighted Gini per year at county, state and national level."""
    return distribution.compute_ginis_by_level(read_households(spark, data_dir))


def state_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact survey-weighted income quantiles and the 90/10 ratio per state and year."""
    return distribution.compute_state_quantiles(read_households(spark, data_dir))


def national_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's exact national Lorenz curve of household income at every percentile."""
    return distribution.compute_national_lorenz_curve(read_households(spark, data_dir))


def state_income_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quintile and top income shares and the Palma ratio per state and year."""
    return distribution.compute_state_income_shares(read_households(spark, data_dir))


def weighted_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's survey-weighted income rank nationally and within its state."""
    households = read_households(spark, data_dir).select(
        "source", *HOUSEHOLD_KEY, "year", "state", "hhincome", "hhwt"
    )
    return distribution.with_weighted_ranks(households).drop("hhwt")


def theil_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly national Theil index: between-state, between-county, within-county."""
    return distribution.decompose_theil_index(read_households(spark, data_dir))


def equivalised_income_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the person-level Gini of income adjusted for household size, per state and year."""
    return distribution.compute_equivalised_ginis(read_vintages(spark, data_dir))


def tabulate_household_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weighted household bin counts per county and year in the published wide layout."""
    bin_counts = distribution.aggregate_survey_bin_counts(
        read_households(spark, data_dir)
    )
    return distribution.to_published_layout(bin_counts)


def binning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each state's Gini when incomes are replaced by their bin medians."""
    return distribution.compute_binning_bias(read_households(spark, data_dir))


def pooled_five_year_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute more stable county Ginis by pooling households over rolling five-year windows."""
    return distribution.compute_pooled_county_ginis(
        read_households(spark, data_dir), span=5
    )


def housing_burden_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate housing-cost burden by state, year, tenure and income bin."""
    return housing.aggregate_burden_by_bin(read_households(spark, data_dir))


def rent_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of renters who cannot afford their county's two-bedroom rent, per year."""
    households, rents = run_plans_concurrently(
        spark, data_dir, read_households, read_county_rents
    )
    return housing.count_priced_out_renters(households, rents)


def survey_poverty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative, extreme and child poverty and the poverty gap at each geographic level."""
    return poverty.compute_poverty_rates(read_vintages(spark, data_dir))


def affordable_rental_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's low-income renters with its affordable units and their occupancy."""
    return poverty.compute_rental_shortage(read_households(spark, data_dir))


def gini_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in state and national Ginis since the base year.

    The components are a household composition effect and a residual.
    """
    return composition.decompose_gini_changes(
        members.households_with_members(read_vintages(spark, data_dir))
    )


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted state and national income quantiles in one pass, within 0.4% rank error."""
    return approximate.approx_income_quantiles(read_households(spark, data_dir))


def approx_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each household's national rank and band, for when exact ranks are too costly."""
    households = read_households(spark, data_dir)
    return approximate.with_approx_bands(
        households.select("source", *HOUSEHOLD_KEY, "year", "hhincome")
    )
