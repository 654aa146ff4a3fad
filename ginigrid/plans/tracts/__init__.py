"""Tract-level inequality plans."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import instrument, tracts
from ginigrid.functions.binned import gini_of_bins
from ginigrid.plans.shared import bin_values, national_medians, run_plans_concurrently
from ginigrid.sources.tables import read_table
from ginigrid.sources.tracts import read_current_tracts, parse_tract_releases


def tract_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and weighted observed Ginis per tract and year."""
    ginis_df = tracts.with_tract_ginis(
        *run_plans_concurrently(spark, data_dir, read_current_tracts, bin_values)
    )
    return ginis_df.select("year", "geoid", "n_households", "gini_uw", "gini_w")


def tract_bin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-bin components of each tract's Gini: shares, cumulative share and score."""
    return tracts.compute_tract_bin_scores(
        *run_plans_concurrently(spark, data_dir, read_current_tracts, bin_values)
    )


def tract_instrument_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tract's Gini from its base-year distribution and national income trends only."""
    tracts_df, medians_df = run_plans_concurrently(
        spark, data_dir, read_current_tracts, national_medians
    )
    return instrument.compute_instrument_ginis(
        tracts_df, "geoid", medians_df, gini=gini_of_bins
    )


def tract_rollup_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's Gini over its pooled tracts, and its mean within-tract Gini."""
    return tracts.roll_up_to_county(_compute_tract_ginis(spark, data_dir))


def tract_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tract's median household income from its bin counts alone."""
    return tracts.interpolate_medians(read_current_tracts(spark, data_dir))


def income_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segregation between low-income and high-income households per county and year."""
    return tracts.compute_segregation_indices(read_current_tracts(spark, data_dir))


def most_unequal_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracts by Gini for each state and year."""
    return tracts.get_most_unequal_tracts(
        _compute_tract_ginis(spark, data_dir), places=10
    )


def tract_gini_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year tract transitions between national Gini quintiles."""
    return tracts.count_quintile_transitions(_compute_tract_ginis(spark, data_dir))


def tract_two_way_demeaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tract Ginis with the tract and state-year fixed effects removed."""
    return tracts.demean_ginis(_compute_tract_ginis(spark, data_dir))


def tract_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tract's runs of consecutive valid years, for building a balanced panel."""
    return tracts.find_valid_year_runs(read_current_tracts(spark, data_dir))


def tract_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct version of a tract's counts with its validity period."""
    return tracts.build_revision_history(
        parse_tract_releases(read_table(spark, data_dir, "tract_bins"))
    )


def _compute_tract_ginis(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracts.compute_non_null_ginis(
        *run_plans_concurrently(spark, data_dir, read_current_tracts, bin_values)
    )
