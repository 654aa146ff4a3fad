"""Plans that each compute a single statistic: medians, shares, ranks, orderings and Ginis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis import bands, distribution, observed
from ginigrid.analysis.observed import STATE_YEAR
from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.functions.arithmetic import strict_aggregate
from ginigrid.functions.cells import extract_state_fips
from ginigrid.functions.intervals import band_interval, bin_id_from_label
from ginigrid.operators.gini import weighted_gini
from ginigrid.operators.quantiles import strict_medians, weighted_quantiles
from ginigrid.operators.ranks import percent_ranks, with_percent_rank
from ginigrid.operators.sequences import sort_with_positions, with_lag_and_lead
from ginigrid.operators.slices import choose_bucket_size
from ginigrid.operators.tally import tally
from ginigrid.plans.shared import (
    county_counts,
    national_incomes,
    run_plans_concurrently,
    state_incomes,
)
from ginigrid.sources import rents
from ginigrid.sources.county_bins import unpivot_bins, read_published_rows
from ginigrid.sources.survey import (
    HOUSEHOLD_KEY,
    read_households,
    filter_valid_weighted_incomes,
)
from ginigrid.workspace import store

_HOUSEHOLD_KEY_COLUMNS = ("source", *HOUSEHOLD_KEY)


def county_median_housing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``median`` and survey-``weighted_median`` monthly housing cost per county-year.

    Both are null if any household's cost is missing. Households without a county are excluded.
    """
    households_df = read_households(spark, data_dir).filter("fips IS NOT NULL")
    costs_df = store(households_df.select(*PANEL_KEY, "housing_cost", "hhwt"), "costs")
    return strict_medians(costs_df, PANEL_KEY, "housing_cost", "hhwt")


def state_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survey-weighted median household income per state and year."""
    incomes_df = observed.income_tally(
        filter_valid_weighted_incomes(read_households(spark, data_dir)), "state"
    )
    return weighted_quantiles(incomes_df, STATE_YEAR, {"w_median_inc": 0.5})


def highest_county_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum rent per county-year and bedroom count; null if any value is missing."""
    areas_df = rents.rent_areas(rents.read_parsed_lines(spark, data_dir))
    max_rent_exprs = [
        strict_aggregate(F.max(name), name).alias(name)
        for name in rents.RENT_COLUMNS.values()
    ]
    return areas_df.groupBy(*PANEL_KEY).agg(*max_rent_exprs)


def surveyed_county_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed Ginis from survey bin counts, which also cover unpublished counties."""
    households_df = read_households(spark, data_dir).select(
        *STATE_YEAR, "fips", "hhincome", "hhwt"
    )
    households_df = store(households_df, "households")
    counts_df = distribution.aggregate_survey_bin_counts(households_df).withColumn(
        "state", extract_state_fips("fips")
    )
    return observed.compute_observed_ginis(
        counts_df, observed.income_tally(households_df, "state")
    )


def housing_cost_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survey-weighted Gini of housing costs per state and year."""
    costs_df = tally(
        read_households(spark, data_dir), STATE_YEAR, "housing_cost", "hhwt"
    )
    return weighted_gini(costs_df, STATE_YEAR).select(*STATE_YEAR, "gini")


def county_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's share of its county's households."""
    shares_df = observed.explode_bin_shares(county_counts(spark, data_dir))
    return shares_df.select(*PANEL_KEY, "bin_id", "n_households", "pct_hh")


def county_running_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative household share through each county bin, and the share above it."""
    shares_df = observed.explode_bin_shares(county_counts(spark, data_dir))
    return shares_df.select(*PANEL_KEY, "bin_id", "cum_share", "pct_richer")


def county_bin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-bin components of each county's Gini: shares, cumulative share and score."""
    counts_df, incomes_df = run_plans_concurrently(
        spark, data_dir, county_counts, state_incomes
    )
    return observed.compute_bin_scores(
        observed.join_state_bin_values(counts_df, incomes_df), "fips"
    )


def all_years_income_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's unweighted income percent rank across all years combined."""
    households_df = read_households(spark, data_dir).select(
        *_HOUSEHOLD_KEY_COLUMNS, "hhincome"
    )
    return with_percent_rank(households_df, [], "hhincome")


def state_income_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's unweighted income percent rank within its state and year."""
    households_df = read_households(spark, data_dir).select(
        *_HOUSEHOLD_KEY_COLUMNS, *STATE_YEAR, "hhincome"
    )
    return with_percent_rank(households_df, STATE_YEAR, "hhincome")


def income_rank_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national percent rank range from each income to the next higher one, by year."""
    incomes_df = national_incomes(spark, data_dir)
    ranked_df = percent_ranks(incomes_df, ["year"]).filter("pctile IS NOT NULL")
    bucket_size = choose_bucket_size(incomes_df, ["year"])
    return with_lag_and_lead(
        ranked_df, ["year"], "value", "pctile", bucket_size
    ).selectExpr(
        "year",
        "value AS hhincome",
        "pctile AS lbound",
        "coalesce(following, 1D) AS ubound",
    )


def households_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each year's households by ascending income, nulls last, and add their position."""
    households_df = read_households(spark, data_dir).select(
        *_HOUSEHOLD_KEY_COLUMNS, "year", "hhincome"
    )
    return sort_with_positions(
        households_df, ["year"], F.asc_nulls_last("hhincome"), *_HOUSEHOLD_KEY_COLUMNS
    )


def published_bin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum published household counts across counties by year and bin label, in bin order."""
    bins_df = unpivot_bins(read_published_rows(spark, data_dir))
    return (
        bins_df.groupBy("year", "inc_group")
        .agg(F.sum("n_households").alias("n_households"))
        .withColumn("position", bin_id_from_label(F.col("inc_group")))
        .orderBy("year", F.asc_nulls_last("position"))
    )


def band_income_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the household count and income range per year and percentile band."""
    interval = band_interval(F.col("bin_id")).alias("band_interval")
    return (
        bands.assign_income_bands(national_incomes(spark, data_dir))
        .groupBy("year", interval)
        .agg(
            F.sum("n").alias("n_households"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def yearly_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded band breaks with each year as the base year, to show their drift."""
    breaks_df = bands.compute_breaks_by_year(national_incomes(spark, data_dir))
    exploded_df = breaks_df.select(
        "base_year", F.posexplode("breaks").alias("at", "ubound")
    )
    return exploded_df.selectExpr("base_year", "at + 1 AS bin_id", "ubound")
