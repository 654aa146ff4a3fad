"""Intermediate tables produced by a single union, deduplication or join step."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import bands, instrument, observed
from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.reshape import union_by_name, union_with_source
from ginigrid.plans.shared import (
    national_incomes,
    national_medians,
    run_plans_concurrently,
    state_incomes,
)
from ginigrid.sources import survey
from ginigrid.sources.county_bins import unpivot_bins, read_published_rows
from ginigrid.sources.gdp import read_real_gdp
from ginigrid.sources.rents import read_county_rents
from ginigrid.sources.rural import read_rural_grades
from ginigrid.sources.survey import HOUSEHOLD_KEY, read_households, read_vintages
from ginigrid.sources.tracts import read_current_tracts


def all_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw survey vintages by column name, keeping all columns from each."""
    return union_by_name(list(read_vintages(spark, data_dir).values()))


def release_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release time and source vintage of each person row."""
    persons_df = union_with_source(read_vintages(spark, data_dir), "source")
    return persons_df.select("source", "row_no", *survey.PERSON_KEY, "issued_at")


def band_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band boundaries: zero and the base year's bin edges."""
    return bands.add_zero_edge(
        bands.compute_edge_percentiles(national_incomes(spark, data_dir))
    )


def deciding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of each household, before any cleaning or filtering."""
    return survey.get_first_household_rows(read_vintages(spark, data_dir))


def surveyed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states and counties covered by the survey in each year."""
    return read_households(spark, data_dir).select("year", "state", "fips").distinct()


def valued_county_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each published county bin to the state median incomes for that bin."""
    published_df, incomes_df = run_plans_concurrently(
        spark, data_dir, read_published_rows, state_incomes
    )
    join_keys = [*observed.STATE_YEAR, "bin_id"]
    medians_df = observed.compute_bin_medians(incomes_df, "state").select(
        *join_keys, "median_inc", "w_median_inc"
    )
    return (
        unpivot_bins(published_df)
        .filter("bin_id > 0")
        .join(medians_df, join_keys, "left")
    )


def predicted_tract_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's instrument inputs: base-year counts with each year's band medians."""
    tracts_df, medians_df = run_plans_concurrently(
        spark, data_dir, read_current_tracts, national_medians
    )
    return instrument.build_predicted_bins(tracts_df, "geoid", medians_df)


def county_rent_and_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rent and real GDP for each published county-year. Does not require survey data."""
    readers = (read_published_rows, read_county_rents, read_real_gdp)
    published_df, rents_df, gdp_df = run_plans_concurrently(spark, data_dir, *readers)
    spine_df = published_df.select(*PANEL_KEY).distinct()
    return spine_df.join(rents_df, PANEL_KEY, "left").join(gdp_df, PANEL_KEY, "left")


def household_rural_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rural-urban grade of each household's county."""
    households_df = read_households(spark, data_dir).select(
        "source", *HOUSEHOLD_KEY, "year", "fips"
    )
    return lookup_join(households_df, read_rural_grades(spark, data_dir), ["fips"])
