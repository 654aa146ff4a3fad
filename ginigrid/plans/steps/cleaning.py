"""Intermediate results of individual recoding and filtering steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis import housing
from ginigrid.definitions import BASE_YEAR, BIN_EDGES
from ginigrid.functions.arithmetic import percent
from ginigrid.functions.cells import zero_pad
from ginigrid.functions.intervals import bin_label, income_bin
from ginigrid.operators.reshape import union_with_source
from ginigrid.sources import profiles, survey, tracts
from ginigrid.sources.survey import HOUSEHOLD_KEY, read_households, read_vintages
from ginigrid.sources.tables import read_table

_HOUSEHOLD_KEY_COLUMNS = ("source", *HOUSEHOLD_KEY)


def person_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person-level survey columns with readable names, dropping household-level columns."""
    persons = read_table(spark, data_dir, "survey_persons").drop(
        *survey.HOUSEHOLD_FIELDS, "gq"
    )
    return persons.withColumnsRenamed(
        {"perwt": "weight", "educ": "education", "empstat": "employment"}
    )


def reported_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person row's raw income and a copy with the not-applicable code set to null."""
    income = survey.reported_income().alias("reported_income")
    return _read_person_rows(spark, data_dir).select(
        "source", "row_no", "hhincome", income
    )


def rows_with_usable_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person rows with a known, non-negative income, regardless of vintage."""
    valid_df = _read_person_rows(spark, data_dir).filter(survey.reported_income() >= 0)
    return valid_df.select("source", "row_no", "hhincome")


def padded_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each person row's state and county codes to their published widths."""
    state = survey.format_state_code()
    county = zero_pad(F.col("countyfip"), 3)
    persons = _read_person_rows(spark, data_dir)
    return persons.select(
        "source", "row_no", state.alias("state"), county.alias("county")
    )


def person_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person row's county FIPS code, or null if the county is missing."""
    return survey.clean_fields(_read_person_rows(spark, data_dir)).select(
        "source", "row_no", "fips"
    )


def tract_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct tracts across all releases, with the county and state from the GEOID prefix."""
    releases = tracts.parse_tract_releases(read_table(spark, data_dir, "tract_bins"))
    return (
        tracts.with_parent_areas(releases).select("geoid", "fips", "state").distinct()
    )


def base_year_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-year households used to derive the percentile bands."""
    return read_households(spark, data_dir, F.col("year") == BASE_YEAR)


def households_on_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households whose income equals a bin edge, to show the extent of response heaping."""
    edge_households = read_households(spark, data_dir).filter(
        F.col("hhincome").isin(*BIN_EDGES)
    )
    return edge_households.select(*_HOUSEHOLD_KEY_COLUMNS, "year", "hhincome")


def household_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household an income bin and label, both null if income is missing."""
    bin_id = income_bin(F.col("hhincome")).alias("bin_id")
    binned = read_households(spark, data_dir).select(
        *_HOUSEHOLD_KEY_COLUMNS, "hhincome", bin_id
    )
    return binned.withColumn("inc_group", bin_label(F.col("bin_id")))


def housing_cost_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual housing cost as a percentage of each household's income."""
    share = percent(F.col("housing_cost") * 12.0, "hhincome").alias("pct_of_income")
    return read_households(spark, data_dir).select(*_HOUSEHOLD_KEY_COLUMNS, share)


def county_burden_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's derived burden counts and the profile measures they are summed from."""
    return housing.with_burden_counts(profiles.read_measures(spark, data_dir))


def _read_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_with_source(read_vintages(spark, data_dir), "source")
