"""Cleaned input tables for the panel."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.sources import county_bins, gdp, profiles, rents, rural, survey


def household_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per household from both survey vintages."""
    return survey.read_households(spark, data_dir)


def income_bins_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both layouts of published county bin counts into one long-format table."""
    return county_bins.unpivot_bins(county_bins.read_published_rows(spark, data_dir))


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 numeric measures from the wide county profiles, per year and county."""
    return profiles.read_measures(spark, data_dir)


def county_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum two-bedroom rent across each county's rent areas, per year."""
    return rents.read_county_rents(spark, data_dir)


def county_real_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-industry real GDP in billions, per area and year."""
    return gdp.read_real_gdp(spark, data_dir)


def rural_urban_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's rural-urban continuum code."""
    return rural.read_rural_grades(spark, data_dir)
