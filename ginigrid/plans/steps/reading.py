"""Intermediate tables produced by a single read or parse step on the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.functions.intervals import bin_label
from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources import gdp, profiles, rents, stata, survey, tracts
from ginigrid.sources.tables import read_table
from ginigrid.sources.yearly_files import read_year_manifest


def dated_rent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each line of the yearly rent files with a year based on its file name."""
    manifest = read_year_manifest(spark, data_dir, "rent_lines")
    manifest = manifest or rents.RENT_FILES.manifest(
        read_table(spark, data_dir, "rent_files")
    )
    return rents.RENT_FILES.tag(read_table(spark, data_dir, "rent_lines"), manifest)


def rent_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rent line's area codes, with column names standardized across files."""
    valid_df = rents.read_parsed_lines(spark, data_dir).filter("area_code IS NOT NULL")
    return valid_df.select("year", "area_code", "old_code", "new_code")


def extract_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per household in the Stata extracts, with the 2018 income filter."""
    decoded_df = stata.decode_extracts(read_table(spark, data_dir, "stata_extracts"))
    records_df = stata.readable_records(decoded_df).drop("pernum", "age")
    with_position_df = records_df.withColumn("place", F.struct("file_id", "record_no"))
    deduped_df = first_per_key(
        with_position_df, survey.HOUSEHOLD_KEY, "place", packed=True
    )
    return deduped_df.filter(survey.reported_income() >= 0).drop("place")


def profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw county profile columns used by the measures, named by position."""
    return profiles.select_measure_columns(
        read_table(spark, data_dir, "county_profiles")
    )


def gdp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and industry of each data line in the GDP file."""
    parsed_df = gdp.parse_lines(read_table(spark, data_dir, "gdp_lines")).filter(
        "fips IS NOT NULL"
    )
    return parsed_df.select("row_no", "fips", "geo_name", "line_code", "description")


def all_industry_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-industry GDP lines that qualify for the panel, including duplicates."""
    lines_df = gdp.filter_all_industry_lines(read_table(spark, data_dir, "gdp_lines"))
    return lines_df.select("row_no", "fips", "geo_name")


def all_industry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's total GDP as a raw string, with one row per line and year."""
    lines_df = gdp.filter_all_industry_lines(read_table(spark, data_dir, "gdp_lines"))
    return gdp.explode_year_cells(lines_df).select("row_no", "fips", "year", "cell")


def keyed_tract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tract and year of each source row, excluding label rows and invalid keys."""
    releases_df = tracts.parse_tract_releases(
        read_table(spark, data_dir, "tract_bins"), "file_name"
    )
    return releases_df.select(
        "year", "geoid", *tracts.RELEASE_ORDER_COLUMNS, "file_name"
    )


def tract_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric counts of every tract release, including superseded releases."""
    releases_df = tracts.parse_tract_releases(read_table(spark, data_dir, "tract_bins"))
    return releases_df.select("row_no", *tracts.build_count_columns())


def tract_bins_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current tract counts into one labelled row for the total and one per bin."""
    counts_with_total = F.array_prepend("counts", F.col("total"))
    exploded_df = tracts.read_current_tracts(spark, data_dir).select(
        "year", "geoid", F.posexplode(counts_with_total).alias("bin_id", "n_households")
    )
    return exploded_df.withColumn("inc_group", bin_label(F.col("bin_id")))
