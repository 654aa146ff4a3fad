"""Read the wide yearly county profile files, whose columns are identified only by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import FIRST_PANEL_YEAR, LAST_YEAR
from ginigrid.functions.cells import parse_geo_code, parse_double
from ginigrid.operators.dedupe import first_per_key
from ginigrid.operators.reshape import select_by_position
from ginigrid.sources.tables import read_table
from ginigrid.sources.yearly_files import Manifest, YearlyFiles, read_year_manifest

PROFILE_FILES = YearlyFiles("county profile files", ".csv", FIRST_PANEL_YEAR, LAST_YEAR)

# 1-based column position of each measure in a profile file. The county code is in column 1.
# gini3 is the publisher's own Gini. owner_burden1 and 2 are burdened and severely burdened owners
# with a mortgage, and 3 and 4 those without. renter_burden1 to 5 are burdened renters by ascending
# income. no_burden_info1 and 2 are owners with unknown burden, and 3 and 4 the same for renters.
MEASURE_POSITIONS = {
    "total_population": 54,
    "land_area": 56,
    "pop_density": 57,
    "pop_65_74": 68,
    "pop_75_84": 69,
    "pop_85_up": 70,
    "black_pop": 85,
    "hispanic_pop": 107,
    "hh_inc": 176,
    "gini3": 177,
    "home_value": 178,
    "owner_occupied_units": 179,
    "owner_burden1": 182,
    "owner_burden2": 183,
    "no_burden_info1": 184,
    "owner_burden3": 187,
    "owner_burden4": 188,
    "no_burden_info2": 189,
    "renter_occupied_units": 200,
    "poor_renter_units": 201,
    "renter_burden1": 204,
    "renter_burden2": 208,
    "renter_burden3": 212,
    "renter_burden4": 216,
    "renter_burden5": 220,
    "no_burden_info3": 221,
    "no_burden_info4": 222,
    "pov_universe": 245,
    "extreme_pov_pop": 246,
    "pov_pop": 259,
}


def read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county profile measures from ``data_dir``; see :func:`parse_measures`."""
    manifest = read_year_manifest(spark, data_dir, "county_profiles")
    return parse_measures(read_table(spark, data_dir, "county_profiles"), manifest)


def select_measure_columns(profiles_df: DataFrame) -> DataFrame:
    """Select and name the county code and the 30 measures as strings. Fails on too few columns."""
    return select_by_position(
        profiles_df, {"fips": 1, **MEASURE_POSITIONS}, keep=["row_no", "file_name"]
    )


def parse_measures(
    profiles_df: DataFrame, manifest: Manifest | None = None
) -> DataFrame:
    """Parse the 30 measures as doubles, keeping the first row per year and county."""
    typed_df = PROFILE_FILES.tag(select_measure_columns(profiles_df), manifest).select(
        "year",
        parse_geo_code(F.col("fips"), 5).alias("fips"),
        "row_no",
        *[parse_double(name).alias(name) for name in MEASURE_POSITIONS],
    )
    valid_df = typed_df.filter("fips IS NOT NULL")
    return first_per_key(valid_df, ["year", "fips"], "row_no").drop("row_no")
