"""Optional crosswalk that maps area codes in the rent and GDP files to current counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.functions.cells import parse_geo_code
from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources.tables import table_exists, read_table


def read_combined_members(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the crosswalk and apply :func:`get_combined_area_members`; return None if it is missing."""
    if not table_exists(spark, data_dir, "county_crosswalk"):
        return None
    return get_combined_area_members(read_table(spark, data_dir, "county_crosswalk"))


def parse_area_links(crosswalk_df: DataFrame) -> DataFrame:
    """Map each area (``origin``) to the ``fips`` of every county that overlaps it.

    Also returns the ``change`` type, the link's ``last_year`` and the overlap's ``population``.
    Rows missing either code are dropped, and pairs are deduplicated by keeping the first row.
    """
    parsed_df = crosswalk_df.select(
        parse_geo_code(F.col("area_fips"), 5).alias("origin"),
        parse_geo_code(F.col("fips"), 5).alias("fips"),
        F.trim("change").alias("change"),
        "last_year",
        F.col("population").cast("double"),
        "row_no",
    )
    valid_df = parsed_df.filter("origin IS NOT NULL AND fips IS NOT NULL")
    return first_per_key(valid_df, ["origin", "fips"], "row_no").drop("row_no")


def get_combined_area_members(crosswalk_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_area_links` to combined areas, setting non-positive populations to null."""
    links_df = parse_area_links(crosswalk_df.filter(F.trim("change") == "combined"))
    return links_df.selectExpr(
        "origin", "fips", "if(population > 0, population, null) AS population"
    )
