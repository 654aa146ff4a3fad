"""Read counties and their rural-urban continuum codes (RUCC), 1 (most urban) to 9 (most rural)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.functions.cells import parse_geo_code, parse_double, parse_int
from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources.tables import read_table


def read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county list from ``data_dir``; see :func:`counties`."""
    return counties(read_table(spark, data_dir, "rural_codes"))


def read_rural_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``fips`` and ``rucc_2013`` from ``data_dir``."""
    return read_counties(spark, data_dir).select("fips", "rucc_2013")


def counties(rural_codes_df: DataFrame) -> DataFrame:
    """Return each county's name, 2010 population and RUCC, keeping the first row per county."""
    without_separators = F.replace("population_2010", F.lit(","))
    typed_df = rural_codes_df.withColumn("population_2010", without_separators).select(
        parse_geo_code(F.col("fips"), 5).alias("fips"),
        "row_no",
        F.trim("county_name").alias("county_name"),
        parse_double("population_2010").alias("population_2010"),
        parse_int(F.col("rucc_2013")).alias("rucc_2013"),
    )
    return first_per_key(typed_df.filter("fips IS NOT NULL"), ["fips"], "row_no").drop(
        "row_no"
    )
