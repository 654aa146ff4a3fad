"""Published household counts by county and income bin, in the early and late file layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import BASE_YEAR, COUNT_COLUMNS, MARGIN_COLUMNS, N_BINS
from ginigrid.functions.binned import pool_counts
from ginigrid.functions.cells import (
    parse_year,
    parse_geo_code,
    parse_double_array,
    extract_state_fips,
)
from ginigrid.functions.intervals import bin_label
from ginigrid.sources.tables import read_table
from ginigrid.sources.yearly_files import Manifest, YearlyFiles, read_year_manifest

EARLY_FILES = YearlyFiles("early county bin files", "with_ann.csv", BASE_YEAR, 2009)
LATE_SUFFIX = "county.csv"


def read_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both county bin tables from ``data_dir`` and apply :func:`union_bin_layouts`."""
    return union_bin_layouts(
        read_table(spark, data_dir, "county_bins_early"),
        read_table(spark, data_dir, "county_bins_late"),
        read_year_manifest(spark, data_dir, "county_bins_early"),
    )


def read_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published rows from ``data_dir`` and apply :func:`aggregate_county_counts`."""
    return aggregate_county_counts(read_published_rows(spark, data_dir))


def union_bin_layouts(
    early_df: DataFrame, late_df: DataFrame, early_manifest: Manifest | None = None
) -> DataFrame:
    """Union both layouts into ``year``, ``fips``, ``state``, ``cells`` and ``margins``.

    ``cells`` and ``margins`` are arrays indexed by bin_id. Label rows, which have no numeric key,
    and rows from unrelated files are dropped. Duplicate county-years are kept.
    """
    array_columns = {"cells": COUNT_COLUMNS, "margins": MARGIN_COLUMNS}
    raw_arrays = [
        F.expr(f"array({', '.join(columns)}) AS {name}")
        for name, columns in array_columns.items()
    ]
    early_rows_df = EARLY_FILES.tag(early_df, early_manifest).select(
        "year", parse_geo_code(F.col("geo_id2"), 5).alias("fips"), *raw_arrays
    )
    late_rows_df = late_df.filter(F.col("file_name").endswith(LATE_SUFFIX)).select(
        parse_year(F.col("year")).alias("year"),
        F.concat(
            parse_geo_code(F.col("statea"), 2), parse_geo_code(F.col("countya"), 3)
        ).alias("fips"),
        *raw_arrays,
    )
    parsed_arrays = [parse_double_array(name).alias(name) for name in array_columns]
    return (
        early_rows_df.unionByName(late_rows_df)
        .filter("year IS NOT NULL AND fips IS NOT NULL")
        .select(
            "year", "fips", extract_state_fips("fips").alias("state"), *parsed_arrays
        )
    )


def unpivot_bins(published_df: DataFrame) -> DataFrame:
    """Unpivot each row into one labelled row for the total and one per bin, keeping null counts."""
    exploded_df = published_df.select(
        "*", F.posexplode("cells").alias("bin_id", "n_households")
    )
    label = bin_label(F.col("bin_id")).alias("inc_group")
    return exploded_df.select("year", "fips", "state", "bin_id", label, "n_households")


def aggregate_county_counts(published_df: DataFrame) -> DataFrame:
    """Return one row per county and year with the ``counts`` of bins 1 to 16, summing duplicates."""
    return (
        published_df.withColumn("counts", F.slice("cells", 2, N_BINS))
        .groupBy("year", "fips", "state")
        .agg(pool_counts("counts").alias("counts"))
    )
