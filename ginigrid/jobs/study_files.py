"""Research datasets: a household table, a balanced tract panel and the county panel's codebook."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis.balancing import interpolate_bin_counts
from ginigrid.analysis.codebook import describe_panel
from ginigrid.analysis.members import build_study_dataset
from ginigrid.analysis.panel import PANEL_COLUMNS, PANEL_KEY
from ginigrid.analysis.tracts import with_tract_ginis
from ginigrid.jobs.county_tables import PANEL_STAGE, rebuild
from ginigrid.plans.counties import county_panel
from ginigrid.plans.shared import bin_values
from ginigrid.sources.csv_tables import read_csv, write_csv
from ginigrid.sources.stored_tables import replace_table
from ginigrid.sources.survey import read_vintages
from ginigrid.sources.tracts import (
    build_count_columns,
    read_current_tracts,
    with_parent_areas,
)
from ginigrid.workspace import new_scratch_path


def household_analysis_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each household with its composition, cost burden and county-level panel measures."""
    output_dir = output_dir or new_scratch_path(spark, "study")
    households_df = build_study_dataset(
        read_vintages(spark, data_dir), county_panel(spark, data_dir)
    )
    # The write already sorts by year. Clustering by county makes the county measures compress well.
    sorted_df = households_df.sortWithinPartitions("year", "fips")
    return replace_table(sorted_df, f"{output_dir}/household_analysis", ["year"])


def balanced_tract_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts and Ginis for every tract and year, filling gaps from neighboring years.

    Only counts are interpolated. Each Gini is computed from them using that year's bin values.
    """
    output_dir = output_dir or new_scratch_path(spark, "study")
    interpolated_df = with_parent_areas(
        interpolate_bin_counts(read_current_tracts(spark, data_dir), "geoid")
    )
    panel_df = with_tract_ginis(interpolated_df, bin_values(spark, data_dir)).select(
        "year",
        "geoid",
        "basis",
        *build_count_columns()[1:],
        "n_households",
        "gini_uw",
        "gini_w",
    )
    return replace_table(panel_df, f"{output_dir}/balanced_tracts", ["year"])


def panel_codebook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each panel measure's coverage, range, and between- and within-county variation.

    Describes the panel in ``output_dir``, first building it with default options if it is missing.
    """
    output_dir = output_dir or new_scratch_path(spark, "study")
    if not PANEL_STAGE.is_written(spark, output_dir):
        rebuild(spark, data_dir, output_dir)
    measures = [name for name in PANEL_COLUMNS if name not in PANEL_KEY]
    stats_df = describe_panel(PANEL_STAGE.read(spark, output_dir), "fips", measures)
    codebook_df = stats_df.withColumnRenamed("n_units", "n_counties")
    path = f"{PANEL_STAGE.path(output_dir)}_codebook"
    write_csv(codebook_df.repartition(1).sortWithinPartitions("variable"), path)
    return read_csv(spark, path, codebook_df.schema)
