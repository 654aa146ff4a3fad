"""Entry points for streaming jobs that watch a data directory for new Parquet files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ginigrid.plans.shared import bin_values
from ginigrid.sources.rents import read_file_layouts
from ginigrid.sources.survey import VINTAGES, Vintages
from ginigrid.sources.tables import table_exists
from ginigrid.streaming import households, totals, tracts
from ginigrid.streaming.runner import read_stream, build_small_state_session


def household_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming person rows into the cleaned household table."""
    return households.start_households_stream(
        _read_vintage_streams(spark, data_dir), output_dir, every
    )


def state_bin_medians(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update the exact state bin medians as person rows arrive."""
    return households.start_bin_medians_stream(
        _read_vintage_streams(spark, data_dir), output_dir, every
    )


def county_rent(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update each county's maximum two-bedroom rent as rent lines arrive."""
    layouts_df = read_file_layouts(spark, data_dir)
    lines_df = read_stream(build_small_state_session(spark), data_dir, "rent_lines")
    return totals.start_county_rents_stream(lines_df, layouts_df, output_dir, every)


def tract_gini(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Compute Ginis for incoming tract rows, using the survey's bin medians as of query start."""
    raw_tracts_df = read_stream(spark, data_dir, "tract_bins")
    return tracts.start_tract_ginis_stream(
        raw_tracts_df, bin_values(spark, data_dir), output_dir, every
    )


def intake_monitor(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count incoming survey rows, and those missing income or county, by week and state."""
    persons_df = read_stream(
        build_small_state_session(spark), data_dir, "survey_persons"
    )
    return totals.start_intake_stream(persons_df, output_dir, every)


def _read_vintage_streams(spark: SparkSession, data_dir: str) -> Vintages:
    """Read the main survey and each available later vintage as streams.

    Restarting from a checkpoint requires the same set of vintages.
    """
    main_vintage, *later_vintages = VINTAGES
    available_vintages = [
        name for name in later_vintages if table_exists(spark, data_dir, name)
    ]
    return {
        name: read_stream(spark, data_dir, name)
        for name in (main_vintage, *available_vintages)
    }
