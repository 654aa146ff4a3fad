"""Jobs that store a small, mergeable summary per state and year, and compute estimates from it.

The summaries can later be rolled up to any grouping of states or years without rereading the
survey.
"""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import approximate
from ginigrid.sources.stored_tables import replace_table
from ginigrid.sources.survey import read_households, read_vintages
from ginigrid.workspace import new_scratch_path


def approx_household_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store household sketches, and estimate distinct counts by state, by year and overall."""
    path = f"{output_dir or new_scratch_path(spark, 'summaries')}/household_sketches"
    sketches_df = approximate.build_household_sketches(read_vintages(spark, data_dir))
    return approximate.estimate_household_counts(replace_table(sketches_df, path))


def approx_microdata_gini(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store income histograms, and estimate state and national Ginis from them to within 0.001."""
    path = f"{output_dir or new_scratch_path(spark, 'summaries')}/income_histograms"
    histograms_df = approximate.build_income_histograms(
        read_households(spark, data_dir)
    )
    return approximate.compute_histogram_ginis(replace_table(histograms_df, path))
