"""Streaming aggregates, kept in Spark's state store and upserted into a table after every batch.

The state holds one row per county and year, or per week and state, regardless of input volume. It
is versioned per batch, so every row is counted exactly once across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ginigrid.sources import rents, survey
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.streaming.runner import start_foreach_batch_query


def get_county_rent_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of running maximum two-bedroom rents and line counts per county and year."""
    schema = "fips string, year int, med_rent_2br double, n_lines bigint, n_unreadable bigint"
    return KeyedTable(
        spark, f"{output_dir}/running_county_rent", schema, ("fips", "year")
    )


def start_county_rents_stream(
    lines_df: DataFrame,
    layouts_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the county rent table. ``layouts_df`` holds the file layouts."""
    table = get_county_rent_table(lines_df.sparkSession, output_dir)
    areas_df = rents.rent_areas(rents.parse_lines(lines_df, layouts_df))
    return start_foreach_batch_query(
        table, rents.aggregate_county_rents(areas_df), table.upsert, every
    )


def get_intake_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of ingested survey row counts per release week and state."""
    schema = "week_start date, state string, n_rows bigint, n_no_income bigint, n_no_county bigint"
    return KeyedTable(
        spark, f"{output_dir}/weekly_intake", schema, ("week_start", "state")
    )


def aggregate_weekly_intake(persons_df: DataFrame) -> DataFrame:
    """Count all rows and those missing income or county, per state and week (starting Monday)."""
    week_start = F.trunc(F.col("issued_at").cast("date"), "week")
    return persons_df.groupBy(
        week_start.alias("week_start"), survey.format_state_code().alias("state")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(survey.reported_income().isNull()).alias("n_no_income"),
        F.count_if(survey.is_county_missing()).alias("n_no_county"),
    )


def start_intake_stream(
    persons_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the intake table. Late rows count toward their release week."""
    table = get_intake_table(persons_df.sparkSession, output_dir)
    return start_foreach_batch_query(
        table, aggregate_weekly_intake(persons_df), table.upsert, every
    )
