"""Incrementally load new survey years into a Gini table partitioned by year."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis.instrument import county_ginis
from ginigrid.analysis.observed import income_tally
from ginigrid.analysis.panel import GINI_MEASURES, PANEL_KEY
from ginigrid.definitions import BASE_YEAR, FIRST_PANEL_YEAR
from ginigrid.sources.county_bins import read_county_counts
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.sources.survey import read_households


def get_gini_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the Gini table. ``load_no`` identifies the load that wrote each row."""
    measures_ddl = ", ".join(f"{name} double" for name in GINI_MEASURES)
    schema = f"year int, fips string, {measures_ddl}, load_no int"
    return KeyedTable(
        spark, f"{output_dir}/county_gini_by_year", schema, PANEL_KEY, ["year"]
    )


def load_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    load_no: int,
    first_year: int = FIRST_PANEL_YEAR,
    last_year: int | None = None,
) -> None:
    """Compute Ginis for a range of years and upsert them into the :func:`get_gini_table` table.

    A year's Ginis depend only on that year's households and the base year's bin counts, so other
    years are neither recomputed nor rewritten. Loads are idempotent.
    """
    year = F.col("year")
    year_filter = (
        year >= first_year if last_year is None else year.between(first_year, last_year)
    )
    incomes_df = income_tally(read_households(spark, data_dir, year_filter), "state")
    counties_df = read_county_counts(spark, data_dir).filter(
        year_filter | (year == BASE_YEAR)
    )
    ginis_df = county_ginis(counties_df, incomes_df).withColumn(
        "load_no", F.lit(load_no)
    )
    get_gini_table(spark, output_dir).upsert(ginis_df)
