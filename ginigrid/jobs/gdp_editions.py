"""Maintain one table of GDP by area, industry and year across the agency's editions.

Each edition adds recent years, drops early ones and revises the rest. The table retains every year
from any edition, with the value from the latest edition that covers it and the value it superseded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources import gdp
from ginigrid.sources.delivered_files import SourceFiles
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.workspace import collect_bounded, materialize, store

GDP_KEY = ["fips", "line_code", "year"]

_SCHEMA = (
    "fips string, line_code int, year int, edition int, gdp_thousands double, mark string, "
    "previous_edition int, previous_thousands double"
)


def get_gdp_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the GDP table, partitioned by year so an edition rewrites only the years it changes.

    ``previous_thousands`` is the value from ``previous_edition``, the next most recent edition that
    covers the year.
    """
    return KeyedTable(spark, f"{output_dir}/gdp_editions", _SCHEMA, GDP_KEY, ["year"])


def merge_edition(files: SourceFiles, edition: int, output_dir: str) -> None:
    """Merge one edition's files into the table returned by :func:`get_gdp_table`.

    The highest edition takes precedence even if its value is suppressed, so merges are idempotent
    and order-independent. A file without year columns is rejected and leaves the table unchanged.
    """
    incoming_df = materialize(parse_edition_records(gdp.read_gdp_lines(files), edition))
    table = get_gdp_table(files.spark, output_dir)
    merged_df = store(
        merge_gdp_records(table.read_partitions(incoming_df), incoming_df), "figures"
    )
    year_rows = collect_bounded(
        merged_df.filter("is_changed").select("year").distinct(), "years"
    )
    if changed_years := [year for (year,) in year_rows]:
        table.write(
            merged_df.filter(F.col("year").isin(changed_years)).drop("is_changed")
        )


def parse_edition_records(lines_df: DataFrame, edition: int) -> DataFrame:
    """Parse an edition into one row per area, industry and year.

    Lines without a line code are dropped, and duplicate series keep their first line.
    """
    records_df = gdp.extract_industry_output(gdp.parse_lines(lines_df)).filter(
        "line_code IS NOT NULL"
    )
    deduped_df = first_per_key(records_df, GDP_KEY, "row_no")
    return deduped_df.select(
        *GDP_KEY, F.lit(edition).alias("edition"), "gdp_thousands", "mark"
    )


def merge_gdp_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep the two highest editions for each key, and flag modified rows with ``is_changed``."""

    def build_struct_sql(*columns: str) -> str:
        return "named_struct('edition', {}, 'thousands', {}, 'mark', {})".format(
            *columns
        )

    current_sql = build_struct_sql("edition", "gdp_thousands", "mark")
    previous_sql = build_struct_sql(
        "previous_edition", "previous_thousands", "string(null)"
    )
    joined_df = incoming_df.selectExpr(*GDP_KEY, f"{current_sql} AS new").join(
        existing_df.selectExpr(
            *GDP_KEY, f"array({current_sql}, {previous_sql}) AS old"
        ),
        GDP_KEY,
        "full",
    )
    other_editions_sql = "coalesce(filter(old, one -> one.edition IS DISTINCT FROM new.edition), array())"
    ranked_df = joined_df.withColumn(
        "ranked", F.expr(f"sort_array(array_append({other_editions_sql}, new), false)")
    )
    return ranked_df.selectExpr(
        *GDP_KEY,
        "ranked[0].edition AS edition",
        "ranked[0].thousands AS gdp_thousands",
        "ranked[0].mark AS mark",
        "get(ranked, 1).edition AS previous_edition",
        "get(ranked, 1).thousands AS previous_thousands",
        "NOT (ranked[0] <=> old[0] AND get(ranked, 1).edition <=> old[1].edition"
        " AND get(ranked, 1).thousands <=> old[1].thousands) AS is_changed",
    )
