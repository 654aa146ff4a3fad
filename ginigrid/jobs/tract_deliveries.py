"""Validate deliveries of tract bin counts and upsert them into a table of current counts."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis.quality import OK, issue_status, with_delivery_status
from ginigrid.definitions import COUNT_COLUMNS
from ginigrid.errors import SetupError
from ginigrid.sources.stored_tables import KeyedTable, replace_table
from ginigrid.sources.tables import read_table
from ginigrid.sources.tracts import (
    RELEASE_ORDER_COLUMNS,
    TRACT_KEY,
    TRACT_BUCKET_EXPR,
    build_count_columns,
    get_current_tracts,
    has_valid_key,
    parse_tract_releases,
    with_parent_areas,
)
from ginigrid.workspace import materialize, run_concurrently, new_scratch_path

_METADATA_COLUMNS = ("year", "geoid", "fips", "state", "row_no", "issued_at")


def get_tract_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of current counts for each tract and year, partitioned by year."""
    counts_ddl = ", ".join(f"{name} double" for name in COUNT_COLUMNS)
    identifiers_ddl = "year int, geoid string, fips string, state string, row_no bigint"
    schema = f"{identifiers_ddl}, issued_at timestamp_ntz, {counts_ddl}"
    path = f"{output_dir}/tract_counts"
    return KeyedTable(spark, path, schema, TRACT_KEY, ["year"], TRACT_BUCKET_EXPR)


def merge_delivery(raw_df: DataFrame, output_dir: str, name: str) -> None:
    """Upsert one delivery into the :func:`get_tract_table` table, rewriting only changed buckets.

    The latest release takes precedence regardless of arrival time, so deliveries can arrive out of
    order or be replayed. Rows without a valid key are quarantined under the delivery's ``name``.
    """
    if not re.fullmatch(r"[\w-]+", name):
        raise SetupError(
            f"a delivery name has only letters, digits, '_' and '-', unlike {name!r}"
        )
    spark = raw_df.sparkSession
    releases_df = with_parent_areas(parse_tract_releases(raw_df)).select(
        *_METADATA_COLUMNS, *build_count_columns()
    )
    invalid_key_df = raw_df.filter(~F.coalesce(has_valid_key(), F.lit(False)))
    run_concurrently(
        spark,
        lambda: get_tract_table(spark, output_dir).upsert(
            releases_df, RELEASE_ORDER_COLUMNS
        ),
        lambda: replace_table(
            invalid_key_df, f"{output_dir}/tract_counts_quarantine/delivery={name}"
        ),
    )


def tract_bins_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid tract rows to a typed table, quarantine the rest, and return a per-file report.

    Quarantined rows are unchanged except for a ``status`` column, set to the first match among
    'label_row', 'bad_key', 'superseded', 'bad_cell', 'total_mismatch' and 'empty'. The report's row
    counts come from the two tables as written.
    """
    output_dir = output_dir or new_scratch_path(spark, "validation")
    raw_df = read_table(spark, data_dir, "tract_bins")
    current_df = get_current_tracts(raw_df, "file_name")
    status_df = materialize(current_df.withColumn("status", issue_status()))
    is_ok = F.col("status") == OK
    valid_df = status_df.filter(is_ok).select(
        *_METADATA_COLUMNS, "file_name", *build_count_columns()
    )
    rejected_df = with_delivery_status(raw_df, status_df).filter(~is_ok)
    stored_valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: replace_table(valid_df, f"{output_dir}/valid_tracts"),
        lambda: replace_table(rejected_df, f"{output_dir}/valid_tracts_quarantine"),
    )
    return (
        stored_valid_df.select("file_name", F.lit(OK).alias("status"), "row_no")
        .unionByName(quarantined_df.select("file_name", "status", "row_no"))
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
    )
