"""Compute tract Gini coefficients from a stream of tract releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ginigrid.analysis.tracts import with_tract_ginis
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.sources.tracts import (
    RELEASE_ORDER_COLUMNS,
    TRACT_KEY,
    TRACT_BUCKET_EXPR,
    get_current_tracts,
)
from ginigrid.streaming.runner import start_foreach_batch_query
from ginigrid.workspace import materialize

_COLUMN_TYPES = {
    "year": "int",
    "geoid": "string",
    "row_no": "bigint",
    "issued_at": "timestamp_ntz",
    "n_households": "double",
    "gini_uw": "double",
    "gini_w": "double",
}


def get_tract_gini_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of Ginis from the latest release per tract and year, partitioned by year."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())
    table_dir = f"{output_dir}/tract_ginis"
    return KeyedTable(spark, table_dir, schema, TRACT_KEY, ["year"], TRACT_BUCKET_EXPR)


def start_tract_ginis_stream(
    raw_tracts_df: DataFrame,
    bin_values_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that computes and upserts tract Ginis using a snapshot of the state bin values.

    A newer release overwrites the stored Gini, even with null. An older release that arrives late
    is ignored.
    """
    table = get_tract_gini_table(raw_tracts_df.sparkSession, output_dir)
    bin_snapshot_df = materialize(bin_values_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(
            with_tract_ginis(get_current_tracts(batch_df), bin_snapshot_df),
            RELEASE_ORDER_COLUMNS,
        )

    return start_foreach_batch_query(table, raw_tracts_df, upsert_batch, every)
