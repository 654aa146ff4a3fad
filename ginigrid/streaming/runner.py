"""Helpers for reading raw tables as file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ginigrid.session import clone_session
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.sources.tables import SCHEMAS, get_current_table_path

# Limits the work lost if a batch fails while processing a large backlog.
MAX_FILES_PER_BATCH = 10_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 8


def build_small_state_session(spark: SparkSession) -> SparkSession:
    """Return a session with capped shuffle partitions for low-cardinality streaming aggregations.

    Spark commits one state store per shuffle partition per batch, so with the thousands of
    partitions that suit batch jobs, commit overhead would dominate the aggregation. Scan
    parallelism is unaffected, and all other settings are inherited from ``spark``.
    """
    if int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) <= _SMALL_STATE_PARTITIONS:
        return spark
    return clone_session(spark, {_SHUFFLE_PARTITIONS_KEY: str(_SMALL_STATE_PARTITIONS)})


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a stream of Parquet files, including those in subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    rate_limited_reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return rate_limited_reader.parquet(
        get_current_table_path(spark, data_dir, table_name)
    )


def start_foreach_batch_query(
    table: KeyedTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    If ``every`` is a trigger interval such as '10 minutes', the query runs until stopped. If None,
    it processes all available data and terminates, which suits scheduled runs.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.folder}/progress")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )
