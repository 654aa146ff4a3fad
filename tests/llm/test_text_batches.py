"""Tests for the Arrow batches that pass text to Python workers."""

from pyspark.sql import functions as F

from ginigrid.llm.text_batches import with_small_arrow_batches
from tests.llm.corpus import DOCUMENT_SCHEMA, table, with_conflicting_columns

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    texts = spark.range(40, numPartitions=1).select(
        "id", F.rpad("id", 1 << 19, "x").alias("text")
    )
    first_row_per_batch = with_small_arrow_batches(texts).mapInArrow(
        lambda batches: (batch[:1] for batch in batches), texts.schema
    )
    assert first_row_per_batch.count() >= 5


def test_preserves_rows_and_original_session_state(many_tasks):
    original_max_bytes = many_tasks.conf.get(MAX_BATCH_BYTES_KEY)
    docs = with_conflicting_columns(
        table(many_tasks, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    ).cache()
    batched_df = with_small_arrow_batches(docs)
    assert batched_df.schema == docs.schema and batched_df.collect() == docs.collect()
    assert batched_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "32"
    assert (
        many_tasks.conf.get(MAX_BATCH_BYTES_KEY) == original_max_bytes
        and docs.storageLevel.useMemory
    )
    assert many_tasks.catalog.listTables("global_temp") == []
    docs.unpersist()
