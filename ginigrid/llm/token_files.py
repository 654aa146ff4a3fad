"""Store a tokenized corpus as Parquet list columns, laid out for selective reads.

``tokens`` has one row per document, sorted by ``doc_id`` within and across files. Row groups and
pages are small and indexed, so a filter on ``doc_id`` decodes only a few pages, and ``token_ids``
is pruned from queries that do not use it. ``parts`` records each file's start offset in the global
token stream.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ginigrid.errors import IncompleteOutputError
from ginigrid.llm.columns import text_bytes
from ginigrid.llm.text_batches import with_small_arrow_batches
from ginigrid.llm.tokenizing import TokenizerFile
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.storage import StoragePath
from ginigrid.workspace import new_scratch_path, ship_library

_TOKENS_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"
_PARTS_SCHEMA = "part int, part_start bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout. Token ids use ``dictionary`` or ``delta`` encoding; other columns use delta."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer, which adds page indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"encoding is dictionary or delta, not {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    folder: str,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Encode each ``text`` without truncation, append ``end_id`` and write the ids to a new ``folder``.

    A null or empty text encodes to just ``end_id``. Every row is written, including duplicates. Null
    ``doc_id`` values sort first, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces a folder that reads as empty. Texts are shuffled once, with one
    output file per shuffle partition; token ids are never shuffled.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_texts = (
        with_small_arrow_batches(texts)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = sorted_texts.mapInArrow(
        partial(_encode_partition, tokenizer, end_id), _TOKENS_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    part_sizes = (
        _read_tokens(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents"))
    )
    parts = part_sizes.withColumn(
        "part_start", exclusive_running_sum("n_tokens", Window.orderBy("part"))
    )
    parts.write.parquet(f"{folder}/parts")
    _manifest_path(spark, folder).write_text(
        f"tokenizer {tokenizer.version_digest}\nend {end_id}\n"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` and column pruning are pushed down to the Parquet scan.
    """
    if not _manifest_path(spark, folder).exists():
        raise IncompleteOutputError(f"{folder} holds no finished token files")
    parts = (
        spark.read.schema(_PARTS_SCHEMA)
        .parquet(f"{folder}/parts")
        .select("part", "part_start")
    )
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    joined = lookup_join(_read_tokens(spark, folder), parts, ["part"])
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files, replacing ``token_ids`` with ``ids_crc32`` (over little-endian int32 ids)."""

    @F.arrow_udf("long")
    def crc32_udf(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        offsets = ids.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    tokens = with_small_arrow_batches(read_token_files(spark, folder))
    checksums = tokens.withColumn("ids_crc32", crc32_udf("token_ids"))
    path = new_scratch_path(spark, "checksums")
    checksums.drop("token_ids").write.parquet(path)
    return spark.read.parquet(path)


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _manifest_path(spark: SparkSession, folder: str) -> StoragePath:
    """Return the tokenizer manifest's path. It is written last, so it is also the completion marker."""
    return StoragePath(spark, f"{folder}/_ENCODED_WITH")


def _encode_partition(
    tokenizer: TokenizerFile, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for row_slice, ids in tokenizer.encode(batch["text"]):
            offsets = ids.offsets.to_numpy()
            values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "part": np.full(len(ids), partition_id, np.int32),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), values
                    ),
                }
            )
            tokens_written += len(values)
