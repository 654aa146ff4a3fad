"""Count tokens with a persistent cache, so each distinct text is encoded only once.

The cache is an append-only Parquet table of content digests and token counts, partitioned by
tokenizer version. Each call reads it once, and a small batch of documents looks up its entries in a
large cache without shuffling the other entries.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.limits import max_broadcast_rows
from ginigrid.llm.columns import text_bytes
from ginigrid.llm.spreading import salted_lookup_join
from ginigrid.llm.tokenizing import TokenizerFile
from ginigrid.storage import StoragePath
from ginigrid.workspace import ship_library, store

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, adding no special tokens.

    Only distinct texts missing from the cache are encoded, and their counts are appended to it.
    Text is converted to UTF-8 bytes, with null treated as empty (zero tokens). It is not normalized
    further, so case, whitespace and Unicode form all affect the count. Ids may be null or
    duplicated, and other columns are ignored. Empty input returns no rows and adds no entries. The
    cache supports one writer at a time; duplicate entries are harmless.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_folder}/tokenizer={tokenizer.version_digest}"
    if not StoragePath(spark, partition_path).exists():
        StoragePath(spark, f"{partition_path}/_LIBRARY").write_text(tokenizer.library)
    texts = docs.select("doc_id", text_bytes().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    doc_digests = store(texts.select("doc_id", n_bytes, "digest"), "digests")

    n_docs = doc_digests.count()
    cache = spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)
    lookup_results = store(
        _lookup_cached_counts(doc_digests.select("digest"), n_docs, cache), "looked-up"
    )
    counts = lookup_results.filter("n_tokens IS NOT NULL")
    misses = lookup_results.filter("n_tokens IS NULL").select("digest")
    if n_misses := misses.count():
        uncached_texts = _get_uncached_texts(
            misses, n_misses, texts.select("digest", "text"), n_docs
        )
        new_counts = uncached_texts.select(
            "digest", _token_count_column(spark, tokenizer).alias("n_tokens")
        )
        new_counts = store(new_counts, "counted")
        new_counts.hint("rebalance", "digest").write.mode("append").parquet(
            partition_path
        )
        counts = counts.unionByName(new_counts)
    return salted_lookup_join(doc_digests, counts, "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _lookup_cached_counts(
    digests: DataFrame, n_digests: int, cache: DataFrame
) -> DataFrame:
    """Return each distinct digest with its cached ``n_tokens``, or null on a cache miss."""
    if _should_broadcast(digests.sparkSession, n_digests, cache.count()):
        cache = cache.join(F.broadcast(digests), "digest", "left_semi")
    counts = cache.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return digests.distinct().join(counts.hint("merge"), "digest", "left")


def _get_uncached_texts(
    misses: DataFrame, n_misses: int, texts: DataFrame, n_texts: int
) -> DataFrame:
    """Return one text per uncached digest, deduplicating map-side before the only shuffle.

    If the misses are a minority and few enough to broadcast, only their texts are shuffled.
    """
    if _should_broadcast(texts.sparkSession, n_misses, n_texts):
        return texts.join(F.broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(misses.hint("merge"), "digest")


def _should_broadcast(spark: SparkSession, n_digests: int, n_rows: int) -> bool:
    """Return whether the digests fit the broadcast limit and number at most half the rows to filter."""
    return n_digests <= min(n_rows // 2, max_broadcast_rows(spark))


def _token_count_column(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    ship_library(spark)

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        lengths = [pc.list_value_length(ids) for _, ids in tokenizer.encode(texts)]
        return pa.concat_arrays(lengths).cast(pa.int64())

    return token_count_udf("text")
