"""Report queries that run each corpus operator on a full table and return one row per input.

The data directory contains the ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings`` tables. Texts and files are reported as digests so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.llm.columns import text_bytes, word_count
from ginigrid.llm.decontamination import find_benchmark_passages
from ginigrid.llm.language_id import train_language_identifier
from ginigrid.llm.line_dedup import drop_common_lines
from ginigrid.llm.mixing import MixConfig, mix_sources, cyclic_weights
from ginigrid.llm.neighbours import build_index
from ginigrid.llm.quality import QualityClassifier, train_quality_classifier
from ginigrid.llm.sharding import shard_documents
from ginigrid.llm.simhash import near_duplicate_groups
from ginigrid.llm.text_batches import with_small_arrow_batches
from ginigrid.llm.token_alignment import align_tokenizers
from ginigrid.llm.token_counts import count_tokens
from ginigrid.llm.token_files import checksum_token_files, write_token_files
from ginigrid.llm.tokenizing import TokenizerFile
from ginigrid.llm.warc import fetch_pages, write_archive
from ginigrid.sources.tables import get_table_path
from ginigrid.workspace import new_scratch_path, store, ensure_min_parallelism

MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
BENCHMARK_WINDOW = 10
MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), budget=1.0, max_epochs=3)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the corpus directory with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of dropping lines that occur in ten or more documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    deduped_df = drop_common_lines(docs_df, min_documents=10, min_length=1)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 16 shards balanced by byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), n_shards=16
    ).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        _read_texts(spark, data_dir), benchmark_df, BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read each one back through the capture index."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages_df, archive_dir, min_revisit_bytes=100)
    return fetch_pages(pages_df.select("url"), archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read back each one's location and checksum."""
    return write_and_checksum_tokens(read_corpus_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    docs_df = _read_texts(spark, data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = build_quality_classifier(docs_df, data_dir).score(docs_df)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, starting from an empty cache."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(COUNTING_TOKENIZER)
    cache_dir = new_scratch_path(spark, "token-counts")
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return count_tokens(docs_df, tokenizer, cache_dir).withColumn(
        "over_limit", over_limit
    )


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1.

    ``shard_words`` lists the word count per shard: ``3:120,9:45`` means 120 words in shard 3 and
    45 in shard 9.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    sizes_df = store(
        docs_df.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    shard_words_sql = (
        "array_join(transform(pieces, p -> concat(p.shard, ':', p.n_tokens)), ',')"
    )
    return mix_sources(sizes_df, MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        f"{shard_words_sql} AS shard_words",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs_df = with_small_arrow_batches(read_corpus_table(spark, data_dir, "documents"))
    is_held_out = _is_held_out(n_folds=4, fold=2)
    identifier = train_language_identifier(docs_df.filter(~is_held_out))
    return identifier.identify(
        ensure_min_parallelism(docs_df.select("doc_id", "text"))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment between two tokenizers and how common its links are."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    alignment = align_tokenizers(docs_df, *map(TokenizerFile.load, ALIGNED_TOKENIZERS))
    groups_hash_sql = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    groups_df = alignment.text_groups().selectExpr("digest", groups_hash_sql)
    return alignment.per_document(alignment.text_measures().join(groups_df, "digest"))


def build_quality_classifier(docs_df: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return train_quality_classifier(docs_df, labels_df.filter(~_is_held_out()))


def write_and_checksum_tokens(
    docs_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write documents as training token ids and read back each one's location and checksum."""
    output_dir = output_dir or new_scratch_path(docs_df.sparkSession, "tokens")
    write_token_files(
        docs_df, TokenizerFile.load(TRAINING_TOKENIZER), END_ID, output_dir
    )
    return checksum_token_files(docs_df.sparkSession, output_dir)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
