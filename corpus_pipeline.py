"""From raw documents to training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, including
extra ones. Nulls in any column and duplicate rows are allowed. Empty input gives an empty result.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.llm import queries
from ginigrid.llm.columns import unique_column_names, word_count
from ginigrid.llm.decontamination import decontaminate
from ginigrid.llm.mixing import mix_documents
from ginigrid.llm.simhash import drop_near_duplicates
from ginigrid.llm.text_batches import with_small_arrow_batches
from ginigrid.session import build_session
from ginigrid.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    docs = with_small_arrow_batches(docs)
    (score_col,) = unique_column_names(docs, "score")
    scored = queries.build_quality_classifier(docs, sf_dir).score(docs, score_col)
    return scored.filter(F.col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words form one group."""
    docs = with_small_arrow_batches(docs)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged, including those with
    null or empty text. Duplicate rows are treated identically.
    """
    (original_hash_col,) = unique_column_names(docs, "before")
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    hashed = with_small_arrow_batches(docs).withColumn(
        original_hash_col, F.xxhash64("text")
    )
    cleaned = decontaminate(hashed, benchmark, queries.BENCHMARK_WINDOW)
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.xxhash64("text") != F.col(original_hash_col), F.length("text")
        )
        cleaned = cleaned.withColumn("n_chars", F.coalesce(new_length, "n_chars"))
    return cleaned.drop(original_hash_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    An upsampled document appears once per copy, with its original id. Documents with null text or
    no words are dropped. A null source is its own group, and duplicates are treated identically.
    """
    return mix_documents(docs, queries.MIX_CONFIG, word_count())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``folder``, which defaults to a new path in shared storage.

    Returns each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read from the files.
    Null or empty text is encoded as just the end token id. Duplicate rows are all written.
    """
    return queries.write_and_checksum_tokens(docs, folder)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    Token files are written to ``token_files``. ``output_dir`` must be a new directory and defaults
    to a path in shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = (
            {"folder": f"{output_dir}/token_files"} if stage is write_token_ids else {}
        )
        result = stage(spark, docs, sf_dir, **options)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the stages' results")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.data_dir, arguments.output_dir)
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
