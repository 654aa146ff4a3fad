"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ginigrid.llm.anchors import find_near_duplicate_edges
from ginigrid.llm.columns import document_key, unique_column_names, text_bytes
from ginigrid.llm.components import connected_components
from ginigrid.llm.spreading import salted_lookup_join
from ginigrid.workspace import ship_library, store

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 65_535


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed 64-bit long) and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles, including repeats. Documents are
    connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. No edge is missed, and exact
    duplicates are never compared pairwise.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has
    fingerprint 0, which is matched like any other. All rows are preserved, and null ids sort last.
    Other columns are ignored. Empty input returns an empty result.
    """
    fingerprints_df, components_df = _compute_fingerprints_and_components(
        docs_df, shingle_words, max_distance
    )
    return salted_lookup_join(
        fingerprints_df, components_df, "fingerprint", "document"
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`near_duplicate_groups` group: the lowest id."""
    doc_key_col, row_number_col = unique_column_names(docs_df, "document", "copy")
    _, components_df = _compute_fingerprints_and_components(
        docs_df, shingle_words, max_distance
    )
    canonical_df = components_df.filter("first = leader").select(
        F.col("leader").alias(doc_key_col)
    )
    # Rows with the same id and text may differ in other columns, so break ties deterministically.
    hashable_cols = [
        name
        for name, dtype in docs_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(
        *(F.col("`" + name.replace("`", "``") + "`") for name in hashable_cols)
    )
    return (
        docs_df.withColumn(doc_key_col, document_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(doc_key_col).orderBy(row_hash)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_df.hint("merge"), doc_key_col)
        .drop(doc_key_col, row_number_col)
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        chunk = np.fromiter(hashes, "<u8", min(n_shingles - start, _SHINGLES_PER_CHUNK))
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    ship_library(spark)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint(text_bytes())


def _compute_fingerprints_and_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the connected component of each fingerprint.

    In the second DataFrame, ``first`` is the smallest document key with that fingerprint and
    ``leader`` is the smallest in its component.
    """
    hashed_df = docs_df.select(
        document_key(), _fingerprint_column(docs_df.sparkSession, shingle_words)
    )
    fingerprints_df = store(hashed_df.toDF("document", "fingerprint"), "fingerprints")
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct",
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    components_df = store(
        components_df.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("leader"))
    return fingerprints_df, salted_lookup_join(
        components_df, canonical_df, "root", "fingerprint"
    )
