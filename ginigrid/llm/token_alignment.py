"""Align two tokenizers over a corpus, e.g. to distill one model into another's vocabulary.

Texts are deduplicated in a shuffle on the full text, so each distinct text is encoded and aligned
once. Its links are stored and weighted by the text's occurrence count. Per-text metrics are then
joined back to the documents on a digest, so neither texts nor links are shuffled again.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.limits import max_broadcast_rows
from ginigrid.llm import token_links
from ginigrid.llm.columns import text_bytes
from ginigrid.llm.spreading import salted_lookup_join
from ginigrid.llm.text_batches import with_small_arrow_batches
from ginigrid.llm.token_links import ID_BITS
from ginigrid.llm.tokenizing import TokenizerFile
from ginigrid.operators.joins import lookup_join
from ginigrid.workspace import new_scratch_path, ship_library, store

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LINKS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _SIZE_COLUMNS), "links binary"]
)
_LINK_STATS_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, n: bigint>>"
)
# Number of pairs a task buffers before compacting its counts and, if still large, flushing them.
_MAX_BUFFERED_PAIRS = 1 << 20
# Number of array-packed pairs that fit in the memory of one narrow broadcast join row.
_PAIRS_PER_ROW = 4


@dataclass(frozen=True)
class TokenAlignment:
    """Materialized tables: ``documents`` (digests), distinct ``texts`` (links) and token id ``pairs``."""

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with their link ``count`` across all documents.

        ``is_best`` marks the highest count for each ``b_id``, including ties.
        """
        id_exprs = (
            f"int(pair >> {ID_BITS}) AS a_id",
            f"int(pair % {1 << ID_BITS}) AS b_id",
        )
        return self.pairs.selectExpr(*id_exprs, "count", "is_best")

    def text_measures(self) -> DataFrame:
        """Return ``digest``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link stats per distinct text.

        ``n_best`` counts the text's links whose pair is marked ``is_best``, and ``count_sum`` sums
        the pair counts of all its links. Only the most frequent pairs are broadcast, up to the
        broadcast limit. The rest are looked up with a join, which therefore has no hot keys.
        """
        limit = _PAIRS_PER_ROW * max_broadcast_rows(self.pairs.sparkSession)
        n_pairs, n_links = self.pairs.agg(F.count("*"), F.sum("count")).first()
        # Fewer than `limit` pairs can each account for more than 1/`limit` of all links.
        is_frequent = (
            F.lit(True) if n_pairs <= limit else F.col("count") > n_links / limit
        )
        stats = _link_stats_column(self.pairs.filter(is_frequent)).alias("sums")
        metrics = self.texts.select("digest", *_SIZE_COLUMNS, stats).select(
            "digest", *_SIZE_COLUMNS, "sums.*"
        )
        if n_pairs <= limit:
            return metrics.drop("rare")
        metrics = store(metrics, "link-sums")
        rare_pairs = metrics.select("digest", F.inline("rare"))
        rare_stats = rare_pairs.join(
            self.pairs.filter(~is_frequent).hint("merge"), "pair"
        ).selectExpr("digest", "if(is_best, n, 0) AS n_best", "n * count AS count_sum")
        combined = metrics.drop("rare").unionByName(
            rare_stats, allowMissingColumns=True
        )
        return combined.groupBy("digest").agg(
            *[F.sum(name).alias(name) for name in combined.columns[1:]]
        )

    def text_groups(self) -> DataFrame:
        """Return each distinct text's ``digest`` and token id ``groups``, as ``a1,a2|b1;a3|b2,b3``."""

        @F.arrow_udf("string")
        def format_groups_udf(links: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(token_links.format_groups(links)))

        return self.texts.select("digest", format_groups_udf("links").alias("groups"))

    def per_document(self, text_results: DataFrame) -> DataFrame:
        """Join ``text_results``, which has one row per ``digest``, back to each document's ``doc_id``."""
        joined = salted_lookup_join(self.documents, text_results, "digest", "row_id")
        return joined.select(
            "doc_id", *[name for name in text_results.columns if name != "digest"]
        )


def align_tokenizers(
    docs: DataFrame, tokenizer_a: TokenizerFile, tokenizer_b: TokenizerFile
) -> TokenAlignment:
    """Encode each ``text`` with a leading space using both tokenizers, and link their tokens.

    Each tokenizer must be byte-level or SentencePiece. Special token strings are treated as plain
    text. Two tokens are *linked* if their byte spans overlap, and token boundaries shared by both
    encodings split a text into *groups*.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers,
    has no tokens: its metrics are 0 and its groups are empty. Every row is counted, even with a null
    or duplicate ``doc_id``, and other columns are ignored. Empty input produces empty tables.
    """
    ship_library(docs.sparkSession)
    tokenizer_a, tokenizer_b = map(
        token_links.without_special_tokens, (tokenizer_a, tokenizer_b)
    )
    doc_texts = with_small_arrow_batches(
        docs.select("doc_id", text_bytes().alias("text"))
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("row_id")
    documents = store(doc_texts.select("doc_id", digest, row_id), "digests")

    @F.arrow_udf(_LINKS_SCHEMA)
    def link_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(token_links.link_texts(texts, tokenizer_a, tokenizer_b))
        )

    distinct_texts = doc_texts.groupBy("text").agg(F.count("*").alias("copies"))
    linked_texts = distinct_texts.select(
        digest, "copies", link_texts_udf("text").alias("linked")
    )
    texts = _store_links(linked_texts.select("digest", "copies", "linked.*"))
    return TokenAlignment(documents, texts, store(_rank_pairs(texts), "token-pairs"))


def _store_links(linked_texts: DataFrame) -> DataFrame:
    """Materialize links with Zstandard, shrinking them from several times the text size to about 1x."""
    path = new_scratch_path(linked_texts.sparkSession, "token-links")
    linked_texts.write.option("compression", "zstd").parquet(path)
    return linked_texts.sparkSession.read.schema(linked_texts.schema).parquet(path)


def _rank_pairs(texts: DataFrame) -> DataFrame:
    partial_counts = texts.select("copies", "links").mapInArrow(
        _count_pairs, "pair bigint, count bigint"
    )
    pairs = store(
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count")), "pair-counts"
    )
    pairs = pairs.withColumn("b_id", F.col("pair") % (1 << ID_BITS))
    max_counts = pairs.groupBy("b_id").agg(F.max("count").alias("highest"))
    ranked = lookup_join(pairs, max_counts, ["b_id"])
    return ranked.selectExpr("pair", "count", "count = highest AS is_best")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial pair counts, weighting each link by its text's occurrence count."""
    buffered: list[pa.Table] = []
    for batch in batches:
        copies, start_row = batch["copies"].to_numpy(), 0
        for pairs, offsets in token_links.iter_linked_pairs(batch["links"]):
            weights = np.repeat(
                copies[start_row : start_row + len(offsets) - 1], np.diff(offsets)
            )
            buffered.append(
                _sum_counts_by_pair(pa.table({"pair": pairs, "count": weights}))
            )
            start_row += len(offsets) - 1
            if sum(map(len, buffered)) > _MAX_BUFFERED_PAIRS:
                buffered = [_sum_counts_by_pair(pa.concat_tables(buffered))]
                if len(buffered[0]) > _MAX_BUFFERED_PAIRS // 2:
                    yield from buffered.pop().to_batches()
    if buffered:
        yield from _sum_counts_by_pair(pa.concat_tables(buffered)).to_batches()


def _sum_counts_by_pair(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("pair", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"pair": totals["pair"], "count": totals["count_sum"]})


def _link_stats_column(frequent_pairs: DataFrame) -> Column:
    """Build a column that aggregates ``links`` over ``frequent_pairs`` and counts each other pair."""
    table = frequent_pairs.toArrow().sort_by("pair")
    # Append a sentinel that sorts after every pair and represents lookup misses.
    sentinels = {"pair": np.iinfo(np.int64).max, "count": 0, "is_best": False}
    arrays = [
        np.append(table[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    ]
    lookup = frequent_pairs.sparkSession.sparkContext.broadcast(arrays)

    @F.arrow_udf(_LINK_STATS_SCHEMA)
    def link_stats_udf(links: pa.Array) -> pa.Array:
        slices = token_links.iter_linked_pairs(links)
        return pa.concat_arrays(
            [
                _compute_link_stats(pairs, offsets, *lookup.value)
                for pairs, offsets in slices
            ]
        )

    return link_stats_udf("links")


def _compute_link_stats(
    pairs: np.ndarray,
    offsets: np.ndarray,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.StructArray:
    dict_encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs, pair_indices = (
        dict_encoded.dictionary.to_numpy(),
        dict_encoded.indices.to_numpy(),
    )
    lookup_indices = np.searchsorted(frequent_pairs, distinct_pairs)
    is_rare = frequent_pairs[lookup_indices] != distinct_pairs
    lookup_indices[is_rare] = -1
    # Differences of a cumulative sum stay correct even if the sum itself overflows.
    n_best, count_sum = (
        np.diff(
            np.r_[0, column[lookup_indices].take(pair_indices).cumsum(dtype=np.int64)][
                offsets
            ]
        )
        for column in (is_best, counts)
    )
    rare_indices = np.flatnonzero(is_rare.take(pair_indices))
    text_indices = np.searchsorted(offsets, rare_indices, "right") - 1
    keys, rare_counts = np.unique(
        text_indices * len(distinct_pairs) + pair_indices[rare_indices],
        return_counts=True,
    )
    text_indices, pair_indices = np.divmod(keys, max(len(distinct_pairs), 1))
    rare_pairs = pa.StructArray.from_arrays(
        [distinct_pairs[pair_indices], rare_counts], ["pair", "n"]
    )
    rare_offsets = np.searchsorted(text_indices, np.arange(len(offsets))).astype(
        np.int32
    )
    columns = [n_best, count_sum, pa.ListArray.from_arrays(rare_offsets, rare_pairs)]
    return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])
