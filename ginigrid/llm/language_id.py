"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has its own binary classifier over byte n-grams. A text is
assigned the language whose codeword is nearest to the classifier outputs under loss-weighted
decoding (Escalera, Pujol and Radeva, 2010), which weights each bit by its classifier's accuracy on
that language. The classifiers are trained in parallel tasks. Full texts are scored without a shuffle.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ginigrid.llm.columns import hash_fraction, unique_column_names, text_or_empty
from ginigrid.llm.ngram_features import fit_logistic, ngram_vectors
from ginigrid.llm.text_batches import slice_by_bytes
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.workspace import collect_bounded, ship_library

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 12 << 20

_MAX_CODE_BITS = 63
_SLICE_BYTES = 256 << 10
# Maximum lengths, in characters, of the excerpts added per training text to handle short inputs.
_EXCERPT_LENGTHS = (16, 96)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: ``languages``, their -1/1 ``codewords``, and one row of ``weights`` per bit.

    ``accuracy`` holds the accuracy of each bit classifier on each language.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    accuracy: np.ndarray = field(repr=False)

    def identify(self, docs: DataFrame, min_odds: float = 3.0) -> DataFrame:
        """Add the columns ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A text is ambiguous unless its predicted language is at least ``min_odds`` times as likely as
        the runner-up. Each prediction depends only on the row's full ``text``, and ties go to the
        first language in code point order. A text that is null or has no letters is labelled ``und``,
        scores 0 and is ambiguous, as is every text if the model has no languages. Empty input gives
        empty output.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_udf(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.verdicts(texts, min_odds)

        (pred_col,) = unique_column_names(docs, "verdict")
        # Mark as nondeterministic, or Spark pushes down filters on the result and scores texts twice.
        scored_df = docs.withColumn(
            pred_col, predict_udf.asNondeterministic()(_text_if_has_letters())
        )
        output_cols = {name: F.col(pred_col)[name] for name in _PREDICTION_TYPE.names}
        return scored_df.withColumns(output_cols).drop(pred_col)

    def verdicts(self, texts: pa.Array, min_odds: float) -> pa.StructArray:
        """Compute the :meth:`identify` columns for a batch. Texts without letters must be null."""
        labels = pa.array([*self.languages, UNDETERMINED, None])
        und_idx = len(self.languages)
        best_idx = np.full(len(texts), und_idx)
        second_idx = np.full(len(texts), und_idx + 1)
        scores = np.zeros(len(texts))
        second_scores = np.zeros(len(texts))
        non_null_idx = pc.indices_nonzero(texts.is_valid()).to_numpy()
        for rows, logits in (
            _predict_logits(texts.drop_null(), self.weights) if self.languages else ()
        ):
            probs = self.decode(logits)
            row_idx = non_null_idx[rows]
            best_idx[row_idx], scores[row_idx] = probs.argmax(axis=1), probs.max(axis=1)
            if len(self.languages) > 1:
                probs[np.arange(len(probs)), best_idx[row_idx]] = -1
                second_idx[row_idx], second_scores[row_idx] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
        is_ambiguous = (best_idx == und_idx) | (scores < min_odds * second_scores)
        columns = [labels.take(best_idx), scores, labels.take(second_idx), is_ambiguous]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert rows of per-bit logits to per-language probabilities.

        The distance to a codeword is the weighted mean of its bits' logistic losses. Bits are highly
        correlated, so distances are scaled to count all the bits that separate the two closest
        codewords as a single observation.
        """
        bit_weights = self.accuracy / self.accuracy.sum(axis=1, keepdims=True)
        # Unlike `@`, einsum gives identical results for identical rows regardless of their position.
        distances = sum(
            np.einsum(
                "tb,lb->tl",
                np.logaddexp(0, -bit * logits),
                bit_weights * (self.codewords == bit),
            )
            for bit in (-1, 1)
        )
        inverse_temperature = self.codewords.shape[1] / min_hamming_distance(
            self.codewords
        )
        probs = np.exp(
            inverse_temperature * (distances.min(axis=1, keepdims=True) - distances)
        )
        return probs / probs.sum(axis=1, keepdims=True)


def train_language_identifier(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    hash_bits: int = 16,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model for up to 10,000 languages on the ``text`` and ``lang`` columns of ``docs``.

    The classifiers are fitted on a deduplicated, stratified sample of full texts. Each language gets
    an equal share of ``max_training_rows`` and ``max_training_bytes``, and may exceed it by one text.
    Per-bit accuracy is then measured on all rows. Rows with a null ``lang`` or a text without letters
    are ignored. The result does not depend on partitioning.
    """
    ship_library(docs.sparkSession)
    columns = F.col("lang").cast("string").alias("lang"), _text_if_has_letters().alias(
        "text"
    )
    labelled_df = docs.select(*columns).dropna()
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(collect_bounded(counts_df, "languages"))
    languages = tuple(sorted(text_counts))
    codewords = build_codewords(len(text_counts), seed)
    weights = np.zeros((0, 1 << hash_bits), np.float32)
    accuracy = np.ones(codewords.shape)
    if len(languages) > 1:
        sample = _sample_per_language(
            labelled_df, text_counts, max_training_rows, max_training_bytes, seed
        )
        weights = _fit_bit_classifiers(sample, languages, codewords, hash_bits, seed)
        accuracy = _compute_bit_accuracy(labelled_df, languages, codewords, weights)
    return LanguageIdentifier(languages, codewords, weights, accuracy)


def build_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build one -1/1 codeword per language, where each bit is a parity of the masked language id.

    Up to four languages use an exhaustive code. Up to 64 use a Hadamard code, in which any two
    codewords differ in over half the bits. Larger sets use a seeded sample of 63 of that code's bits.
    """
    lang_ids = np.array(
        [0, 1, 2, 4][:n_languages] if n_languages <= 4 else range(n_languages), int
    )
    bit_width = int(lang_ids.max(initial=0)).bit_length()
    masks = list(range(1, 1 << bit_width))
    if len(masks) > _MAX_CODE_BITS:
        multi_bit_masks = [mask for mask in masks if mask.bit_count() > 1]
        masks = [1 << bit for bit in range(bit_width)]
        masks += random.Random(seed).sample(multi_bit_masks, _MAX_CODE_BITS - bit_width)
    return np.where(
        np.bitwise_count(lang_ids[:, None] & np.array(masks, int)) % 2, 1, -1
    )


def min_hamming_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance from the first codeword to the others, or 1 if none."""
    return max(min((codewords[1:] != codewords[:1]).sum(axis=1), default=1), 1)


def _text_if_has_letters() -> Column:
    return F.when(text_or_empty().rlike(r"\p{L}"), F.make_valid_utf8(text_or_empty()))


def _predict_logits(
    texts: pa.Array, weights: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and per-bit logits for each chunk of ``texts``."""
    for rows in slice_by_bytes(texts, _SLICE_BYTES):
        vectors = ngram_vectors(texts[rows], int(math.log2(weights.shape[1])))
        logits_by_bit = np.array([vectors.times(coefs) for coefs in weights], float)
        yield rows, np.ascontiguousarray(
            logits_by_bit.reshape(len(weights), len(vectors)).T
        )


def _sample_per_language(
    labelled_df: DataFrame,
    text_counts: dict[str, int],
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample distinct texts per language in seeded hash order, up to its row or byte quota."""
    max_rows, max_bytes = (
        max(limit // len(text_counts), 1) for limit in (max_rows, max_bytes)
    )
    sample_key = hash_fraction(seed, "text")
    # Downsample first, with enough headroom that a language very rarely falls below its quota.
    rates = F.lit(
        [(1.25 * max_rows + 32) / max(count, 1) for count in text_counts.values()]
    )
    sampled = labelled_df.where(
        sample_key < F.map_from_arrays(F.lit(list(text_counts)), rates)[F.col("lang")]
    )
    lang_window = Window.partitionBy("lang").orderBy(sample_key, "text")
    in_byte_quota = (
        exclusive_running_sum(F.octet_length("text"), lang_window) < max_bytes
    )
    in_quota = (F.row_number().over(lang_window) <= max_rows) & in_byte_quota
    return (
        sampled.distinct()
        .withColumns({"fits": in_quota, "draw": sample_key})
        .where("fits")
        .drop("fits")
    )


def _fit_bit_classifiers(
    sample: DataFrame,
    languages: tuple[str, ...],
    codewords: np.ndarray,
    hash_bits: int,
    seed: int,
) -> np.ndarray:
    spark = sample.sparkSession
    n_bits = codewords.shape[1]
    sorted_sample = sample.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "lang", "text")]
    )
    broadcast_sample = spark.sparkContext.broadcast(sorted_sample)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = _augment_with_excerpts(broadcast_sample.value, languages, seed)
        slices = list(slice_by_bytes(texts, _SLICE_BYTES))
        vectors = [ngram_vectors(texts[rows], hash_bits) for rows in slices]
        # Balance the classes so that every language has the same total weight.
        sample_weights = len(labels) / len(languages) / np.bincount(labels)[labels]
        for bit in (bit for batch in batches for bit in batch["id"].to_pylist()):
            targets = codewords[labels, bit] * sample_weights
            weights = fit_logistic(
                vectors, [targets[rows] for rows in slices], hash_bits, seed + bit
            )
            yield pa.record_batch({"bit": [bit], "weights": [weights.tobytes()]})

    bits_df = spark.range(
        n_bits, numPartitions=min(n_bits, spark.sparkContext.defaultParallelism)
    )
    weight_rows = sorted(
        bits_df.mapInArrow(fit_partition, "bit bigint, weights binary").collect()
    )
    broadcast_sample.unpersist()
    return np.stack([np.frombuffer(weights, np.float32) for _, weights in weight_rows])


def _augment_with_excerpts(
    sample: pa.Table, languages: tuple[str, ...], seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each text followed by its random excerpts, and the language index of every entry."""
    rng, texts = random.Random(seed), []
    for text in sample["text"].to_pylist():
        texts.append(text)
        for max_length in _EXCERPT_LENGTHS:
            length = rng.randint(max_length // 4, max_length)
            start = rng.randint(0, max(len(text) - length, 0))
            texts.append(text[start : start + length])
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    return pa.array(texts, pa.large_string()), np.repeat(
        labels, 1 + len(_EXCERPT_LENGTHS)
    )


def _compute_bit_accuracy(
    labelled_df: DataFrame,
    languages: tuple[str, ...],
    codewords: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each bit classifier's accuracy per language, Laplace-smoothed to avoid 0 and 1."""
    broadcast_weights = labelled_df.sparkSession.sparkContext.broadcast(weights)

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the total number of texts.
        counts = np.zeros((len(languages), codewords.shape[1] + 1), np.int64)
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for rows, logits in _predict_logits(batch["text"], broadcast_weights.value):
                is_correct = logits * codewords[labels[rows]] > 0
                np.add.at(
                    counts,
                    labels[rows],
                    np.c_[is_correct, np.ones(len(is_correct), int)],
                )
        seen_labels = np.flatnonzero(counts[:, -1])
        count_lists = pa.array(counts[seen_labels].tolist(), pa.list_(pa.int64()))
        yield pa.record_batch({"language": seen_labels, "counts": count_lists})

    partial_counts_df = labelled_df.mapInArrow(
        count_correct, "language bigint, counts array<bigint>"
    )
    sum_exprs = [F.sum(F.col("counts")[i]) for i in range(codewords.shape[1] + 1)]
    totals = np.array(
        sorted(partial_counts_df.groupBy("language").agg(*sum_exprs).collect())
    )
    return (totals[:, 1:-1] + 1) / (totals[:, -1:] + 2)
