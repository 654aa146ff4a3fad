"""Train a text-only quality classifier on labelled documents and use it to score a corpus."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.columns import document_key, hash_fraction, text_bytes
from ginigrid.llm.network import MLPClassifier, fit_mlp
from ginigrid.llm.random_indexing import N_HASH_BUCKETS, WordVectors, learn_word_vectors
from ginigrid.llm.spreading import bounded_sample
from ginigrid.operators.joins import lookup_join
from ginigrid.workspace import materialize, ship_library

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that pools word vectors per document and scores the result with an MLP."""

    word_vectors: WordVectors
    network: MLPClassifier

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the calibrated probability of label 1, computed from the full ``text``.

        The score depends only on the text, so identical texts get identical scores. Null, empty and
        blank texts are all scored as having no tokens. Empty input gives empty output, and no
        shuffle is required.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(model.network.probabilities(model.word_vectors.pool(texts)))

        # Mark the UDF nondeterministic so that filter pushdown does not score every text twice.
        return docs.withColumn(
            output_col, quality_score.asNondeterministic()(text_bytes())
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
    n_slots: int = N_HASH_BUCKETS,
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` and train an MLP on the ``quality`` column of ``labels``.

    The MLP is fitted on a seeded sample of at most ``max_training_rows`` labelled documents,
    deduplicated by id. Labels are ignored if they are not 0 or 1, have a null or unmatched id, or
    conflict with another label for the same id. If either class is missing, all documents get the
    same score, which is 0.5 when there are no examples at all.

    Words are hashed into ``n_slots`` buckets. More buckets reduce hash collisions, at a cost of
    about 0.5 KB per bucket in each task.
    """
    word_vectors = learn_word_vectors(docs, n_slots, seed=seed)
    consistent_labels = (
        labels.select("doc_id", F.col("quality").try_cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    matched_labels = materialize(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_training_rows, seed)
    examples = _build_training_examples(docs, sampled_labels, word_vectors)
    training_table = examples.orderBy(hash_fraction(seed, "doc_id")).toArrow()
    features = training_table["pooled"].combine_chunks().flatten().to_numpy()
    network = fit_mlp(
        features.reshape(-1, word_vectors.n_features),
        training_table["label"].to_numpy(),
        seed,
    )
    return QualityClassifier(word_vectors, network)


def _build_training_examples(
    docs: DataFrame, sampled_labels: DataFrame, word_vectors: WordVectors
) -> DataFrame:
    """Return one row per sampled id with its label and pooled feature vector."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    @F.arrow_udf("array<float>")
    def pool_word_vectors(texts: pa.Array) -> pa.Array:
        pooled = broadcast_vectors.value.pool(texts)
        list_array = pa.FixedSizeListArray.from_arrays(
            pooled.reshape(-1), pooled.shape[1]
        )
        return list_array.cast(pa.list_(pa.float32()))

    labelled = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    pooled = labelled.withColumns(
        {"pooled": pool_word_vectors(text_bytes()), "document": document_key()}
    )
    return pooled.groupBy("doc_id", "label").agg(
        F.min_by("pooled", "document").alias("pooled")
    )
