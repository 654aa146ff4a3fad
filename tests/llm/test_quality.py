"""Tests for the quality classifier and its components."""

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ginigrid.llm import queries, random_indexing
from ginigrid.llm.network import fit_mlp
from ginigrid.llm.quality import train_quality_classifier
from ginigrid.llm.random_indexing import learn_word_vectors
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    preserves_conflicting_columns,
    get_query_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def text_of(number):
    """Generate synthetic prose, or one of three kinds of junk text when ``number`` is a multiple of 4."""
    words = generate_text(number).split()
    junk = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 70)]
    return " ".join(words) if number % 4 else junk[number % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    return train_quality_classifier(
        documents(spark, map(text_of, range(600))), labels, max_training_rows=300
    )


def test_classifies_unseen_documents_accurately(spark, classifier, capsys):
    scored = classifier.score(documents(spark, map(text_of, range(1000, 1200))))
    assert (
        np.mean(
            [(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored.collect()]
        )
        >= 0.97
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                get_query_plan(scored.filter("score > 0.3"), capsys),
            )
        )
        == 1
    )


def test_edge_case_scores_depend_only_on_full_text(spark, classifier):
    clean_text = generate_text(1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text),
        (5, clean_text + " |" * 500_000),
    ]
    scored = classifier.score(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == 7
        and preserves_conflicting_columns(scored)
        and all(0 <= s <= 1 for s in scores.values())
    )
    assert (
        scores[1] == scores[2] == scores[3]
        and scores[4] == scores[None] > 0.7
        and scores[5] < 0.3
    )


def test_ignores_invalid_labels_and_falls_back_to_prior(spark):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d"), (None, "e")],
    )
    invalid_labels = [(1, None), (2, 0), (2, 1), (3, 7), (99, 0), (None, 0)]
    for labels, prior in (
        (invalid_labels, 1 / 2),
        ([*invalid_labels, (4, 1), (4, 1)], 2 / 3),
    ):
        model = train_quality_classifier(
            docs, table(spark, LABEL_SCHEMA, labels), n_slots=64
        )
        assert len(model.word_vectors.table) == 64
        assert [row.score for row in model.score(docs).collect()] == pytest.approx(
            [prior] * 6
        )
    empty_df = documents(spark, [])
    assert (
        train_quality_classifier(empty_df, table(spark, LABEL_SCHEMA, []))
        .score(empty_df)
        .collect()
        == []
    )


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    texts = [f"the {animal} sleeps" for animal in ("cat", "dog")] + [
        "one rock falls",
        generate_text(1, 500),
    ]
    first, second = (
        learn_word_vectors(documents(spark, texts * 5).repartition(n)) for n in (1, 4)
    )
    assert np.array_equal(first.table, second.table)
    cat, dog, rock = first.pool(pa.array([b"cat", b"dog", b"rock"]))[
        :, : first.table.shape[1]
    ]
    assert cat @ dog > 0.3 + cat @ rock


def reference_hash_slots(text, n_slots):
    tokens = re.findall(
        rb"[A-Za-z\x80-\xff]+|[0-9]+|\n+|[^A-Za-z\x80-\xff0-9\s]+", text.encode()
    )
    hashes = [
        sum(
            int(random_indexing._PAIR_HASHES[256 * a + b])
            for a, b in pairwise(b"\0" + token)
        )
        for token in tokens
    ]
    return [value % 2**32 % n_slots for value in hashes]


def test_word_vectors_match_reference_context_sums(spark):
    def normalize(vector):
        return vector / (np.linalg.norm(vector) or 1)

    texts = [*map(text_of, range(12)), "a1\n\n?! b", "", "alone"]
    n_slots = 97
    index_vectors, contexts = np.zeros((2, n_slots, 16))
    for sign, positions in zip(
        [1, -1, 1, -1],
        np.random.default_rng(3).integers(0, 16, (4, n_slots), dtype=np.int32),
    ):
        index_vectors[range(n_slots), positions] += sign
    for left, right in (
        pair for text in texts for pair in pairwise(reference_hash_slots(text, n_slots))
    ):
        contexts[left] += index_vectors[right]
        contexts[right] += index_vectors[left]
    mean_direction = normalize(contexts.sum(axis=0))
    expected = [
        normalize(
            normalize(context - mean_direction * (context @ mean_direction))
            + normalize(index)
        )
        for context, index in zip(contexts, index_vectors)
    ]
    assert np.allclose(
        learn_word_vectors(documents(spark, texts), n_slots, 16, seed=3).table,
        expected,
        atol=1e-5,
    )


def test_scores_match_reference_pooling_and_forward_pass(spark, classifier):
    texts = [text_of(i) + generate_text(i + 1, 3 * i) for i in range(16)]
    network = classifier.network
    hidden_weights, hidden_bias, output_weights, (output_bias,) = network.layers
    for row in classifier.score(documents(spark, texts)).collect():
        slots = reference_hash_slots(row.text, random_indexing.N_HASH_BUCKETS)
        vectors = classifier.word_vectors.table[slots].astype(float)
        mean = vectors.mean(axis=0)
        std = vectors.std(axis=0)
        count_features = math.log(len(slots)), math.log(len(set(slots)) / len(slots))
        inputs = (
            np.r_[mean, std, math.hypot(*mean), math.hypot(*std), count_features]
            - network.centre
        ) / network.scale
        hidden = [
            max(sum(inputs * weights) + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        logit = (sum(hidden * output_weights) + output_bias) / network.temperature
        assert math.log(row.score / (1 - row.score)) == pytest.approx(logit, abs=0.02)


def test_flipping_held_out_labels_does_not_change_scores(spark, tmp_path):
    def run_report(data_dir, flipped_ids):
        documents(spark, map(text_of, range(200))).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        labels = [
            (doc_id, int((doc_id % 4 > 0) != (doc_id in flipped_ids)))
            for doc_id in range(200)
        ]
        table(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
        return sorted(queries.quality_report(spark, str(data_dir)).collect())

    baseline = run_report(tmp_path / "honest", ())
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    assert (
        len(held_out_ids) > 20
        and run_report(tmp_path / "flipped", held_out_ids) == baseline
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(24_000, 2))
    probabilities = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(probabilities)) < probabilities).astype(float)
    scores = fit_mlp(features[:12_000], labels[:12_000]).probabilities(
        features[12_000:]
    )
    assert np.abs(scores - probabilities[12_000:]).mean() < 0.04
    for bin_index in range(5):
        in_bin = (scores * 5).astype(int) == bin_index
        assert labels[12_000:][in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.04
        )
