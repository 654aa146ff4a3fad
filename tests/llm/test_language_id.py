"""Tests for language identification on synthetic languages and the sample corpus."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ginigrid.llm import ngram_features, queries
from ginigrid.llm.language_id import (
    LanguageIdentifier,
    build_codewords,
    train_language_identifier,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    get_query_plan,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = ["aeioutnsrl"] * 6 + ["äöüßenrst", "оеаинтсрв", "的一是不了人我在有"]


def generate_sentence(language, seed, n_words=40):
    """Generate a sentence in a synthetic language. Six languages share an alphabet and differ only in syllables."""
    syllable_rng = random.Random(language)
    rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices(ALPHABETS[language], k=3)) for _ in range(12)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_training_rows():
    """Build imbalanced training data: language 0 has a heavily duplicated text and language 1 only three texts."""
    rows = [
        (generate_sentence(n, seed), f"l{n}")
        for n in range(len(ALPHABETS))
        for seed in range(3 if n == 1 else 40)
    ]
    return (
        rows
        + rows[:1] * 300
        + [(generate_sentence(2, 99), None), (None, "nothing"), ("123", "digits")]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        table(spark, LABELLED_SCHEMA, make_training_rows()),
        max_training_rows=270,
        hash_bits=14,
    )


def reference_ngram_features(text, hash_bits):
    counts = Counter({0: 1})
    for word in re.findall(b"[a-z\x80-\xff]+", text.lower().encode()):
        padded = b" " + word + b" "
        ngrams = [
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        ]
        counts.update(
            (int.from_bytes(ngram, "big") * 0x9E3779B1) % 2**32 >> (32 - hash_bits)
            for ngram in ngrams
            if ngram != b" "
        )
    return {column: (count / counts.total()) ** 0.5 for column, count in counts.items()}


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 20])
def test_ngram_vectors_match_reference_across_chunk_sizes(monkeypatch, chunk_bytes):
    monkeypatch.setattr(ngram_features, "_CHUNK_BYTES", chunk_bytes)
    texts = [
        "Été, ÉTÉ: a1b",
        "",
        "?!",
        "x",
        generate_sentence(7, 0),
        generate_sentence(8, 0),
        "ab " * 50 + "end",
    ]
    vectors = ngram_features.ngram_vectors(pa.array(texts), 18)
    for index, text in enumerate(texts):
        row = vectors[index : index + 1]
        assert dict(zip(row.columns, row.values)) == pytest.approx(
            reference_ngram_features(text, 18)
        )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (3, 2), (4, 4), (9, 8), (64, 32), (200, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, distance
):
    codewords = build_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (
        np.abs(codewords.sum(axis=0)).max() < n_languages and codewords.shape[1] <= 63
    )


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(9)
    decoder = LanguageIdentifier(
        tuple("abcdefghi"), codewords, np.zeros((15, 2)), np.ones(codewords.shape)
    )
    for flipped_bits in combinations(range(15), 3):
        margins = 4.0 * codewords * np.where(np.isin(range(15), flipped_bits), -1, 1)
        assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(9))

    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:5]
    margins = codewords[:1] * np.where(np.isin(range(15), unreliable_bits), -4.0, 4.0)
    accuracy = np.ones(codewords.shape)
    accuracy[0, unreliable_bits] = 0.1
    assert [
        model.decode(margins).argmax()
        for model in (decoder, replace(decoder, accuracy=accuracy))
    ] == [1, 0]


def test_identifies_language_of_unseen_long_and_short_texts(spark, identifier, capsys):
    cases = [
        (n, generate_sentence(n, 1000 + seed, n_words))
        for n in range(9)
        for seed in range(20)
        for n_words in (4, 60)
    ]
    predictions_df = identifier.identify(documents(spark, [text for _, text in cases]))
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                get_query_plan(predictions_df.where("score > 0.5"), capsys),
            )
        )
        == 1
    )
    rows = sorted(predictions_df.collect())
    is_correct = [row.lang_pred == f"l{n}" for row, (n, _) in zip(rows, cases)]
    assert all(is_correct[1::2]) and np.mean(is_correct[::2]) >= 0.97
    assert not any(row.ambiguous for row in rows[1::2]) and all(
        0 < row.score <= 1 for row in rows
    )


def test_mixed_language_text_is_ambiguous_and_long_text_is_not_truncated(
    spark, identifier
):
    mixed_texts = [
        f"{generate_sentence(2, 500, n_words)} {generate_sentence(3, 500, 200 - n_words)}"
        for n_words in range(40, 161, 4)
    ]
    texts = [
        *mixed_texts,
        generate_sentence(2, 500, 20_000) + " " + generate_sentence(7, 500, 200_000),
    ]
    *mixed_rows, long_row = sorted(
        identifier.identify(documents(spark, texts)).collect()
    )
    ambiguous_rows = [row for row in mixed_rows if row.ambiguous]
    assert ambiguous_rows and {
        frozenset([row.lang_pred, row.runner_up]) for row in ambiguous_rows
    } == {frozenset(["l2", "l3"])}
    assert (mixed_rows[0].lang_pred, mixed_rows[-1].lang_pred, long_row.lang_pred) == (
        "l3",
        "l2",
        "l7",
    )


def test_model_is_independent_of_partitioning(many_tasks, identifier):
    training_df = table(
        many_tasks, LABELLED_SCHEMA, make_training_rows()[::-1], partitions=7
    )
    retrained = train_language_identifier(
        training_df, max_training_rows=270, hash_bits=14
    )
    assert (
        retrained.languages == identifier.languages == tuple(f"l{n}" for n in range(9))
    )
    assert np.array_equal(retrained.weights, identifier.weights) and np.array_equal(
        retrained.accuracy, identifier.accuracy
    )


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, identifier
):
    texts = [
        None,
        "",
        " 12,5 € ½ \n",
        generate_sentence(4, 7),
        "\N{CJK UNIFIED IDEOGRAPH-4EBA}",
        generate_sentence(4, 7),
    ]
    rows = sorted(
        identifier.identify(with_conflicting_columns(documents(spark, texts))).collect()
    )
    assert {row[-4:] for row in rows[:3]} == {
        ("und", 0, None, True)
    } and preserves_conflicting_columns(rows)
    assert rows[3][-4:] == rows[5][-4:] and rows[4].lang_pred == "l8"
    assert identifier.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0, None, True)), ([("a", "only")], ("only", 1, None, False))],
)
def test_training_handles_zero_or_one_language(spark, rows, verdict):
    identifier = train_language_identifier(table(spark, LABELLED_SCHEMA, rows))
    assert identifier.identify(documents(spark, ["word"])).first()[2:] == verdict


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pandas()
    report = (
        queries.language_report(spark, sample_data)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert report.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in report.doc_id
    ]
    held_out_docs = report[report.held_out].merge(docs)
    assert (held_out_docs.lang_pred == held_out_docs.lang).groupby(
        held_out_docs.lang
    ).mean().min() >= 0.95

    docs.loc[docs.doc_id.isin(held_out_docs.doc_id), "lang"] = "hidden"
    pq.write_table(
        pa.Table.from_pandas(docs.assign(source="other")),
        tmp_path / "documents.parquet",
    )
    masked_report = (
        queries.language_report(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert masked_report.equals(report)
