"""Tests for the corpus pipeline, from raw documents to token files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ginigrid.llm.token_files import read_token_files
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABEL_SCHEMA, text_of
from tests.llm.test_tokens import WORD_BPE, library_ids

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(5000, 20).rstrip(".,")
COPY, NEAR_COPY, LONG, LEAKING, ALL_LEAK, NO_TEXT = range(1000, 1006)
ALL_NULL, NULL_TEXT, EMPTY, REPEATED, _, WITHOUT_ID, HUGE = ODD_ROWS = [
    (None, None, None, None, None),
    (2001, None, "en", "odd", None),
    (2002, "", None, None, 0),
    *[(2003, generate_text(2003), "en", "odd", 5)] * 2,
    (None, generate_text(2004), None, None, None),
    (2005, f"{generate_text(2005, 200_000)} {PASSAGE}", "en", "huge", 7),
]


def write_documents(spark, data_dir, rows):
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumns(
        dict.fromkeys(("size", "score"), F.lit("mine"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(300)]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, PASSAGE)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs.columns


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, followed by the token file contents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    long_text = generate_text(7000, 3000)
    texts = {doc_id: text_of(doc_id) for doc_id in range(400)}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: long_text + " end",
        LONG: long_text,
        ALL_LEAK: f"{PASSAGE} " * 4,
    }
    texts |= {
        LEAKING: f"{generate_text(6000)} {PASSAGE} after",
        NO_TEXT: None,
        None: generate_text(8000),
    }
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3 * (i != LEAKING)], -1)
        for i, text in texts.items()
    ]
    columns = write_documents(spark, data_dir, rows + rows[2:3])
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    outputs = [
        pq.read_table(f"{data_dir}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(output.column_names == columns for output in outputs[:-1])
    return [
        *(output.to_pylist() for output in outputs),
        read_token_files(spark, f"{data_dir}/out/token_files").collect(),
    ]


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_quality_stage_drops_junk_and_keeps_clean_documents(stages):
    retained_ids = ids(stages[0])
    assert (
        all(n in retained_ids for n in range(400) if n % 4)
        and sum(n in retained_ids for n in range(0, 400, 4)) <= 2
    )


def test_dedup_stage_keeps_one_document_per_duplicate_group(stages):
    assert ids(stages[0]) - ids(stages[1]) == {COPY: 1, LONG: 1, 2: 1}


def test_decontamination_stage_removes_only_benchmark_passages(stages):
    (changed,) = [row for row in stages[2] if row not in stages[1]]
    assert (changed["doc_id"], changed["text"]) == (
        LEAKING,
        f"{generate_text(6000)} … after",
    )
    assert changed["n_chars"] == len(changed["text"]) and ids(stages[1]) - ids(
        stages[2]
    ) == {ALL_LEAK: 1}


def test_mixing_stage_matches_source_weights_with_whole_documents(stages):
    word_counts = Counter()
    for row in stages[3]:
        assert row in stages[2]
        word_counts[row["source"]] += len(row["text"].split())
    total = sum(len((row["text"] or "").split()) for row in stages[2])
    assert word_counts == pytest.approx(
        {"a": total * 5 / 8, "b": total * 2 / 8, None: total / 8}, abs=1510
    )
    assert preserves_conflicting_columns(stages[3]) and {
        (row["size"], row["score"]) for row in stages[3]
    } == {("mine",) * 2}


def test_every_mixed_row_is_written_as_token_ids(stages):
    expected = Counter(
        (row["doc_id"], *library_ids(WORD_BPE)(row["text"]), 1) for row in stages[3]
    )
    assert Counter((row.doc_id, *row.token_ids) for row in stages[5]) == expected
    assert ids(stages[4]) == ids(stages[3])


@pytest.fixture(scope="module")
def alone(spark, tmp_path_factory):
    """Return a function that runs one stage on unfiltered input and counts the edge-case rows in its output."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    columns = write_documents(
        spark,
        data_dir,
        [(n, text_of(n), "en", "plain", 1) for n in range(300)] + ODD_ROWS,
    )

    def run_stage(stage):
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        assert stage(spark, docs.limit(0), str(data_dir)).collect() == []
        result = stage(spark, docs, str(data_dir))
        edge_case_rows = [
            row for row in result.collect() if row.doc_id not in range(300)
        ]
        assert stage is corpus_pipeline.write_token_ids or (
            result.columns == columns and preserves_conflicting_columns(edge_case_rows)
        )
        return Counter(row[:5] for row in edge_case_rows)

    return run_stage


def test_quality_stage_filters_edge_case_rows_by_text(alone):
    row_counts = alone(corpus_pipeline.keep_good_documents)
    assert (row_counts[REPEATED], row_counts[WITHOUT_ID]) == (2, 1) and row_counts[
        ALL_NULL
    ] == row_counts[NULL_TEXT] == row_counts[EMPTY]


def test_dedup_stage_collapses_empty_texts_and_duplicate_rows(alone):
    assert alone(corpus_pipeline.keep_one_of_near_copies) == dict.fromkeys(
        [NULL_TEXT, REPEATED, WITHOUT_ID, HUGE], 1
    )


def test_decontamination_stage_preserves_uncontaminated_edge_case_rows(alone):
    cleaned_text = HUGE[1].replace(PASSAGE, "…")
    expected = [*ODD_ROWS[:-1], (HUGE[0], cleaned_text, *HUGE[2:4], len(cleaned_text))]
    assert alone(corpus_pipeline.remove_benchmark_passages) == Counter(expected)


def test_mixing_stage_drops_empty_texts(alone):
    assert alone(corpus_pipeline.mix_to_weights) == {
        REPEATED: 6,
        WITHOUT_ID: 3,
        HUGE: 1,
    }


def test_tokenization_stage_writes_all_edge_case_rows(alone):
    written = Counter(
        (doc_id, n_tokens)
        for doc_id, _, n_tokens, _ in alone(corpus_pipeline.write_token_ids)
    )
    assert written == Counter(
        (row[0], len(library_ids(WORD_BPE)(row[1] or "")) + 1) for row in ODD_ROWS
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
