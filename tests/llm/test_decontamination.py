"""Tests for detecting and removing benchmark passages."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ginigrid.llm import decontamination, window_index
from ginigrid.llm.decontamination import decontaminate, find_benchmark_passages
from ginigrid.llm.suffix_automaton import SuffixAutomaton
from ginigrid.llm.window_screen import (
    WindowBloomFilter,
    add_to_bloom_filter,
    window_hashes,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    preserves_conflicting_columns,
    get_query_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def brute_force_matches(words, items, window):
    """Return (start, end, item_id) for every occurrence of an item's windows, checking every position."""
    return {
        (start, start + width, item_id)
        for item_id, item_words in items
        if (width := min(len(item_words), window))
        for offset in range(len(item_words) - width + 1)
        for start in range(len(words))
        if words[start : start + width] == item_words[offset : offset + width]
    }


def make_window_screen(items, window, shard_bytes, n_shards=3):
    hashes, _ = window_hashes(items, window)
    shards = np.zeros((n_shards, shard_bytes), np.uint8)
    for shard_id, shard in enumerate(shards):
        add_to_bloom_filter(shard, hashes[hashes % n_shards == shard_id])
    return WindowBloomFilter(
        frozenset(min(len(words), window) for words in items if words), shards
    )


@settings(max_examples=400)
@given(
    st.lists(WORDS_STRATEGY, max_size=6),
    WORDS_STRATEGY,
    WORDS_STRATEGY,
    st.integers(1, 6),
)
def test_automaton_finds_all_windows_and_longest_match(texts, prefix, suffix, window):
    items = list(enumerate(texts))
    words = [*prefix, b"unknown", *suffix]
    automaton = SuffixAutomaton(items, window)
    occurrences = list(automaton.occurrences(words))
    item_matches = {
        (start, end, item_id)
        for start, end, state, _ in occurrences
        for item_id in automaton.owners[state]
    }
    assert item_matches == brute_force_matches(words, items, window)
    for _, end, _, match_length in occurrences:
        suffix_lengths = [
            n
            for n in range(end + 1)
            if any(
                b"".join(words[end - n : end]) in b"".join(item_words)
                for item_words in texts
            )
        ]
        assert match_length == max(suffix_lengths)


@settings(max_examples=400)
@given(
    st.lists(WORDS_STRATEGY, max_size=6),
    st.lists(WORDS_STRATEGY, max_size=4),
    st.integers(1, 6),
    st.sampled_from([1, 3, 4096]),
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    items, texts, window, n_bytes
):
    bloom_filter = make_window_screen(items, window, n_bytes)
    for words, is_candidate in zip(texts, bloom_filter.suspects(texts), strict=True):
        has_match = bool(brute_force_matches(words, enumerate(items), window))
        assert (
            is_candidate == has_match if n_bytes == 4096 else is_candidate >= has_match
        )


def test_bloom_filter_has_low_false_positive_rate():
    bloom_filter = make_window_screen(
        [generate_text(seed, 109).encode().split() for seed in range(300)],
        10,
        4 * 100 * 100,
    )
    candidate_mask = bloom_filter.suspects(
        [generate_text(seed, 109).encode().split() for seed in range(290, 2300)]
    )
    assert candidate_mask[:10].all() and candidate_mask[10:].sum() <= 6


@pytest.mark.parametrize("max_block_bytes", [10**6, 100, 15])
def test_passages_match_brute_force_across_block_sizes(
    spark, max_block_bytes, monkeypatch
):
    # Force a sharded Bloom filter that is saturated enough to produce many false positives.
    monkeypatch.setattr(window_index, "MAX_SCREEN_BYTES", 60)
    monkeypatch.setattr(window_index, "_PIECE_BYTES", 16)
    rng = random.Random(2)
    items = [
        (item_id, rng.choices("abcde", k=rng.randint(3, 12))) for item_id in range(25)
    ]
    texts = [rng.choices("abcdef", k=rng.randint(0, 40)) for _ in range(120)]
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(item_id, " ".join(words)) for item_id, words in items]
    )
    matches_df = find_benchmark_passages(
        documents(spark, map(", ".join, texts)), benchmark_df, 5, max_block_bytes
    )
    for row, words in zip(sorted(matches_df.collect()), texts, strict=True):
        expected = brute_force_matches(words, items, 5)
        matched_positions = {
            position for start, end, _ in expected for position in range(start, end)
        }
        assert {
            position for span in row.spans for position in range(*span)
        } == matched_positions
        assert (row.n_words, row.n_hit) == (len(words), len(matched_positions))
        assert row.item_ids == sorted({str(item_id) for _, _, item_id in expected})


def test_matching_ignores_ascii_case_and_punctuation_and_handles_edge_case_items(spark):
    items = [
        (10, "Red fox runs far"),
        (9, "fox-runs"),
        (9, "fox-runs"),
        (None, "Été"),
        (4, None),
        (5, "?!"),
    ]
    texts = ["A RED, fox_runs... far!", "red fox", "été", "(Été)", "", None]
    matches_df = find_benchmark_passages(
        documents(spark, texts), table(spark, ITEM_SCHEMA, items), window=3
    )
    assert [
        (r.n_words, r.n_hit, r.longest_match, r.item_ids, r.clean_text)
        for r in sorted(matches_df.collect())
    ] == [
        (5, 4, 4, ["10", "9"], "A …!"),
        (2, 0, 0, [], "red fox"),
        (1, 0, 0, [], "été"),
        (1, 1, 1, [], "(…)"),
        (0, 0, 0, [], ""),
        (0, 0, 0, [], None),
    ]


def test_decontaminate_removes_only_matched_spans_and_mostly_contaminated_documents(
    spark, capsys
):
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, "one two three"), (2, "x y z")])
    padding = "filler " * 300_000
    rows = [
        (1, "x y one two three z and more"),
        (2, "one two three!"),
        (None, None),
        (3, padding + "X Y Z"),
    ]
    clean_df = decontaminate(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows + rows[:1])),
        benchmark_df,
        window=3,
    )
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", get_query_plan(clean_df, capsys)))
        == 1
    )
    result = clean_df.collect()
    assert {row.doc_id: row.text for row in result} == {
        1: "x y … z and more",
        None: None,
        3: padding + "…",
    }
    assert len(result) == 4 and preserves_conflicting_columns(result)
    rescanned_rows = find_benchmark_passages(clean_df, benchmark_df, window=3).collect()
    assert {row.n_hit for row in rescanned_rows} == {
        0
    } and preserves_conflicting_columns(rescanned_rows)


def test_multi_block_search_scans_corpus_twice_and_preserves_edge_case_rows(spark):
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(8)] + [
        (None, generate_text(8, 4)),
        (9, None),
    ]
    rows = [
        (doc_id, f"{generate_text(100 + doc_id)} {generate_text(doc_id, 12)}")
        for doc_id in range(30)
    ]
    rows += [rows[0], (None, rows[1][1]), (None, None), (40, "")]
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs_df = table(spark, DOCUMENT_SCHEMA, rows).mapInArrow(
        count_rows, DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("nothing", F.lit(None))
    multi_block_rows = find_benchmark_passages(
        docs_df, benchmark_df, max_block_bytes=150
    ).collect()
    assert n_rows_read.value == 2 * len(rows)
    assert sorted(map(repr, multi_block_rows)) == sorted(
        map(repr, find_benchmark_passages(docs_df, benchmark_df).collect())
    )
    assert sum(
        row.n_hit > 0 for row in multi_block_rows
    ) >= 10 and preserves_conflicting_columns(multi_block_rows)
    assert (
        decontaminate(docs_df.limit(0), benchmark_df, max_block_bytes=400).collect()
        == []
    )


def test_distinct_texts_are_routed_only_to_blocks_with_a_shared_window(
    spark_at_scale, monkeypatch
):
    original_fn = decontamination.meet_in_tasks
    calls = []
    monkeypatch.setattr(
        decontamination,
        "meet_in_tasks",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    monkeypatch.setattr(decontamination, "_TASK_BYTES", 2000)
    # Prevent the driver from building an automaton. Workers re-import the class, so they are unaffected.
    monkeypatch.delattr(SuffixAutomaton, "_extend")
    items = [generate_text(item_id, 14) for item_id in range(60)]
    # Skew both sides: item 0 appears in a third of the texts, and one text makes up a third of the rows.
    item_ids_per_text = [[0] * (i % 3 == 0) + [i] * (20 < i < 60) for i in range(100)]
    texts = [
        " ".join([generate_text(100 + i), *(items[item_id] for item_id in item_ids)])
        for i, item_ids in enumerate(item_ids_per_text)
    ]
    docs_df = documents(spark_at_scale, texts + [texts[21]] * 50)
    matches_df = find_benchmark_passages(
        docs_df,
        table(spark_at_scale, ITEM_SCHEMA, enumerate(items)),
        max_block_bytes=200,
    )
    assert [(row.item_ids, row.n_hit) for row in sorted(matches_df.collect())] == [
        (list(map(str, item_ids)), 14 * len(item_ids))
        for item_ids in item_ids_per_text + [item_ids_per_text[21]] * 50
    ]
    ((build_df, probe_df, *_),) = calls
    block_by_item = {int(row.item_id): row.block for row in build_df.collect()}
    expected_pairs = {
        (text.encode(), block_by_item[item_id])
        for text, item_ids in zip(texts, item_ids_per_text)
        for item_id in item_ids
    }
    assert len(set(block_by_item.values())) >= 20
    assert sorted((bytes(row.text), row.block) for row in probe_df.collect()) == sorted(
        expected_pairs
    )


def test_empty_tables(spark):
    assert decontaminate(
        documents(spark, ["a b"]), table(spark, ITEM_SCHEMA, [])
    ).collect() == [(0, "a b")]
    assert (
        decontaminate(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
