"""Tests for text encoding, token files and token counts, using the tokenizer libraries as the reference."""

import json
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ginigrid.errors import IncompleteOutputError, SetupError
from ginigrid.llm import token_counts, tokenizing
from ginigrid.llm.token_counts import count_tokens
from ginigrid.llm.token_files import TokenLayout, read_token_files, write_token_files
from ginigrid.llm.tokenizing import TokenizerFile, encodes_words_independently
from ginigrid.workspace import store
from tests.building import snapshot_file_mtimes
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    get_query_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# Fragments that could make a word's token IDs context-dependent: whitespace, marks, case and special tokens.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​̸́.,'!=7aAsΣİé中😀\x00",
    " ",
    " ",
    "  ",
    "'s",
    "'re",
    "word",
    "<|endoftext|>",
    "<|startoftext|>",
    "ᄀ",
    "ᅡ",
]

load = cache(TokenizerFile.load)


@cache
def library_ids(name):
    if name == PIECES:
        return SentencePieceProcessor(model_proto=load(name).content).encode
    tokenizer = Tokenizer.from_buffer(load(name).content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(tokenizer_file, texts):
    return [
        ids
        for _, id_lists in tokenizer_file.encode(pa.array(texts, pa.binary()))
        for ids in id_lists.to_pylist()
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECES])
@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_token_ids_match_library_encoding_of_full_texts(name, texts):
    assert encode_texts(load(name), texts) == list(map(library_ids(name), texts))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECES])
@pytest.mark.parametrize(
    "texts",
    [
        ["abc\n\n", "def"],
        ["a\n\n<|endoftext|>"],
        ["", "a\n\n", "", "b\n\n", ""],
        ["a\n\n<b", "a  <b"],
    ],
)
def test_token_ids_match_library_for_blank_line_before_text_end_or_special_token(
    name, texts
):
    assert encode_texts(load(name), texts) == list(map(library_ids(name), texts))


def test_version_digest_changes_with_encoding_revision(monkeypatch):
    original_digest = load(BYTE_BPE).version_digest
    monkeypatch.setattr(tokenizing, "_ENCODING_REVISION", 0)
    assert load(BYTE_BPE).version_digest != original_digest


def test_token_ids_match_library_with_small_slices_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 700)
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 900)
    texts = [generate_text(seed, 10 * seed) for seed in range(30)]
    assert encode_texts(load(BYTE_BPE), texts) == list(
        map(library_ids(BYTE_BPE), texts)
    )


def test_context_dependent_tokenizer_encodes_full_texts():
    config = json.loads(load(BYTE_BPE).content)
    assert encodes_words_independently(config) and encodes_words_independently(
        json.loads(load(WORD_BPE).content)
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_tokenizer = TokenizerFile("tokenizers", json.dumps(config).encode())
    assert (
        not encodes_words_independently(config)
        and modified_tokenizer.version_digest != load(BYTE_BPE).version_digest
    )
    assert encode_texts(modified_tokenizer, ["one, two."]) == [
        Tokenizer.from_buffer(modified_tokenizer.content).encode("one, two.").ids
    ]
    with pytest.raises(SetupError, match="absent.json"):
        TokenizerFile.load("absent.json")


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_are_sorted_indexed_and_round_trip(
    spark_at_scale, tmp_path, capsys, encoding, stored_as
):
    texts = [generate_text(seed, seed % 90) for seed in range(400)]
    layout = TokenLayout(encoding, row_group_bytes=8000, page_bytes=1000)
    write_token_files(
        documents(spark_at_scale, texts), load(WORD_BPE), 1, str(tmp_path), layout
    )
    stored = read_token_files(spark_at_scale, str(tmp_path))
    offset = 0
    for doc_id, (row, text) in enumerate(
        zip(sorted(stored.collect()), texts, strict=True)
    ):
        ids = [*library_ids(WORD_BPE)(text), 1]
        assert row == (doc_id, offset, len(ids), ids)
        offset += len(ids)

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(files) == 4 and [
        i for file in files for i in file.read()["doc_id"].to_pylist()
    ] == list(range(400))
    for file in files:
        ids, tokens = (
            file.metadata.row_group(0).column(column_index) for column_index in (0, 4)
        )
        assert (
            file.num_row_groups > 1 and ids.has_column_index and tokens.has_offset_index
        )
        assert stored_as in tokens.encodings and "DELTA_BINARY_PACKED" in ids.encodings
    plan = get_query_plan(stored.filter("doc_id = 7").select("start"), capsys)
    assert "EqualTo(doc_id,7)" in plan and not re.search("ReadSchema.*token_ids", plan)


def test_writes_all_edge_case_rows(spark, tmp_path):
    long_text = generate_text(1, 60_000)
    rows = [(5, long_text), (2, None), (None, "a"), (3, ""), (4, "b c"), (4, "b c")]
    write_token_files(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        load(WORD_BPE),
        1,
        str(tmp_path),
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row[:2] for row in stored] == [
        (None, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 7),
        (5, 10),
    ]
    assert stored[1].token_ids == [1] and stored[5].token_ids == [
        *library_ids(WORD_BPE)(long_text),
        1,
    ]


def test_token_files_allow_empty_input_but_reject_incomplete_output_and_overwrite(
    spark, tmp_path
):
    with pytest.raises(IncompleteOutputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), load(WORD_BPE), 1, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["a"]), load(WORD_BPE), 1, str(tmp_path))


def test_edge_case_token_counts_are_cached_per_tokenizer(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "É <|endoftext|>"),
        (3, "a  b"),
        (3, "a  b"),
        (4, "A b"),
        (5, generate_text(1, 40_000)),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    for name in (BYTE_BPE, PIECES):
        expected = [
            (i, len((text or "").encode()), len(library_ids(name)(text or "")))
            for i, text in rows
        ]
        actual = map(tuple, count_tokens(docs, load(name), str(tmp_path)).collect())
        assert sorted(actual, key=str) == sorted(expected, key=str)
    assert pq.read_table(tmp_path).num_rows == 2 * 5


def test_small_batch_scans_cache_once_with_broadcast_semi_join(
    spark, tmp_path, monkeypatch, capsys
):
    texts = [generate_text(seed, 5) for seed in range(50)]
    plans = []
    count_tokens(documents(spark, texts), load(BYTE_BPE), str(tmp_path))

    def store_spy(df, label):
        if any("tokenizer=" in name for name in df.inputFiles()):
            plans.append(get_query_plan(df, capsys))
        return store(df, label)

    monkeypatch.setattr(token_counts, "store", store_spy)
    batch = [texts[7], "not seen before", texts[7]]
    counts_df = store_spy(
        count_tokens(documents(spark, batch), load(BYTE_BPE), str(tmp_path)), "result"
    )
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(library_ids(BYTE_BPE)(text)) for text in batch
    ]
    assert len(plans) == 1 and "BroadcastHashJoin LeftSemi" in plans[0]


def test_only_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_token_counts(*texts):
        return [
            row.n_tokens
            for row in sorted(
                count_tokens(
                    documents(spark, texts), load(BYTE_BPE), str(tmp_path)
                ).collect()
            )
        ]

    assert get_token_counts() == [] and get_token_counts("one two", "one two") == [2, 2]
    # Seed the cache with a deliberately wrong count to distinguish cache hits from tokenizer output.
    entries = pq.read_table(tmp_path, columns=["digest"])
    pq.write_table(
        entries.append_column("n_tokens", [[-7]]),
        next(tmp_path.glob("tokenizer=*")) / "planted.parquet",
    )
    assert get_token_counts("one two", "one two", "three") == [-7, -7, 1]
    assert get_token_counts("one two", "four", "five six") == [-7, 1, 2]
    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert (
        get_token_counts("three", "four") == [1, 1]
        and snapshot_file_mtimes(tmp_path) == mtimes_before
    )
    assert pq.read_table(tmp_path).num_rows == 5
