"""Tests for reports on the sample and edge-case corpora, checked against SQL or Python references."""

import hashlib
import random
import zlib
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ginigrid.llm import queries
from ginigrid.llm.simhash import compute_fingerprint
from ginigrid.sql_definitions import build_sql_definition
from tests.comparing import assert_tables_equal
from tests.llm.corpus import generate_text
from tests.llm.test_mixing import sort_by_code_point, reference_targets
from tests.llm.test_simhash import distance, reference_connected_components
from tests.llm.test_tokens import library_ids


@pytest.fixture(scope="module")
def sample(sample_data):
    return lambda name: pq.read_table(f"{sample_data}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def texts(sample):
    docs = sample("documents").sort_values("doc_id")
    return dict(zip(docs.doc_id, docs.text.fillna("")))


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    """Write synthetic tables with edge cases the sample lacks: nulls, unusual whitespace and duplicate payloads."""
    data_dir = tmp_path_factory.mktemp("awkward-corpus")
    rng = random.Random(5)
    items = [
        generate_text(seed, n_words) for seed, n_words in enumerate([9, 10, 11, 30])
    ] + ["Ünï 42", "?!", "", None]
    lines = [
        *items[:-1],
        items[3][20:150],
        "Menu",
        "\x0b MENU\r",
        "\N{NO-BREAK SPACE}menu",
        "Été",
        "été",
        "\x00",
        " ",
    ]
    texts = [
        "\n".join([*rng.choices(lines, k=rng.randrange(6)), generate_text(100 + n, 12)])
        for n in range(70)
    ]
    texts += [None, "", "\n", texts[0], generate_text(99, 30_000)]
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        "é" * 49,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        generate_text(7, 20_000),
    ]
    urls = [
        None,
        "",
        "http://example.org/a",
        "HTTP://Example.org/a b\n",
        "no address",
        "https://ü.example/?q=1#top",
    ]
    page_ids = [*rng.sample(range(-20, 500), 60), None]
    tables = {
        "documents": {"doc_id": range(-3, len(texts) - 3), "text": texts},
        "benchmark": {"item_id": [9, 10, 100, 2, 33, 4, 5, 6], "text": items},
        "pages": {
            "page_id": page_ids,
            "url": rng.choices(urls, k=61),
            "html": rng.choices(htmls, k=61),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_data", "awkward_corpus"])
@pytest.mark.parametrize(
    "report",
    [queries.common_line_report, queries.contamination_report, queries.archive_report],
)
def test_report_matches_sql_definition(spark, request, report, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(build_sql_definition(report.__name__)))
    assert any(expected.column(2).to_pylist())
    assert_tables_equal(report(spark, data_dir).toArrow(), expected)


def test_revisit_records_require_payloads_of_at_least_100_bytes(spark, awkward_corpus):
    revisits = (
        queries.archive_report(spark, awkward_corpus)
        .where("record_type = 'revisit'")
        .collect()
    )
    assert min(row.payload_bytes for row in revisits) == 100
    assert (
        len({row.refers_to for row in revisits})
        == len({row.payload_digest for row in revisits})
        == 4
    )


def test_shard_report_has_16_balanced_shards(spark, sample_data, texts):
    result = queries.shard_report(spark, sample_data).toPandas()
    assert dict(zip(result.doc_id, result.text_crc32)) == {
        i: zlib.crc32(t.encode()) for i, t in texts.items()
    }
    sizes = result.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16)) and sizes.max() < 1.1 * sizes.mean()


def test_archive_round_trips_every_page(spark, sample_data, sample):
    pages = sample("pages")
    payloads = dict(zip(pages.page_id, pages.html.fillna("").str.encode("utf-8")))
    expected = [
        (i, len(payload), hashlib.sha256(payload).hexdigest())
        for i, payload in sorted(payloads.items())
    ]
    assert [
        row[:3] for row in sorted(queries.archive_report(spark, sample_data).collect())
    ] == expected


def test_token_files_and_counts_match_library(spark, sample_data, texts):
    expected_entries = []
    expected_counts = []
    offset = 0
    for doc_id, text in texts.items():
        token_ids = [*library_ids(queries.TRAINING_TOKENIZER)(text), 1]
        expected_entries.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
        n_tokens = len(library_ids(queries.COUNTING_TOKENIZER)(text))
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert (
        sorted(queries.token_file_report(spark, sample_data).collect())
        == expected_entries
    )
    assert (
        sorted(queries.token_count_report(spark, sample_data).collect())
        == expected_counts
    )


def test_held_out_accuracy_meets_thresholds(spark, sample_data, sample):
    scored = queries.quality_report(spark, sample_data).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(sample("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.75
    assert (held_out.predicted == held_out.quality).mean() >= 0.93


def test_neighbour_recall_is_at_least_90_percent(spark, sample_data, sample):
    embeddings = sample("embeddings")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[q], ids[n])
        for q in np.flatnonzero(ids % 20 == 0)
        for n in np.argsort(-scores[q])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.neighbour_report(spark, sample_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_each_source_meets_target_within_tolerance(spark, sample_data, sample, texts):
    mixed = queries.mix_report(spark, sample_data).toPandas().merge(sample("documents"))
    assert dict(zip(mixed.doc_id, mixed["size"])) == {
        i: len(t.encode().split()) for i, t in texts.items()
    }
    sources = mixed.groupby("source", dropna=False).agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    sizes = {
        source: int(size)
        for source, size in mixed.groupby("source")["size"].sum().items()
    }
    weights = dict(zip(sort_by_code_point(sizes), cycle([5, 2, 1])))
    assert sources.target.to_dict() == pytest.approx(
        reference_targets(sizes, weights, sum(sizes.values())), rel=1e-12
    )
    allocations = mixed.shard_words.str.extractall(
        r"(?P<shard>\d+):(?P<words>\d+)"
    ).astype(int)
    assert allocations.groupby("shard").words.sum().tolist() == pytest.approx(
        [mixed.taken.sum() / 16] * 16, rel=0.005
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.005)


def test_near_duplicate_groups_match_all_pairs_reference(spark, sample_data, texts):
    fingerprints = {
        doc_id: compute_fingerprint(text.encode(), 4) for doc_id, text in texts.items()
    }
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        sorted(queries.near_duplicate_report(spark, sample_data).collect()) == expected
    )
