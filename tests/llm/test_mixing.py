"""Tests for source mixing by apportionment, checked against iterative reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ginigrid.llm.apportionment import compute_capped_shares, allocate_sainte_lague
from ginigrid.llm.columns import word_count
from ginigrid.llm.mixing import (
    MixConfig,
    mix_documents,
    mix_sources,
    plan_source_allocations,
    cyclic_weights,
    write_mixed_shards,
)
from tests.llm.corpus import (
    max_partition_share,
    preserves_conflicting_columns,
    get_query_plan,
    table,
    with_conflicting_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_apportionment(votes, n_seats):
    """Return the Sainte-Lague allocation for every seat total from 0 through ``n_seats``."""
    allocations = [[0] * len(votes)]
    for _ in range(n_seats):
        seats = list(allocations[-1])
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party]) / (2 * seats[party] + 1),
            )
        ] += any(votes)
        allocations.append(seats)
    return allocations


def reference_targets(sizes, weights, budget, max_epochs=3):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    capped = {}
    while True:
        remaining, total_weight = budget - sum(capped.values()), sum(
            Fraction(w) for s, w in weights.items() if s not in capped
        )
        shares = {
            source: remaining * Fraction(w) / (total_weight or 1)
            for source, w in weights.items()
            if source not in capped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def sort_by_code_point(sources):
    return sorted(sources, key=lambda source: (source is None, source))


def apportion_with_spark(spark, votes, seat_totals):
    parties = table(spark, "position bigint, votes bigint", enumerate(votes))
    rows = sorted(
        parties.select(
            "position", allocate_sainte_lague(parties, seat_totals)
        ).collect()
    )
    return [
        list(allocation)
        for allocation in zip(*(party_seats for _, party_seats in rows))
    ]


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(3)
    sources = ["B"] * 20 + ["a"] * 500 + ["é"] * 2000 + [None] * 900
    return [
        (doc_id, source, rng.randint(0, 200)) for doc_id, source in enumerate(sources)
    ]


@example([0, 0])
@example([1] * 70 + [3] * 9 + [120])
@given(st.lists(st.integers(0, 9) | st.integers(0, 40), min_size=1, max_size=12))
def test_apportionment_matches_sequential_reference(spark, votes):
    assert apportion_with_spark(spark, votes, range(301)) == reference_apportionment(
        votes, 300
    )


def test_handles_huge_seat_total_and_redistributes_shares_above_cap(spark):
    def collect_shares(votes, caps):
        parties = table(
            spark, "position int, votes bigint, cap bigint", zip(range(9), votes, caps)
        )
        share_col = compute_capped_shares(parties, Fraction(100)).share
        return [
            share
            for _, share in sorted(parties.select("position", share_col).collect())
        ]

    assert apportion_with_spark(spark, [5, 2, 1], [8 * 10**15]) == [
        [5 * 10**15, 2 * 10**15, 10**15]
    ]
    assert collect_shares([5, 2, 1, 0], [10, 40, 900, 900]) == [10, 40, 50, 0]
    assert collect_shares([1, 1], [10, 0]) == [10, 0]


def test_meets_targets_with_equal_blocks_and_proportional_shards(
    spark, many_tasks, uneven_rows
):
    config = MixConfig(cyclic_weights(5, 2, 1), n_shards=4, max_block_tokens=64)
    mixed = sorted(
        mix_sources(table(spark, SIZED_DOCUMENT_SCHEMA, uneven_rows), config).collect()
    )
    repartitioned_df = mix_sources(
        table(many_tasks, SIZED_DOCUMENT_SCHEMA, uneven_rows[::-1], partitions=7),
        config,
    )
    assert (
        mixed == sorted(repartitioned_df.collect())
        and max_partition_share(repartitioned_df) < 0.1
    )

    sizes, targets = (
        {row.source: row[name] for row in mixed} for name in ("source_size", "target")
    )
    remaining = sum(row[2] for row in uneven_rows) - 3 * sizes["B"]
    assert targets == pytest.approx(
        {
            "B": 3 * sizes["B"],
            "a": remaining * 2 / 8,
            "é": remaining / 8,
            None: remaining * 5 / 8,
        }
    )
    source_tokens = Counter()
    block_tokens = Counter()
    shard_tokens = Counter()
    streams = defaultdict(dict)
    for row in mixed:
        assert row.taken == sum(piece.n_tokens for piece in row.pieces) <= 3 * row.size
        source_tokens[row.source] += row.taken
        for piece in row.pieces:
            assert (
                0 <= piece.first_token < piece.first_token + piece.n_tokens <= row.size
            )
            shard_tokens[row.source, piece.shard] += piece.n_tokens
            for offset in range(piece.n_tokens):
                streams[row.source][piece.tape_offset + offset] = (
                    row.doc_id,
                    piece.first_token + offset,
                )
                block_tokens[
                    row.source, (piece.tape_offset + offset) // 64, piece.shard
                ] += 1
    assert source_tokens["B"] == targets["B"] and source_tokens == pytest.approx(
        targets, abs=64
    )
    assert {
        tokens for (source, *_), tokens in block_tokens.items() if source != "B"
    } == {64}
    assert shard_tokens == pytest.approx(
        {(source, n): targets[source] / 4 for source in targets for n in range(4)},
        abs=128,
    )
    assert sum(row.taken % row.size > 0 for row in mixed if row.size) <= 3
    for source, stream in streams.items():
        assert len(set(stream.values())) == min(sizes[source], source_tokens[source])
        assert all(
            stream[i] == stream[i % sizes[source]] for i in range(source_tokens[source])
        )

    reseeded_df = mix_sources(
        table(spark, SIZED_DOCUMENT_SCHEMA, uneven_rows),
        MixConfig(config.weights, max_block_tokens=64, seed=1),
    )
    assert [row.taken for row in sorted(reseeded_df.collect())] != [
        row.taken for row in mixed
    ]


@pytest.mark.parametrize(
    ("weights", "weight_of"),
    [
        (cyclic_weights(50, 2, 1), lambda index, size: (50, 2, 1)[index % 3]),
        (
            lambda source: F.when(source["position"] > 20, 0.3),
            lambda index, size: 0.3 * (index >= 20),
        ),
        (lambda source: source["size"] ** 0.5, lambda index, size: size**0.5),
    ],
)
def test_allocation_plan_matches_reference_for_many_sources(
    spark_at_scale, weights, weight_of
):
    rng = random.Random(4)
    sizes = {
        source: rng.choice([0, 100, 900, 1024, 10_000])
        for source in [None, "é", *map(str, range(40))]
    }
    sources = sort_by_code_point(sizes)
    config = MixConfig(weights, budget=1.5, n_shards=5, max_block_tokens=2)
    plans = plan_source_allocations(
        table(spark_at_scale, "source string, size bigint", sizes.items()), config
    ).collect()

    votes = {
        source: weight_of(index, sizes[source]) for index, source in enumerate(sources)
    }
    targets = reference_targets(sizes, votes, Fraction(3, 2) * sum(sizes.values()))
    assert {plan.source: plan.target for plan in plans} == pytest.approx(
        targets, rel=1e-12
    )
    uncapped = [source for source in sources if 0 < targets[source] < 3 * sizes[source]]
    quotients = [
        (-votes[s] / (2 * seat + 1), sources.index(s))
        for s in uncapped
        for seat in range(int(targets[s]))
    ]
    allocated = Counter(
        sources[index]
        for _, index in sorted(quotients)[: round(sum(map(targets.get, uncapped)) / 2)]
    )
    blocks = {
        source: allocated[source] if source in uncapped else int(targets[source]) // 2
        for source in sources
    }
    queue = sorted(
        (-n / (2 * seat + 1), index)
        for index, n in enumerate(blocks.values())
        for seat in range(n)
    )
    cumulative_blocks = [
        Counter(sources[index] for _, index in queue[: len(queue) * shard // 5])
        for shard in range(1, 6)
    ]
    assert {plan.source: plan.shard_ends for plan in plans} == {
        s: [2 * counts[s] for counts in cumulative_blocks] for s in sources
    }


def test_piece_counts_and_collected_rows_stay_bounded_for_large_inputs(
    spark, monkeypatch
):
    docs = spark.range(5001).selectExpr(
        "id AS doc_id", "string(id) AS source", "if(id = 0, 1000000, 1500) AS size"
    )
    row_counts = []
    for name in ("collect", "toArrow"):

        def record_row_count(df, action=getattr(type(docs), name)):
            row_counts.append(len(result := action(df)))
            return result

        monkeypatch.setattr(type(docs), name, record_row_count)
    mixed_df = mix_sources(
        docs, MixConfig(lambda source: source["size"] * (1 + source["position"] % 7))
    )
    assert max(row_counts) <= 16 * 33
    rows = sorted(mixed_df.collect())
    assert max(len(row.pieces) for row in rows) <= 16 + 2 and len(rows[0].pieces) == 16
    assert all(abs(row.taken - row.target) <= max(1, row.target / 1000) for row in rows)


def test_each_written_shard_matches_source_weights(spark, uneven_rows, tmp_path):
    config = MixConfig(
        {"a": 1, "é": 2, None: 5}, budget=0.5, n_shards=4, max_block_tokens=16
    )
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, SIZED_DOCUMENT_SCHEMA, uneven_rows)),
        config,
    )
    write_mixed_shards(mixed_df, f"{tmp_path}/mix")
    unit_share = sum(row[2] for row in uneven_rows) / 2 / 4 / 8
    doc_tokens = Counter()
    for shard in range(4):
        pieces, source_tokens = (
            pq.read_table(f"{tmp_path}/mix/shard={shard}").to_pylist(),
            Counter(),
        )
        for piece in pieces:
            source_tokens[piece["source"]] += piece["n_tokens"]
            doc_tokens[piece["doc_id"]] += piece["n_tokens"]
        assert source_tokens == pytest.approx(
            {"a": unit_share, "é": 2 * unit_share, None: 5 * unit_share}, abs=32
        )
        assert (
            sum(a["source"] != b["source"] for a, b in pairwise(pieces))
            > len(pieces) / 3
        )
        assert preserves_conflicting_columns(pieces)
    assert doc_tokens == {
        row.doc_id: row.taken for row in mixed_df.filter("taken > 0").collect()
    }


def test_mix_documents_follows_plan_and_rounds_partial_copies_half_up(
    any_scale, uneven_rows
):
    rows = [
        (doc_id, source and f"{source}{doc_id % 9}", size)
        for doc_id, source, size in uneven_rows
    ]
    docs = table(any_scale, SIZED_DOCUMENT_SCHEMA, rows)
    config = MixConfig(cyclic_weights(5, 2, 1))
    epochs = {
        row.doc_id: Fraction(row.taken, row.size or 1)
        for row in mix_sources(docs, config).collect()
    }
    assert {n % 1 >= 0.5 for n in epochs.values() if n % 1} == {True, False}
    mixed_df = mix_documents(
        docs.withColumn("text", F.expr("repeat('w ', size)")), config, word_count()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {i: int(n + 0.5) for i, n in epochs.items()}
    )


def test_mix_documents_handles_edge_cases_without_shuffle(spark, capsys):
    long_text = "w " * 1_000_000
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "a", " "),
        (4, None, long_text),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, source string, text string", rows)
    )
    mixed_df = mix_documents(docs, MixConfig({"a": 1, None: 1}), word_count())
    assert "hashpartitioning" not in get_query_plan(mixed_df, capsys)
    collected = mixed_df.collect()
    assert Counter(row.text for row in collected) == {
        "x y": 6,
        "z": 3,
        long_text: 1,
    } and preserves_conflicting_columns(collected)


def test_mix_sources_counts_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "empty", 0),
        (4, "unwanted", 10**12),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, SIZED_DOCUMENT_SCHEMA, rows)),
        MixConfig({"a": 1, "empty": 9}, budget=1e-9),
    )
    collected = mixed_df.collect()
    assert sorted((row.source, row.target, row.taken) for row in collected) == [
        ("a", 90, 0),
        ("a", 90, 30),
        ("a", 90, 30),
        ("a", 90, 30),
        ("empty", 0, 0),
        ("unwanted", 0, 0),
    ]
    assert preserves_conflicting_columns(collected)


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert (
        mix_sources(
            table(spark, SIZED_DOCUMENT_SCHEMA, []), MixConfig(cyclic_weights(1))
        ).collect()
        == []
    )
    for weight in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError, match="weights"):
            MixConfig({"a": weight})
        with pytest.raises(ValueError, match="weights"):
            mix_sources(
                table(spark, SIZED_DOCUMENT_SCHEMA, [(1, "a", 1), (2, "b", 1)]),
                MixConfig(cyclic_weights(1, weight)),
            )
    with pytest.raises(ValueError, match="budget"):
        MixConfig({}, n_shards=0)
