"""Tests for range sharding with sampled boundaries."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ginigrid.llm.sharding import assign_shards, shard_documents, write_shards
from ginigrid.session import clone_session
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    max_partition_share,
    documents,
    preserves_conflicting_columns,
    get_query_plan,
    table,
    with_conflicting_columns,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_splits_hot_key_and_keeps_shards_sorted_and_balanced(many_tasks):
    df = many_tasks.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 77, id % 1000) AS k", "1 + id % 97 AS bytes"
    )
    sharded = assign_shards(df, 4, F.col("bytes"), F.col("k"), F.col("id"))
    shards = group_by_shard(sharded.collect())
    sort_keys = [(row.k, row.id) for shard in range(4) for row in shards[shard]]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 30_000
    sizes = [sum(row.bytes for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.025)
    assert max_partition_share(sharded) < 0.05


def test_balances_bytes_and_colocates_small_duplicate_groups(spark, tmp_path, capsys):
    rng = random.Random(1)
    texts = [f"{i} " + "é" * int(rng.lognormvariate(4, 1)) for i in range(2000)] * 2
    sharded = shard_documents(documents(spark, texts), 5)
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(sharded, capsys).replace("ArrowBatch", "")
    )
    write_shards(sharded, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert all(row.size == len(row.text.encode()) + 1 for row in stored)
    sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(stored).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.04)
    assert len({(row.text, row.shard) for row in stored}) == 2000
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_shards_match_exact_range_partitioning_except_near_boundaries(spark):
    rng = random.Random(7)
    rows = [
        (rng.randrange(-(10**9), 10**9), row_id, rng.randint(1, 60))
        for row_id in range(20_000)
    ]
    df = table(spark, "k bigint, id bigint, bytes int", rows)
    shards = group_by_shard(
        assign_shards(df, 5, F.col("bytes"), F.col("k"), F.col("id")).collect()
    )
    sharded_rows = [row for shard in range(5) for row in shards[shard]]
    assert [row[:3] for row in sharded_rows] == sorted(rows)
    bytes_per_shard = sum(row.bytes for row in sharded_rows) / 5
    for row, end_offset in zip(
        sharded_rows, accumulate(row.bytes for row in sharded_rows)
    ):
        exact_position = (end_offset - row.bytes / 2) / bytes_per_shard
        assert (
            row.shard == int(exact_position)
            or abs(exact_position - round(exact_position)) < 0.0125
        )


def test_shards_and_slots_are_independent_of_partition_count(spark, many_tasks):
    texts = [str(i % 3000) * (i % 7) for i in range(9000)]
    sessions = [
        many_tasks,
        *(
            clone_session(spark, {"spark.sql.shuffle.partitions": n})
            for n in ("200", "400")
        ),
    ]
    expected = sorted(shard_documents(documents(spark, texts), 16).collect())
    for session in sessions:
        assert (
            sorted(shard_documents(documents(session, texts), 16).collect()) == expected
        )


def test_splits_groups_only_when_needed_for_balance(spark):
    # Each of the 200 groups is 8% of a shard, so every second shard boundary would fall in the middle of a group.
    df = spark.range(10_000).selectExpr("id", "id % 200 * 1000 AS k")
    for tolerance, n_split_groups, max_imbalance in (
        (0.05, 0, 0.0401),
        (0.01, 8, 0.025),
    ):
        sharded = assign_shards(
            df, 16, F.lit(1), F.col("k"), F.col("id"), tolerance
        ).collect()
        assert len({(row.k, row.shard) for row in sharded}) == 200 + n_split_groups
        assert list(map(len, group_by_shard(sharded).values())) == pytest.approx(
            [625] * 16, rel=max_imbalance
        )


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "long " * 400_000),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "shard", F.lit("replaced")
    )
    result = shard_documents(docs, 16).collect()
    assert set(group_by_shard(result)) <= set(
        range(16)
    ) and preserves_conflicting_columns(result)
    assert sorted(row.size for row in result) == [1, 1, 2, 2, 2, 2, 2_000_001]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        shard_documents(documents(spark, []), 0)
