"""Tests for line-level deduplication."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from ginigrid.llm.line_dedup import drop_common_lines
from ginigrid.llm.spreading import bounded_sample, meet_in_tasks, salted_lookup_join
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    max_partition_share,
    documents,
    preserves_conflicting_columns,
    get_query_plan,
    table,
    with_conflicting_columns,
)


def test_drops_all_lines_whose_key_reaches_min_documents(any_scale):
    cases = {
        "Menu\nfirst\n\nMENU\r": ("first\n", 4, 2),
        "\x0b menu\t\nsecond\n \nÉté": ("second\n \nÉté", 4, 1),
        "menu": ("", 1, 1),
        "twice\ntwice\n\nété": ("twice\ntwice\n\nété", 4, 0),
        "twice\nété\n\N{NO-BREAK SPACE}menu": (
            "twice\nété\n\N{NO-BREAK SPACE}menu",
            3,
            0,
        ),
        "Caté\na": ("a", 2, 1),
        "b\ncATé": ("b", 2, 1),
        "c\ncaté\nd": ("c\nd", 3, 1),
        "": ("", 1, 0),
        None: ("", 1, 0),
    }
    result = drop_common_lines(documents(any_scale, cases), min_documents=3)
    assert [row[1:] for row in sorted(result.collect())] == list(cases.values())


def test_random_texts_match_document_frequency_reference(any_scale):
    def normalize_line(line):
        return line.encode().strip().lower()

    def generate_line():
        content = rng.choice(
            ["", "Menu", "É", "é", f"line {int(rng.expovariate(0.05))}"]
        )
        return "".join(
            [
                rng.choice(padding),
                rng.choice([content, content.upper()]),
                rng.choice(padding),
            ]
        )

    rng = random.Random(9)
    padding = ["", "", "", " ", "\t\r", "\x0c", "\N{NO-BREAK SPACE}", "\x1f"]
    texts = [[generate_line() for _ in range(rng.randint(1, 9))] for _ in range(400)]
    doc_counts = Counter(
        key for lines in texts for key in set(map(normalize_line, lines)) if key
    )
    filtered_texts = [
        [line for line in lines if doc_counts[normalize_line(line)] < 10]
        for lines in texts
    ]
    assert {9, 10} <= set(doc_counts.values())
    result = drop_common_lines(
        documents(any_scale, map("\n".join, texts)), min_documents=10
    )
    expected = [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(texts, filtered_texts)
    ]
    assert [row[1:] for row in sorted(result.collect())] == expected


def test_keeps_lines_below_min_length_in_code_points(spark):
    result = drop_common_lines(
        documents(spark, ["éé\nabc", " éé \nABC"]), min_documents=2, min_length=3
    )
    assert sorted(row.text for row in result.collect()) == [" éé ", "éé"]


def test_counts_duplicate_rows_once_and_preserves_null_ids_and_conflicting_columns(
    spark,
):
    rows = [(1, "own\nshared")] * 3 + [(None, "shared\nx"), (None, "y\nz\nshared")]
    result = drop_common_lines(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)), min_documents=3
    ).collect()
    assert sorted(row.text for row in result) == ["own", "own", "own", "x", "y\nz"]
    assert preserves_conflicting_columns(result)


def test_preserves_line_order_in_long_text(spark, capsys):
    unique_lines = [f"line {i}" for i in range(60_000)]
    result = drop_common_lines(
        documents(spark, ["\nfooter\n".join(unique_lines), "footer"]), min_documents=2
    )
    assert sorted(result.collect()) == [
        (0, "\n".join(unique_lines), 119_999, 59_999),
        (1, "", 1, 1),
    ]
    assert not re.search(
        "Python|Window|SinglePartition", get_query_plan(result, capsys)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_salted_lookup_join_spreads_hot_key_across_partitions(many_tasks):
    skewed_df = many_tasks.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_lookup_join(
        skewed_df,
        many_tasks.range(5).selectExpr("id AS key", "id + 1 AS value"),
        "key",
        "id",
    )
    assert max_partition_share(joined_df.filter("value IS DISTINCT FROM -id")) < 0.12
    assert joined_df.agg(F.count("*"), F.sum("value")).first() == (
        9000,
        3000 + 2 + 3 + 5,
    )


def test_hot_key_splits_probe_side_and_replicates_build_side(spark_at_scale):
    def count_rows(build_rows, probe_rows):
        return pa.table(
            {
                "key": build_rows["key"][:1],
                "n_hosts": [len(build_rows)],
                "n_visitors": [len(probe_rows)],
            }
        )

    build_df = spark_at_scale.range(30).selectExpr("id", "id % 10 AS key")
    probe_df = spark_at_scale.range(3000).selectExpr(
        "id", "if(id < 2900, 0, 9 + id % 2) AS key"
    )
    result = meet_in_tasks(
        build_df,
        probe_df,
        "key",
        count_rows,
        "key long, n_hosts long, n_visitors long",
        F.lit(1),
        100,
    )
    groups = result.collect()
    assert {group.n_hosts for group in groups} == {3} and max(
        group.n_visitors for group in groups
    ) < 140
    assert [
        sum(group.n_visitors for group in groups if group.key == key)
        for key in (0, 9, 10)
    ] == [2900, 50, 0]


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 100, 1).collect()
        for n in (1, 7)
    )
    assert first == second and len(first) == 100
