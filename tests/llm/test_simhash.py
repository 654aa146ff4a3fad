"""Tests for SimHash fingerprints, anchor-based edge search and near-duplicate grouping."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ginigrid.llm.anchors import find_near_duplicate_edges, replicate_to_anchors
from ginigrid.llm.components import connected_components, reduce_to_star_edges
from ginigrid.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    near_duplicate_groups,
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


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def flip_random_bits(value, rng, n_bits):
    return (
        value + 2**63 ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    ) - 2**63


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles = ["a b É d", "b É d e", "É d e a", "a b", "a a a a"]
    hashes = (
        spark.range(1)
        .select(*[F.xxhash64(F.lit(shingle)) for shingle in shingles])
        .first()
    )
    first, second, third, short, repeated = hashes
    assert compute_fingerprint("A b\tÉ\x0bd\r\ne ".encode(), 4) == first & second
    assert (
        compute_fingerprint("a b É d e a".encode(), 4)
        == first & second | first & third | second & third
    )
    assert (
        compute_fingerprint(b" a  B", 4) == short
        and compute_fingerprint(b" \n", 4) == 0
    )
    assert (
        compute_fingerprint(generate_text(1, 70_000).encode() + b" a" * 80_000, 4)
        == repeated
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 2048), (1, 2048), (4, 2048), (4, 8), (5, 40)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    centres = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(400))]
    neighbours = [
        flip_random_bits(centre, rng, max(max_distance, 1) + i % 3 // 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[5], rng, rng.randint(1, 6)) for _ in range(300)
    ]
    fingerprints = sorted({*centres, *neighbours, *dense_cluster})
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    edges = find_near_duplicate_edges(
        table(session, "fingerprint bigint", zip(fingerprints)), max_distance, tile_rows
    ).collect()
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(a, b) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)
    assert len(edges) <= 4 * len(fingerprints) and all(
        edge.node > edge.parent for edge in edges
    )


def test_anchors_are_within_covering_radius_plus_threshold(spark):
    replicas = replicate_to_anchors(
        spark.range(200).select(F.xxhash64("id").alias("fingerprint")), 4
    ).collect()
    max_distances = Counter()
    for anchor, is_resident, fingerprint in replicas:
        half = anchor >> 31
        anchor_distance = distance(anchor % 2**31, (fingerprint >> 32 * half) % 2**31)
        max_distances[half, is_resident] = max(
            max_distances[half, is_resident], anchor_distance
        )
    assert max_distances == {
        (0, True): 1,
        (1, True): 1,
        (0, False): 1 + 2,
        (1, False): 1 + 1,
    }
    assert len(replicas) < 100 * 200


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:200]),
    ]
    edges += [rng.sample(nodes[200:], 2) for _ in range(150)]
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    edges_df = table(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())
    assert dict(reduce_to_star_edges(np.array(edges).T).T.tolist()) == expected


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, capsys
):
    base_text = generate_text(1, 3000)
    rows = [(i, generate_text(i)) for i in range(10, 40)]
    rows += [
        (7, base_text),
        (5, base_text + " more"),
        (5, base_text + " more"),
        (6, base_text.replace(" ", "\n")),
        (None, base_text),
    ]
    rows += [
        (3, None),
        (2, ""),
        (4, " \n"),
        (None, "nameless"),
        (8, "one text"),
        (8, "another text"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    canonical_ids = {7: 5, 6: 5, 3: 2, 4: 2}
    expected = [
        (
            doc_id,
            compute_fingerprint((text or "").encode(), 4),
            5 if text == base_text else canonical_ids.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\btext#", get_query_plan(deduplicated_df, capsys)
            )
        )
        == 2
    ), "the input's own, and one more"
    result = deduplicated_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(
        [*range(10, 40), 5, 2, None, 8, 8]
    )
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        result
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
