"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs reference."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from lapsewatch.llm import queries
from lapsewatch.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from lapsewatch.llm.vantage_trees import find_spanning_edges
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    lower_words,
    generate_prose,
)
from tests.support import collect_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_simhash_groups(rows: Rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 4
    ]
    roots = reference_connected_components(fingerprints, edges)
    members = [
        (roots[simhash], doc_id)
        for simhash, (doc_id, _) in zip(fingerprints, rows)
        if doc_id is not None
    ]
    min_id_by_root = dict(sorted(members, reverse=True))
    return [
        (doc_id, simhash, min_id_by_root.get(roots[simhash]))
        for simhash, (doc_id, _) in zip(fingerprints, rows)
    ]


def test_query_matches_reference(tiny, sample_rows):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in reference_simhash_groups(sample_rows)
    ]
    assert collect_sorted_tuples(
        queries.simhash_classes(tiny.spark, tiny.folder)
    ) == sorted(expected)


def test_clusters_match_reference_on_edge_cases_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_prose(1, 2_000).upper() + " more" * n) for n in range(12)],
    ]
    clusters = cluster_near_duplicates(documents(spark, rows)).collect()
    unsigned = [
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in clusters
    ]
    assert Counter(unsigned) == Counter(reference_simhash_groups(rows))
    assert len({row.fingerprint for row in clusters if row.component_id == 0}) > 1


@pytest.mark.parametrize(
    ("radius", "shard_points"), [(4, 100_000), (4, 500), (1, 500), (9, 2_000)]
)
def test_spanning_edges_yield_same_components_as_all_pairs_search(
    spark, radius, shard_points
):
    rng = np.random.default_rng(radius)

    def flip_bits(points: np.ndarray, num_bits: int, bit_width: int = 64) -> np.ndarray:
        positions = (
            rng.random((len(points), bit_width))
            .argsort()[:, :num_bits]
            .astype(np.uint64)
        )
        return points ^ np.bitwise_or.reduce(np.uint64(1) << positions, axis=1)

    random_points = rng.integers(2**64, size=1_500, dtype=np.uint64)
    at_radius = flip_bits(random_points, radius)
    outside_radius = flip_bits(random_points[:500], radius + 1)
    dense_cluster = flip_bits(random_points[:1].repeat(1_500), 3, bit_width=24)
    points = np.unique(np.r_[random_points, at_radius, outside_radius, dense_cluster])
    signed = points.view(np.int64)
    neighbor_pairs = signed[
        np.argwhere(np.tril(np.bitwise_count(points[:, None] ^ points) <= radius))
    ]

    nodes = signed.tolist()
    df = create_small_dataframe(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = find_spanning_edges(df, radius, shard_points).distinct().collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, neighbor_pairs.tolist())


def test_keeps_one_document_per_cluster(spark, as_on_a_cluster):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, generate_prose(n % 2, 80)) for n in range(500)]]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = [None, None, -9, -8, -7, -6, -5, -4, -3, 0, 1]
    assert collect_sorted_tuples(deduplicated, "doc_id", "_salt") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_duplicate_ids_are_resolved_by_max_text_then_max_row(spark):
    rows = [(1, "a", "z"), (1, "b", "x"), (1, "b", "y"), (2, "b", "z"), (3, "a", "z")]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == [
        (1, "b", "y"),
        (3, "a", "z"),
    ]


def test_accepts_int_ids_and_null_type_text_column(spark):
    docs = spark.range(3).selectExpr("int(id) AS doc_id", "NULL AS text")
    assert collect_sorted_tuples(cluster_near_duplicates(docs)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
