"""Test multi-index hashing against brute-force pairwise search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import hamming_search, queries
from lapsewatch.llm.hamming_search import MultiIndex, find_nearest_neighbors, sign_codes
from lapsewatch.operators.reshape import create_small_dataframe
from tests.support import evaluate_column_function, collect_sorted_tuples


def codes(spark, rows):
    return create_small_dataframe(
        spark, rows, "id bigint, code array<bigint>"
    ).selectExpr("*", "0 AS rank")


@pytest.mark.parametrize(
    ("size", "words", "k"), [(5_000, 1, 10), (300, 3, 7), (4, 2, 9), (0, 1, 3)]
)
def test_index_is_exact_for_uniform_and_clustered_codes(monkeypatch, size, words, k):
    monkeypatch.setattr(hamming_search, "_AT_ONCE", 2_000)
    rng = np.random.default_rng(size)
    corpus = rng.integers(2**64, size=(size, words), dtype=np.uint64)
    corpus[::3] &= 0x0100_1000_0003_0081
    query_codes = np.vstack([corpus[:30], ~corpus[:5], np.zeros((1, words), np.uint64)])
    distances = np.bitwise_count(query_codes[:, None] ^ corpus).sum(
        axis=2, dtype=np.int64
    )
    expected = np.sort(distances << 32 | np.arange(size), axis=1)[:, :k]
    assert np.array_equal(MultiIndex(corpus).search(query_codes, k), expected)
    bounded = MultiIndex(corpus).search(query_codes, k, np.full(len(query_codes), 2))
    assert np.array_equal(
        bounded, np.where(expected >> 32 <= 2, expected, np.iinfo(np.int64).max)
    )


def test_distance_pruning_across_rounds_preserves_neighbors_and_ties(spark):
    values = np.random.default_rng(1).integers(1 << 14, size=3_000)
    corpus_df = codes(spark, [(n, [value]) for n, value in enumerate(values.tolist())])
    expected = [
        (query_id, neighbor_id, distance, rank)
        for query_id in range(0, 3_000, 50)
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                zip(np.bitwise_count(values ^ values[query_id]).tolist(), range(3_000))
            )[:5],
            1,
        )
    ]
    actual_df = find_nearest_neighbors(
        corpus_df.filter("id % 50 = 0"), corpus_df, 5, shard_words=30
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)


def test_query_has_perfect_recall(small):
    table = pq.read_table(f"{small.folder}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    signs = np.array(table["embedding"].to_pylist()) > 0
    expected = []
    for query_id, query_signs in zip(ids, signs):
        if query_id % 50 == 0:
            nearest = sorted(zip((signs != query_signs).sum(axis=1).tolist(), ids))[:10]
            expected += [
                (query_id, neighbor_id, distance, rank)
                for rank, (distance, neighbor_id) in enumerate(nearest, 1)
            ]
    assert collect_sorted_tuples(
        queries.hamming_neighbors(small.spark, small.folder)
    ) == sorted(expected)


def test_sign_codes(spark):
    vectors = [None, [], [1.0, 0.0, None, math.nan, -1.0, 2.0], [1.0] * 65]
    assert evaluate_column_function(spark, sign_codes, vectors, "array<float>") == [
        None,
        [],
        [33],
        [-1, 1],
    ]


def test_handles_ties_duplicates_nulls_and_variable_length_codes(
    spark, as_on_a_cluster
):
    edge_cases = [
        (1, [7]),
        (1, [7]),
        (1, [8]),
        (2, []),
        (3, [None, 1]),
        (4, None),
        (None, [0]),
    ]
    corpus_df = codes(spark, [*edge_cases, *[(n, [3]) for n in range(10, 1_000)]])
    query_df = codes(spark, [(5, [0]), (5, [0]), (6, [3]), (7, None)])
    assert collect_sorted_tuples(
        find_nearest_neighbors(query_df, corpus_df, k=3, shard_words=2)
    ) == [
        (5, 2, 0, 1),
        (5, 3, 1, 2),
        (5, 10, 2, 3),
        (6, 10, 0, 1),
        (6, 11, 0, 2),
        (6, 12, 0, 3),
    ]


def test_empty_input_returns_no_neighbors(spark):
    non_empty_df = codes(spark, [(1, [1])])
    empty_df = codes(spark, [])
    assert (
        find_nearest_neighbors(non_empty_df, empty_df, k=2).isEmpty()
        and find_nearest_neighbors(empty_df, non_empty_df, k=2).isEmpty()
    )
