"""Test the nearest-neighbour join against brute force, and the SMOTE oversampling that uses it."""

import math
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from lapsewatch.model import preparations
from lapsewatch.model.oversampling import oversample
from lapsewatch.model.splitting import ClassBalanceError
from lapsewatch.operators import neighbours
from lapsewatch.operators.neighbours import nearest_neighbours
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.queries.model import oversample_minority
from lapsewatch.schemas import FEATURES
from lapsewatch.settings import ModelSettings
from tests import made_up
from tests.support import assert_same_table


def pairwise_squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with infinity on the diagonal to exclude self-matches."""
    sq_norms = np.square(vectors).sum(axis=1)
    return (
        sq_norms[:, None]
        + sq_norms
        - 2 * vectors @ vectors.T
        + np.diag([np.inf] * len(vectors))
    )


def test_knn_join_meets_recall_target_with_tiling_and_duplicate_points(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_POINTS", 150)
    vectors = np.random.default_rng(1).normal(size=(4_500, 8))
    vectors[::3] = vectors[0]
    points_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    result = nearest_neighbours(points_df, k=5)
    ids, neighbour_ids = map(np.array, zip(*sorted(result.rows.collect())))

    sq_dists = pairwise_squared_distances(vectors)
    recall = (
        np.take_along_axis(sq_dists, neighbour_ids, 1)
        <= np.sort(sq_dists)[:, 4:5] + 1e-9
    ).mean()
    assert ids.tolist() == list(range(4_500)) and all(
        len(set(row)) == 5 for row in neighbour_ids
    )
    assert recall >= 0.95 and recall == pytest.approx(result.recall, abs=0.02)
    assert result.probes < result.cells / 4
    assert neighbour_ids[3].tolist() == [0, 6, 9, 12, 15] and neighbour_ids[
        300
    ].tolist() == [0, 3, 6, 9, 12]


def test_oversampling_balances_training_set_by_interpolating_neighbours(small):
    pdf = oversample_minority(small.spark, small.folder).toPandas()
    real = pdf[pdf.split != "synthetic"]
    synthetic = pdf[pdf.split == "synthetic"]
    for _, class_rows in real.groupby("label"):
        assert (class_rows.split == "test").sum() == math.ceil(len(class_rows) * 3 / 10)
    assert pdf[pdf.split != "test"].label.mean() == 0.5
    assert (
        sorted(synthetic.numero) == list(range(1, len(synthetic) + 1))
        and synthetic.fila.isna().all()
    )
    assert real[["numero", "origen", "vecino", "paso"]].isna().all(axis=None)

    training = real[real.split == "train"].set_index("fila")
    assert np.allclose(training[list(FEATURES)].mean(), 0, atol=1e-9)
    assert training.localidad.std(ddof=0) == pytest.approx(1)
    minority = training[training.label == 1][list(FEATURES)]
    start = minority.loc[synthetic.origen].to_numpy()
    end = minority.loc[synthetic.vecino].to_numpy()
    assert np.allclose(
        synthetic[list(FEATURES)],
        start + synthetic[["paso"]].to_numpy() * (end - start),
    )

    sq_dists = pairwise_squared_distances(minority.to_numpy())[
        minority.index.get_indexer(synthetic.origen)
    ]
    neighbour_ranks = (
        sq_dists < np.square(end - start).sum(axis=1)[:, None] - 1e-9
    ).sum(axis=1)
    assert (synthetic.origen != synthetic.vecino).all() and (
        neighbour_ranks < 5
    ).mean() >= 0.93
    assert np.bincount(neighbour_ranks)[:5].min() > 0.12 * len(synthetic)
    assert (
        np.abs(np.sort(synthetic.paso) - np.linspace(0, 1, len(synthetic))).max() < 0.08
    )
    assert synthetic.origen.nunique() > 0.7 * len(minority)


def test_oversampling_dirty_data_is_independent_of_row_order(dirty):
    features_df = dirty.read("prepared_features")
    swapped_df = features_df.replace(
        {"Activo": "Inactivo", "Inactivo": "Activo"}, subset=["estado"]
    )
    result_df = oversample(swapped_df)
    assert_same_table(result_df, oversample(swapped_df.repartition(5, "duracion")))
    assert result_df.where("split = 'synthetic'").select(
        "label"
    ).distinct().collect() == [(0,)]


def test_preprocessing_strategies_share_train_test_split(small):
    settings = ModelSettings(trees=3, max_depth=4)
    scores = preparations.compare_preprocessing(
        small.read("prepared_features"), settings
    ).toPandas()
    assert sorted(scores.preparation) == [
        "oversampled",
        "target_encoded",
        "undersampled",
    ]
    assert len(scores[["test_rows", "cancelados"]].drop_duplicates()) == 1
    assert (scores.auc > 0.7).all()


def test_oversampling_raises_when_minority_class_is_too_small(spark):
    rows = [{"fila": n, "estado": "Activo" if n > 7 else "Inactivo"} for n in range(40)]
    with pytest.raises(ClassBalanceError, match="6 training rows.* 5 inactive"):
        oversample(made_up.table(spark, "prepared_features", rows))


def test_full_tile_search_uses_less_memory_than_query_vectors():
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(50_000, 90))
    candidates = rng.normal(size=(1_000, 90))
    tracemalloc.start()
    try:
        query_idx, neighbour_idx, sq_dists = neighbours._pairs(queries, candidates, 6)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < queries.nbytes
    assert np.array_equal(query_idx, np.repeat(np.arange(50_000), 6))
    for i in range(0, 50_000, 499):
        expected = np.square(queries[i] - candidates).sum(axis=1)
        assert sorted(neighbour_idx[query_idx == i]) == sorted(expected.argsort()[:6])
        assert np.array_equal(
            sq_dists[query_idx == i], expected[neighbour_idx[query_idx == i]]
        )


def test_high_dimensional_vectors_use_smaller_tiles_with_same_results(
    spark, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(300, 40))
    points_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    expected = sorted(nearest_neighbours(points_df, k=3).rows.collect())
    monkeypatch.setattr(neighbours, "TILE_COORDINATES", 40 * 25)
    monkeypatch.setattr(
        neighbours, "_matches", matches_spy := Mock(wraps=neighbours._matches)
    )
    assert sorted(nearest_neighbours(points_df, k=3).rows.collect()) == expected
    assert matches_spy.call_args.args[-1] == 25
