"""Vectorized batch scoring of large boosted-tree models, checked against MLlib's scores."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel

from lapsewatch.model import metrics, selection, training
from lapsewatch.model.explanations import explain
from lapsewatch.model.training import ChurnModel
from lapsewatch.model.tree_arrays import Tree, TreeArrays
from lapsewatch.queries.catalog import all_queries
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.outputs import Output
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def features(tiny):
    return tiny.read("prepared_features")


@pytest.fixture(scope="module")
def trained(features):
    return training.train(features, ["fila"], ModelSettings(trees=4))


def score_in_batches(monkeypatch) -> None:
    monkeypatch.setattr(training, "MAX_ROW_WISE_NODES", 0)
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("row by row")
    )


def test_batch_scoring_matches_mllib_before_and_after_reload(
    features, trained, monkeypatch, tmp_path
):
    model, _ = trained
    expected = model.score(features)
    score_in_batches(monkeypatch)
    model.save(model_output := Output(features.sparkSession, str(tmp_path)))
    actual, reloaded = model.score(features), ChurnModel.load(model_output).score(
        features.repartition(3)
    )

    assert actual.dtypes == expected.dtypes
    assert model.score(features.filter("fila < 0")).collect() == []
    expected, actual, reloaded = (
        sorted(df.select("fila", "probability", "prediction").collect())
        for df in (expected, actual, reloaded)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert reloaded == actual


def test_batch_scoring_matches_mllib_for_model_without_splits(features, monkeypatch):
    df = features.selectExpr("fila", "estado", "1 AS fixed")
    model, _ = training.train(df, ["fila"], ModelSettings(features=("fixed",), trees=2))
    expected = model.score(df)
    score_in_batches(monkeypatch)
    assert_same_table(model.score(df), expected)


@pytest.mark.parametrize(
    "name",
    [
        "retrain_and_score",
        "score_new_files",
        "metric_intervals",
        "flag_threshold_curve",
        "stream_score_features",
        "risk_explanations",
        "calibrated_risk",
        "train_churn_model",
        "holdout_metrics",
    ],
)
def test_query_results_are_unchanged_by_batch_scoring(tiny, trained, monkeypatch, name):
    model, holdout = trained
    monkeypatch.setattr(training.Holdout, "of", lambda *_: holdout)
    monkeypatch.setattr(training, "fit_trees", lambda *_: model)
    expected = all_queries()[name](tiny.spark, tiny.folder).toArrow()
    score_in_batches(monkeypatch)
    assert_same_table(all_queries()[name](tiny.spark, tiny.folder), expected)


def test_threshold_curve_scores_with_one_partition_per_core(
    features, trained, monkeypatch
):
    monkeypatch.setattr(selection, "train", lambda *_: trained)
    monkeypatch.setattr(
        metrics, "threshold_curve", lambda scored: scored.rdd.getNumPartitions()
    )
    cores = features.sparkSession.sparkContext.defaultParallelism
    assert selection.threshold_curve(features, ["fila"]) == cores


def test_explanations_sum_to_log_odds_and_reuse_tree_nodes(
    features, trained, monkeypatch
):
    model, _ = trained
    score_in_batches(monkeypatch)
    scored = model.score(features)
    monkeypatch.setattr(
        GBTClassificationModel, "save", lambda *_: pytest.fail("read twice")
    )
    for row in explain(model, scored).collect():
        log_odds = row.base + sum(row.contributions)
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(row.probability, abs=1e-12)


def test_loaded_model_scores_without_being_saved_again(
    features, trained, monkeypatch, tmp_path
):
    model, _ = trained
    expected = model.score(features)
    model.save(model_output := Output(features.sparkSession, str(tmp_path)))
    score_in_batches(monkeypatch)
    monkeypatch.setattr(
        GBTClassificationModel, "save", lambda *_: pytest.fail("saved again")
    )
    assert_same_table(ChurnModel.load(model_output).score(features), expected)


def test_upper_tree_levels_avoid_per_row_traversal(features, trained):
    model, _ = trained
    vectors = model.encoder.with_array(features).toArrow()["vector"].combine_chunks()

    class FailOnTakeArray(np.ndarray):
        def take(self, *_):
            pytest.fail("each row looked up its next node")

    trees = [
        tree._replace(children=tree.children.view(FailOnTakeArray))
        for tree in model.trees.trees
    ]
    actual = [
        leaves.tolist()
        for _, leaves in model.trees._replace(trees=trees).leaves(vectors)
    ]
    assert actual == [leaves.tolist() for _, leaves in model.trees.leaves(vectors)]


@pytest.mark.parametrize("depth", [1, 8, 11])
def test_leaf_assignment_across_batch_sizes_and_tree_depths(depth):
    # Node 2n routes the value n to leaf 2n + 1, and larger values to node 2n + 2.
    nodes = np.arange(2 * depth + 1)
    is_internal = (nodes % 2 == 0) & (nodes < 2 * depth)
    children = nodes[:, None] + is_internal[:, None] * np.array([1, 2])
    tree = Tree(
        nodes // 2 * is_internal, children, 1.0 * nodes, list(nodes[is_internal, None])
    )
    arrays = TreeArrays(
        np.zeros(depth, int), np.arange(depth), [tree], [tree.upper_paths()], 1
    )
    for batch_size in (0, 1, 64, 65, 1_000):
        values = np.arange(batch_size) % 13
        ((_, leaves),) = arrays.leaves(
            pa.array(values[:, None].tolist(), pa.list_(pa.float64()))
        )
        assert leaves.tolist() == np.minimum(2 * values + 1, 2 * depth).tolist()
