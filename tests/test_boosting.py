"""Tests for gradient boosting on packed rows: MLlib parity and independence from partitioning."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from lapsewatch.model import boosting, training
from lapsewatch.model.encoding import FeatureEncoder
from lapsewatch.model.explanations import explain
from lapsewatch.model.training import ChurnModel, fit_trees
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.outputs import Output

SAMPLED_SETTINGS = ModelSettings(
    features=("fee", "age", "pets", "paid", "fixed"), trees=12, max_depth=3
)


@pytest.fixture(scope="module")
def rows(spark):
    rng, size = np.random.default_rng(3), 4_000
    fee = rng.normal(size=size)
    age = rng.integers(18, 90, size)
    pets = rng.integers(0, 4, size)
    paid = rng.integers(0, 2, size)
    label = (
        fee + (age - 50) / 30 + pets * (paid - 0.5) > rng.logistic(size=size)
    ).astype(int)
    fee[::7] = np.nan
    columns = np.arange(size), label, fee, age, pets, paid, np.zeros(size, int)
    schema = (
        "fila bigint, label int, fee double, age int, pets int, paid int, fixed int"
    )
    return create_small_dataframe(
        spark, zip(*[values.tolist() for values in columns]), schema
    )


def fit_churn_model(df, settings: ModelSettings) -> ChurnModel:
    return fit_trees(df, ["fila"], FeatureEncoder.fit(df, settings.features), settings)


def collect_probabilities(model: ChurnModel, df) -> list[float]:
    return [row.probability for row in sorted(model.score(df).collect())]


def test_large_table_uses_packed_training_on_all_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows weren't packed")
    )
    df = spark.range(300_000).selectExpr(
        "id fila", "id % 10 pets", "int(id % 10 > 6) label"
    )
    model = fit_churn_model(
        df, ModelSettings(features=("pets",), trees=2, row_sample=1.0)
    )
    assert model.score(df).filter("prediction != label").isEmpty()
    model.classifier.save(f"{tmp_path}/trees")
    roots_df = spark.read.parquet(f"{tmp_path}/trees/data").filter("nodeData.id = 0")
    assert [root.nodeData.rawCount for root in roots_df.collect()] == [300_000] * 2


def test_trees_match_mllib_without_subsampling(spark, rows, monkeypatch, tmp_path):
    settings = replace(SAMPLED_SETTINGS, row_sample=1.0, feature_sample=1.0)
    expected = fit_churn_model(rows, settings)
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    fit_churn_model(rows, settings).save(output := Output(spark, str(tmp_path)))
    actual = ChurnModel.load(output)

    assert (actual.classifier.getNumTrees, actual.classifier.getMaxDepth()) == (12, 3)
    assert collect_probabilities(actual, rows) == pytest.approx(
        collect_probabilities(expected, rows), abs=1e-6
    )
    models = actual, expected
    importances = [model.classifier.featureImportances.toArray() for model in models]
    np.testing.assert_allclose(*importances, atol=1e-6)
    contribution_dfs = [
        explain(model, rows).select("fila", "contributions.*") for model in models
    ]
    np.testing.assert_allclose(
        *[sorted(df.collect()) for df in contribution_dfs], atol=1e-6
    )


def test_subsampling_depends_on_seed_not_partitioning(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    settings = replace(SAMPLED_SETTINGS, trees=4, feature_sample=0.3)
    model = fit_churn_model(rows, settings)
    expected = collect_probabilities(model, rows)
    assert (
        collect_probabilities(
            fit_churn_model(rows, replace(settings, fit_seed=1)), rows
        )
        != expected
    )
    assert (
        collect_probabilities(
            fit_churn_model(rows, replace(settings, feature_sample=1.0)), rows
        )
        != expected
    )

    monkeypatch.setattr(boosting, "MOST_TASK_ROWS", 700)
    monkeypatch.setattr(boosting, "_NODES_PER_PASS", 1)
    assert (
        collect_probabilities(
            fit_churn_model(rows, replace(settings, partitions=3)), rows
        )
        == expected
    )

    model.classifier.save(f"{tmp_path}/trees")
    roots_df = spark.read.parquet(f"{tmp_path}/trees/data").filter("nodeData.id = 0")
    sample_sizes = [root.nodeData.rawCount for root in roots_df.collect()]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [3_200] * 4, abs=100
    )


def test_constant_feature_yields_single_leaf_trees_without_leaking_cache(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    settings = replace(SAMPLED_SETTINGS, features=("fixed",))
    sc = spark.sparkContext
    fit_churn_model(rows, replace(settings, trees=1))
    checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
    cached_before = set(sc._jsc.getPersistentRDDs())
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))

    assert fit_churn_model(rows, settings).classifier.totalNumNodes == 12
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    # The training matrix checkpoint is retained until the session ends.
    assert len(set(checkpoint_dir.glob("rdd-*")) - checkpoints_before) <= 1


def test_tree_level_reads_only_sampled_bins_and_residuals(spark, rows, monkeypatch):
    bytes_read = spark.sparkContext.accumulator(0)
    original_sums = boosting._sums

    def spy_sums(splits, paths, nodes, blocks):
        blocks = list(blocks)
        bytes_read.add(
            sum(values.nbytes for block in blocks for values in block.values())
        )
        return original_sums(splits, paths, nodes, blocks)

    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(boosting, "_sums", spy_sums)
    fit_churn_model(
        rows, replace(SAMPLED_SETTINGS, features=("pets", "paid"), trees=1, max_depth=1)
    )
    assert bytes_read.value == pytest.approx(3_200 * (1 + 4), rel=0.05)


def test_leaf_assignment_in_trees_with_more_than_256_nodes(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    # Each of the 512 feature combinations has a distinct churn rate, so every split has gain.
    bits = {
        f"bit{position}": f"shiftright(id, {position}) & 1" for position in range(9)
    }
    columns = [f"{expr} AS {name}" for name, expr in bits.items()]
    df = spark.range(512**2).selectExpr(
        "id fila", "int(id div 512 < id % 512) label", *columns
    )
    no_sampling = {"row_sample": 1.0, "feature_sample": 1.0}
    model = fit_churn_model(
        df, ModelSettings(features=tuple(bits), trees=1, max_depth=9, **no_sampling)
    )

    assert model.classifier.totalNumNodes == 1_023
    expected = 1 / (1 + np.exp(2 - 4 * np.arange(512) / 512))
    assert collect_probabilities(model, df.filter("fila < 512")) == pytest.approx(
        expected, abs=1e-9
    )


def test_packing_without_checkpoint_matches_checkpointed_matrix(rows, monkeypatch):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(boosting, "EDGE_ROWS", 500)
    settings = replace(SAMPLED_SETTINGS, trees=2)
    encoder = FeatureEncoder.fit(rows, SAMPLED_SETTINGS.features)
    matrix = training.build_training_matrix(
        rows, ["fila"], encoder, settings.partitions
    )
    expected = ChurnModel(
        encoder, training.fit_classifier(training.boosted_trees(settings), matrix)
    )

    monkeypatch.setattr(
        training, "checkpoint", lambda _: pytest.fail("the vectors were stored")
    )
    actual = fit_trees(rows, ["fila"], encoder, settings)
    assert collect_probabilities(actual, rows) == collect_probabilities(expected, rows)


def test_packed_rows_are_evenly_partitioned(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MOST_TASK_ROWS", 13_000)
    columns = "int(id % 2) AS label", "array(double(id % 4)) AS vector", "id AS draw"
    df = spark.range(50_000, numPartitions=1).selectExpr(*columns)
    packed_rdd = boosting._pack_rows(
        df, 50_000, boosting._build_candidate_splits(np.arange(4.0)[:, None], 32)
    )
    sizes = packed_rdd.mapPartitions(
        lambda blocks: [sum(len(block["sign"]) for block in blocks)]
    )
    assert sizes.collect() == [12_500] * 4


def test_level_aggregation_function_is_pickled_once_per_fit(rows, monkeypatch):
    pickle_calls, original_sums = [], boosting._sums

    class PickleSpy:
        __call__ = staticmethod(original_sums)

        def __reduce__(self):
            pickle_calls.append(self)
            return partial, (original_sums,)

    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(boosting, "_sums", PickleSpy())
    assert (
        fit_churn_model(
            rows, replace(SAMPLED_SETTINGS, trees=2)
        ).classifier.totalNumNodes
        == 30
    )
    assert len(pickle_calls) == 1
