"""Tests for minority-class oversampling with categorical features, and training on the result."""

import numpy as np
import pytest

from lapsewatch.jobs.promotion import Candidate
from lapsewatch.model.metrics import ranking_scores
from lapsewatch.model.oversampling import oversample_minority_class
from lapsewatch.model.training import train
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.settings import OVERSAMPLE, ModelSettings


def test_synthetic_rows_use_neighbour_categories_and_interpolate_numeric_features(
    spark,
):
    # Two clusters of six, so that a row's five nearest neighbours are the rest of its cluster.
    plans = [*"aaaaab", None, None, None, None, None, "b"]
    minority = [
        (n, 1, plan, n + 1_000 * (n >= 6), 7 if n else None)
        for n, plan in enumerate(plans)
    ]
    majority = [(n, 0, "z", 500, 1) for n in range(12, 312)]
    schema = "fila bigint, label int, plan string, edad bigint, cuota bigint"
    settings = ModelSettings(features=("plan", "edad", "cuota"))
    balanced = oversample_minority_class(
        create_small_dataframe(spark, minority + majority, schema), ["fila"], settings
    ).toPandas()

    synthetic = balanced[balanced.numero > 0]
    assert balanced.label.mean() == 0.5 and sorted(synthetic.numero) == list(
        range(1, 289)
    )
    assert sorted(balanced[balanced.numero == 0].fila) == list(range(312))
    young = synthetic[synthetic.fila < 6]
    old = synthetic[synthetic.fila >= 6]
    assert (
        (young.plan == "a").all()
        and old.plan.isna().all()
        and synthetic.fila.nunique() == 12
    )
    assert young.edad.between(0, 5).all() and old.edad.between(1_006, 1_011).all()
    assert synthetic.edad.nunique() == len(synthetic)
    assert np.array_equal(
        synthetic.cuota, np.where(synthetic.fila == 0, np.nan, 7), equal_nan=True
    )


def test_oversampled_model_uses_all_rows_and_is_evaluated_on_real_rows(small):
    settings = ModelSettings(trees=3, max_depth=4, balance=OVERSAMPLE)
    model, holdout = train(small.read("prepared_features"), ["fila"], settings)
    scores = (
        ranking_scores(model.score(holdout.rows), ["split"])
        .toPandas()
        .set_index("split")
    )
    assert sorted(scores.index) == ["test", "train"]
    assert scores.auc["test"] > 0.75
    assert scores.cancelados["test"] < 0.35 * scores.test_rows["test"]


def test_oversampled_candidate_handles_few_active_rows(small):
    features_df = small.read("prepared_features").where(
        "estado = 'Inactivo' OR fila % 10 = 0"
    )
    settings = ModelSettings(
        ("localidad", "duracion"), trees=1, max_depth=2, balance=OVERSAMPLE
    )
    model = Candidate.fit(
        features_df, small.read("feature_files").limit(0), settings
    ).model
    assert 0.4 < model.score(features_df).toPandas().probability.mean() < 0.65


def test_rejects_unknown_balance_strategy():
    with pytest.raises(ValueError, match="balance must be"):
        ModelSettings(balance="weights")
