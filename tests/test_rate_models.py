"""Test models that target-encode categories as cancellation rates. Inline data is synthetic."""

import random
from dataclasses import replace

import pytest

from lapsewatch.jobs.promotion import Candidate
from lapsewatch.model import encoding
from lapsewatch.model.encoding import TargetRateEncoder
from lapsewatch.model.training import ChurnModel, fit_target_encoded_trees, train
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.settings import OVERSAMPLE, RATES, ModelSettings
from lapsewatch.storage.outputs import Output
from tests.support import assert_same_table, collect_sorted_tuples

STUMP_SETTINGS = ModelSettings(
    ("localidad", "tomador"), trees=1, max_depth=1, feature_sample=1, encoding=RATES
)


@pytest.fixture(scope="module")
def planted(spark):
    """Train on data with high churn in odd localities and a unique holder per 20-row program."""
    rng, rows = random.Random(1), []
    for code in range(600):
        locality = rng.randrange(20)
        status = (
            "Inactivo" if rng.random() < (0.8 if locality % 2 else 0.05) else "Activo"
        )
        rows += [
            (20 * code + n, code, status, f"{locality:02d}", f"holder {code}")
            for n in range(20)
        ]
    schema = "fila bigint, codigo_programa bigint, estado string, localidad string, tomador string"
    return train(create_small_dataframe(spark, rows, schema), ["fila"], STUMP_SETTINGS)


def test_stump_separates_alternating_localities_without_target_leakage(spark, planted):
    model, holdout = planted
    predictions = collect_sorted_tuples(
        model.score(holdout.test).select("localidad", "prediction").distinct()
    )
    assert predictions == [(f"{locality:02d}", locality % 2) for locality in range(20)]
    assert collect_sorted_tuples(model.importances(spark)) == [
        ("localidad", 1.0, 1),
        ("tomador", 0.0, 2),
    ]


def test_saved_model_preserves_rates_and_uses_prior_for_unseen_values(
    spark, planted, tmp_path
):
    model = planted[0]
    output = Output(spark, str(tmp_path))
    model.save(output)
    loaded = ChurnModel.load(output)
    rows = [("01", None), ("01", None), ("02", "holder 1"), ("new", "new")]
    df = create_small_dataframe(spark, rows, "localidad string, tomador string")
    assert_same_table(loaded.score(df), model.score(df))
    prior = model.encoder.codes.prior
    assert collect_sorted_tuples(
        loaded.encoder.codes.encode(df.where("tomador = 'new'"))
    ) == [(prior, prior)]


def test_high_cardinality_column_is_encoded_by_join(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 2)
    rates = [("long", "b", 0.2), ("long", "a", 0.1), ("long", "nan", 0.3)]
    rates += [("short", "z", 0.9), ("short", "a", 0.8)]
    encoder = TargetRateEncoder(
        create_small_dataframe(spark, rates, TargetRateEncoder.SCHEMA),
        ["long", "short"],
        0.5,
    )
    df = create_small_dataframe(
        spark, [("a", "a"), (None, "z"), ("z", None)], "long string, short string"
    )
    assert collect_sorted_tuples(encoder.encode(df)) == [
        (0.1, 0.8),
        (0.3, 0.9),
        (0.5, 0.5),
    ]


def test_target_rates_exclude_synthetic_rows(spark):
    real = [(n, n or None, 0, int(n < 5), "a" if n < 5 else "b") for n in range(20)]
    synthetic = [(0, None, number, 1, "b") for number in range(1, 11)]
    schema = "fila bigint, codigo_programa bigint, numero bigint, label int, localidad string"
    df = create_small_dataframe(spark, real + synthetic, schema)
    settings = replace(STUMP_SETTINGS, features=("localidad",))
    encoder = fit_target_encoded_trees(df, df.columns[:3], settings).encoder.codes
    assert encoder.prior == 0.25
    assert collect_sorted_tuples(encoder.values, "value", "rate") == [
        ("a", 0.4),
        ("b", 5 / 35),
    ]


def test_candidate_trains_with_target_encoding_and_oversampling(tiny):
    settings = replace(
        STUMP_SETTINGS, features=("localidad", "duracion"), balance=OVERSAMPLE
    )
    candidate = Candidate.fit(
        tiny.read("prepared_features"), tiny.read("feature_files"), settings
    )
    assert candidate.model.encoder.codes.prior < 0.4
    scored = candidate.model.score(candidate.delivered).toPandas()
    assert scored.probability.between(0, 1).all() and scored.prediction.nunique() == 2


def test_rejects_unknown_encoding():
    with pytest.raises(ValueError, match="encoding must be"):
        ModelSettings(encoding="one-hot")
