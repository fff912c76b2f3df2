"""Tests for risk calibration, model explanations, reason prediction and cancellation history."""

import math
from datetime import date

import numpy as np
import pytest

from lapsewatch.jobs import churn
from lapsewatch.model.calibration import calibrate
from lapsewatch.model.explanations import explain
from lapsewatch.model.reasons import predict_reasons
from lapsewatch.model.training import train
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.plans.status_log import past_cancellations
from lapsewatch.schemas import FEATURES, HOUSEHOLD_COUNT_COLUMNS
from lapsewatch.settings import ModelSettings
from tests.made_up import STOP_WORDS, program, table
from tests.support import collect_sorted_tuples

SCORED_SCHEMA = "fila long, label int, split string, probability double"


def test_calibration_restores_overall_base_rate(spark):
    groups = (
        [(1, "train")] * 5
        + [(0, "train")] * 55
        + [(1, "test")] * 20
        + [(0, "unused")] * 20
    )
    scored_df = create_small_dataframe(
        spark, [(n, *group, 0.9) for n, group in enumerate(groups)], SCORED_SCHEMA
    )
    calibrated_df, reliability_df = calibrate(scored_df, ["fila"])
    actual = (
        calibrated_df.select("risk", "tramo", "riesgo_medio", "tasa_observada")
        .distinct()
        .collect()
    )
    assert actual == [pytest.approx((0.25, 2, 0.25, 0.25))]
    assert (
        reliability_df.first().filas
        == calibrated_df.where("split = 'check'").count()
        > 10
    )
    assert calibrated_df.where("split = 'train'").count() == 60


def test_calibration_falls_back_to_raw_probability_when_class_is_missing(spark):
    scored_df = create_small_dataframe(
        spark, [(1, 1, "train", 1.0), (2, 0, "train", 0.29)], SCORED_SCHEMA
    )
    calibrated_df = calibrate(scored_df, ["fila"]).rows
    assert collect_sorted_tuples(calibrated_df, "risk", "tramo", "riesgo_medio") == [
        (0.29, 2, None),
        (1.0, 9, None),
    ]


def test_risk_is_monotonic_in_probability_and_well_calibrated(full_runs):
    scored_df = full_runs["features"].labelled.select(
        "fila", "label", "split", "probability"
    )
    pdf = (
        calibrate(scored_df, ["fila"])
        .rows.toArrow()
        .to_pandas()
        .sort_values("probability")
    )
    assert pdf.risk.is_monotonic_increasing and pdf.risk.between(0, 1).all()

    check_pdf = pdf[pdf.split == "check"]
    weights = check_pdf.label.map(
        pdf.label.value_counts() / check_pdf.label.value_counts()
    )
    assert np.average((check_pdf.risk - check_pdf.label) ** 2, weights=weights) <= 0.19
    assert (
        np.average(
            (check_pdf.riesgo_medio - check_pdf.tasa_observada).abs(), weights=weights
        )
        <= 0.10
    )


def collect_explanations(model, df):
    explained_df = explain(model, model.score(df))
    select_exprs = [
        "duracion AS days",
        "edad AS age",
        "probability",
        "base",
        "factor_principal",
    ]
    pdf = (
        explained_df.selectExpr(*select_exprs, "contributions.*").toArrow().to_pandas()
    )
    log_odds = pdf.base + pdf[list(FEATURES)].sum(axis=1)
    assert np.allclose(1 / (1 + np.exp(-log_odds)), pdf.probability, rtol=0, atol=1e-9)
    assert (pdf[sorted(FEATURES)].idxmax(axis=1) == pdf.factor_principal).all()
    return pdf


def test_contributions_are_additive_and_have_expected_signs(full_runs, small):
    active_df = small.read("prepared_features").where("trim(estado) = 'Activo'")
    pdf = collect_explanations(full_runs["features"].model, active_df)
    assert (
        pdf.duracion[pdf.days < 180].mean() > 0 > pdf.duracion[pdf.days > 1000].mean()
    )
    assert pdf.edad[pdf.age < 30].mean() > 0 > pdf.edad[pdf.age > 50].mean()
    assert (
        pdf.duracion.abs().mean()
        > pdf[list(HOUSEHOLD_COUNT_COLUMNS)].abs().mean().max()
    )


def test_only_feature_with_predictive_nulls_contributes(spark):
    states = [("Inactivo", None), ("Activo", 40.0)] * 20
    rows = [
        {"fila": n, "estado": state, "edad": age}
        for n, (state, age) in enumerate(states)
    ]
    features_df = table(spark, "prepared_features", rows)
    pdf = collect_explanations(
        train(features_df, ["fila"], ModelSettings(trees=3))[0], features_df
    )
    assert ((pdf.edad > 0) == pdf.age.isna()).all()
    assert not pdf[[name for name in FEATURES if name != "edad"]].any(axis=None)


def test_reason_probabilities_sum_to_one_and_approximate_observed_rates(
    full_runs, tmp_path
):
    run = full_runs["tables"]
    output = churn.predict_cancellation_reasons(
        run.outputs.output("features").read("features"), str(tmp_path)
    )
    pdf = output.read("chances").toArrow().to_pandas()
    by_row = pdf.groupby(["fila", "plan_raw", "profesion_raw"], dropna=False)
    assert (
        np.allclose(by_row.probability.sum(), 1) and len(by_row) == run.labelled.count()
    )
    assert pdf.groupby("motivo").probability.nunique().max() > 10

    cancelled_pdf = pdf[pdf.split != "score"]
    is_actual_reason = (
        cancelled_pdf.estado_actual.str.split("-").str[1].str.strip()
        == cancelled_pdf.motivo
    )
    errors = (
        (cancelled_pdf.probability - is_actual_reason)
        .groupby(cancelled_pdf.motivo)
        .mean()
    )
    assert errors.abs().max() <= 0.10
    test_rows, accuracy, baseline = output.read("accuracy").first()
    assert test_rows == math.ceil(run.labelled.where("label = 1").count() * 3 / 10)
    assert accuracy >= baseline - 0.10


def test_model_learns_reason_determined_by_a_feature(spark):
    statuses = {
        20.0: "Inactivo - Costo",
        50.0: "Inactivo - ",
        90.0: "Inactivo - Fallecimiento",
    }
    rows = [
        (n, "Inactivo", statuses[age], age) for n, age in enumerate([*statuses] * 50)
    ]
    schema = "fila long, estado string, estado_actual string, edad double"
    features_df = create_small_dataframe(
        spark, [*rows, (-1, "Activo", "Activo", 91.0)], schema
    )
    settings = ModelSettings(features=("edad",), trees=5)
    probabilities_df, accuracy_df = predict_reasons(features_df, ["fila"], settings)
    assert collect_sorted_tuples(
        probabilities_df.where("split = 'score'"), "motivo", "probability"
    ) == [
        ("Costo", 0),
        ("Fallecimiento", 1),
        ("Otros", 0),
    ]
    assert accuracy_df.first()[:2] == (45, 1.0)

    untrained_df = predict_reasons(
        features_df.where("fila <= 0"), ["fila"], settings
    ).chances
    assert collect_sorted_tuples(untrained_df, "split", "probability") == [
        ("score", 1),
        ("test", 1),
    ]
    assert predict_reasons(
        features_df.where("fila < 0"), ["fila"], settings
    ).chances.isEmpty()


def test_counts_only_reversed_cancellations_in_latest_status_log(spark):
    latest_log = (
        "2021-05-01 Inactivo - Voluntario; 2021-05-01 Activo; 2021-05-01 Inactivo - Costo;"
        " 2020-01-01 Inactivo - La Mala atención - x ;2020-01-01 Inactivo - MALA;"
        "2020-02-01 Inactivo; 2020-03-01 Inactivo - 123; 2020-04-01 Inactivo - Viaje;"
        "2020-02-30 Inactivo - Costo; 2020-01-01Inactivo; 2020-01-01 ; 2020-01-01 inactivo"
    )
    reactivated_log = "2020-01-01 Inactivo - Ubicación; 2020-01-02 Activo"
    export_rows = [
        *[program(n, estados=reactivated_log) for n in (1, 2)],
        program(3, codigo_programa=None),
    ]
    update_rows = [
        program(
            0, codigo_programa=1, estados=latest_log, fecha_corte=date(2023, 10, 31)
        ),
        program(
            9, codigo_programa=1, estados=reactivated_log, fecha_corte=date(2023, 9, 30)
        ),
        program(4, fecha_corte=date(2023, 9, 30)),
    ]
    inputs = table(spark, "program_export", export_rows), table(
        spark, "program_updates", update_rows
    )
    actual = (
        past_cancellations(*inputs, STOP_WORDS).orderBy("codigo_programa").collect()
    )
    reason_counts = {"inactivoinactivo": 2, "inactivomala": 2, "inactivovoluntario": 1}
    assert [
        {name: n for name, n in row.asDict().items() if n != 0} for row in actual
    ] == [
        {"codigo_programa": 1, "entradas": 9, "previas": 6, **reason_counts},
        {"codigo_programa": 2, "entradas": 2, "previas": 1, "inactivoubicacion": 1},
        {"codigo_programa": 4},
    ]
