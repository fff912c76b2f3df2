"""Tests for ranking metrics, candidate feature lift and out-of-time backtesting."""

from datetime import date, datetime

import pytest

from lapsewatch.model import selection
from lapsewatch.model.metrics import ranking_scores
from lapsewatch.model.splitting import ClassBalanceError
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.plans.status_log import with_past_cancellations
from lapsewatch.settings import ModelSettings
from tests.made_up import STOP_WORDS, program, table
from tests.support import collect_sorted_tuples

TENURE_ONLY_SETTINGS = ModelSettings(features=("duracion",), trees=2, max_depth=2)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, as_on_a_cluster):
    rows = [("a", 1, 0.9), ("a", 1, 0.6), ("a", 0, 0.6), ("a", 0, 0.3), ("a", 1, 0.1)]
    rows.append(("b", 0, 0.2))
    scored = create_small_dataframe(
        spark, rows, "model string, label int, probability double"
    )
    predictions = scored.selectExpr("*", "int(probability > 0.5) AS prediction")
    assert collect_sorted_tuples(ranking_scores(predictions, ["model"])) == [
        ("a", 5, 3, 3, 2 / 3, 2 / 3, 3.5 / 6),
        ("b", 1, 0, 0, None, None, None),
    ]


def test_predictive_feature_improves_auc_over_uninformative_baseline(spark):
    features = spark.range(120).selectExpr(
        "id AS fila",
        "id AS codigo_programa",
        "if(id % 4 = 0, 'Inactivo', 'Activo') AS estado",
        "40D AS edad",
        "bigint(id % 4 = 0) AS warnings",
    )
    settings = ModelSettings(features=("edad",), trees=2, max_depth=2)
    lift = selection.feature_lift(features, ["fila"], ["warnings"], settings)
    baseline, extended = lift.orderBy("extended").collect()
    assert (baseline.auc, extended.auc) == (0.5, 1.0)
    assert baseline.test_rows == extended.test_rows < 60


def test_past_cancellations_are_counted_per_row_from_its_status_log(spark):
    cancelled = "2020-01-01 Inactivo - Costo"
    logs = {1: cancelled, 2: f"{cancelled}; 2020-02-01 Activo", 3: None}
    rows = [
        program(row_id, codigo_programa=7, estados=log) for row_id, log in logs.items()
    ]
    export = table(spark, "program_export", rows)
    enriched = with_past_cancellations(export.select("fila"), export, STOP_WORDS)
    assert collect_sorted_tuples(enriched, "fila", "inactivocosto") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_backtest_does_not_leak_test_period_labels(spark):
    # New programs cancel in the training period, and old ones in the test period.
    old_start = datetime(2015, 1, 1)
    new_start = datetime(2022, 12, 1)
    newer_start = datetime(2023, 6, 20)
    date_ranges = [(old_start, None)] * 20 + [(new_start, "2023-03-01")] * 12
    date_ranges += (
        [(old_start, "2023-09-01")] * 5
        + [(newer_start, None)] * 7
        + [(datetime(2023, 12, 31), None)]
    )
    rows = [
        program(row_id, fecha_solicitud=start, fecha_rescindido=end)
        for row_id, (start, end) in enumerate(date_ranges)
    ]
    scores = selection.backtest_in_time(
        table(spark, "program_export", rows), settings=TENURE_ONLY_SETTINGS
    )
    assert collect_sorted_tuples(scores.drop("auc")) == [
        (date(2023, 7, 4), 32, 5, 7, 0.0, 0.0)
    ]


def test_backtest_raises_without_cancellations(spark):
    with pytest.raises(ClassBalanceError):
        selection.backtest_in_time(
            table(spark, "program_export", []), settings=TENURE_ONLY_SETTINGS
        )
