"""Tests comparing bootstrap confidence intervals with a NumPy reference that resamples programs."""

import numpy as np
import pandas as pd
import pytest

from lapsewatch.model.intervals import (
    model_vs_baseline_intervals,
    auc_intervals,
    metric_intervals,
)
from lapsewatch.operators.reshape import create_small_dataframe
from tests.support import assert_same_table, collect_sorted_tuples

SCHEMA = "fila bigint, codigo_programa bigint, label int, strong double, weak double, a int, b int"


@pytest.fixture(scope="module")
def made_up_test() -> list[tuple]:
    """Build a test set with two noisy predictors, 1-4 copies per program and some null codes."""
    rng, rows = np.random.default_rng(1), []
    for code in range(300):
        label = int(rng.random() < 0.4)
        scores = np.round(label + rng.normal(size=2) * (0.6, 1.2), 1).tolist()
        values = (
            code if code % 10 else None,
            label,
            *scores,
            *[int(score > 0.5) for score in scores],
        )
        rows += [(len(rows) + n, *values) for n in range(1 + code % 4)]
    return rows


def reference_bootstrap_interval(rows: list[tuple], statistic) -> np.ndarray:
    """Return the point estimate and 95% percentile interval of `statistic(row_weights)`."""
    program_indices, programs = pd.factorize(
        np.array([-1 - r[0] if r[1] is None else r[1] for r in rows])
    )
    num_programs = len(programs)
    resamples = np.random.default_rng(2).multinomial(
        num_programs, [1 / num_programs] * num_programs, 4_000
    )
    values = [
        statistic(weights) for weights in resamples[:, program_indices].astype(float)
    ]
    return np.array(
        [statistic(np.ones(len(rows))), *np.percentile(values, [2.5, 97.5], axis=0)]
    )


def assert_close(actual: tuple, expected: np.ndarray) -> None:
    assert actual[0] == pytest.approx(expected[0])
    assert np.abs(actual[1:] - expected[1:]).max() < 0.08 * (expected[2] - expected[1])


def test_metric_intervals_match_reference_bootstrap(spark, made_up_test):
    label, *predictions = np.array([(row[2], *row[5:]) for row in made_up_test]).T

    def compute_metrics(weights: np.ndarray) -> np.ndarray:
        tn, fp, fn, tp = np.array(
            [np.bincount(2 * label + p, weights, 4) for p in predictions]
        ).T
        f1 = 2 * tp / (2 * tp + fp + fn) * (tp + fn) + 2 * tn / (2 * tn + fp + fn) * (
            tn + fp
        )
        metrics = np.array([(tp / (tp + fn) + tn / (tn + fp)) / 2, f1, tp + tn])
        metrics[1:] /= weights.sum()
        return np.column_stack([metrics, metrics[:, 0] - metrics[:, 1]]).ravel()

    test_df = create_small_dataframe(spark, made_up_test, SCHEMA)
    intervals_df = metric_intervals(test_df, ["fila"], ("a", "b"))
    for row, expected in zip(
        collect_sorted_tuples(intervals_df),
        reference_bootstrap_interval(made_up_test, compute_metrics).T,
        strict=True,
    ):
        assert row[2] == len(made_up_test)
        assert_close(row[3:], expected)
    assert_same_table(
        metric_intervals(test_df.repartition(5), ["fila"], ("a", "b")), intervals_df
    )


def test_exact_auc_intervals_match_reference_bootstrap(spark, made_up_test):
    label, *scores = np.array([row[2:5] for row in made_up_test]).T
    concordance_matrices = [
        (np.sign(p[label == 1, None] - p[label == 0]) + 1) / 2 for p in scores
    ]

    def compute_aucs(weights: np.ndarray) -> list[float]:
        positive = weights[label == 1]
        negative = weights[label == 0]
        strong, weak = (
            positive @ matrix @ negative / positive.sum() / negative.sum()
            for matrix in concordance_matrices
        )
        return [strong - weak, strong, weak]

    intervals_df = auc_intervals(
        create_small_dataframe(spark, made_up_test, SCHEMA),
        ["fila"],
        ("strong", "weak"),
    )
    for row, expected in zip(
        collect_sorted_tuples(intervals_df),
        reference_bootstrap_interval(made_up_test, compute_aucs).T,
        strict=True,
    ):
        assert_close(row[3:], expected)


def test_interval_bounds_are_null_for_single_class_input(spark):
    schema = "fila int, codigo_programa int, label int, prediction int"
    scored_df = create_small_dataframe(spark, [(1, 1, 0, 0), (2, 2, 0, 1)], schema)
    scored_df = scored_df.selectExpr(
        "*", "1D AS gestion_no_ejecutada", "0D AS gestion_exitosa"
    )
    assert collect_sorted_tuples(
        model_vs_baseline_intervals(scored_df, ["fila"])
        .where("metric = 'recall'")
        .drop("metric")
    ) == [
        ("difference", 2, 0.5, None, None),
        ("model", 2, 0.5, None, None),
        ("rule", 2, 0.0, None, None),
    ]
