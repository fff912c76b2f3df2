"""Feature screening and drift checked against NumPy and pandas reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from lapsewatch.model import drift, screening
from lapsewatch.model.splitting import ClassBalanceError
from lapsewatch.queries import model as queries
from lapsewatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from lapsewatch.sources.feature_csv import parse_feature_rows
from tests.support import collect_sorted_tuples


def load_labelled_frame(tables) -> pd.DataFrame:
    pdf = tables.read("prepared_features").toArrow().to_pandas()
    pdf["label"] = pdf.estado.str.strip(" ").map({"Activo": 0, "Inactivo": 1})
    return pdf.dropna(subset="label")


@pytest.mark.parametrize(
    ("dof", "critical"), [(1, 3.841459), (2, 5.991465), (7, 14.06714), (1000, 1074.679)]
)
def test_chi_square_p_value_at_five_percent_critical_values(dof, critical):
    assert screening.chi_square_p_value(critical, dof) == pytest.approx(0.05, abs=1e-5)
    assert screening.chi_square_p_value(0, dof) == 1
    assert screening.chi_square_p_value(1e-9, dof) == pytest.approx(1, abs=1e-4)
    assert screening.chi_square_p_value(1e9, dof) == 0


def test_chi_square_matches_reference(tables):
    pdf = load_labelled_frame(tables)
    actual = queries.chi_square_screen(tables.spark, tables.folder).collect()
    assert [row.feature for row in actual] == list(CATEGORICAL_FEATURES)
    for row in actual:
        observed = pd.crosstab(pdf[row.feature].fillna("nan"), pdf.label).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(pdf)
        chi2 = ((observed - expected) ** 2 / expected).sum()
        assert (row.categorias, row.dof) == (len(observed), len(observed) - 1)
        assert (row.chi2, row.cramers_v) == pytest.approx(
            (chi2, math.sqrt(chi2 / len(pdf)))
        )
        assert row.significativa == (
            row.dof > 0 and screening.chi_square_p_value(chi2, row.dof) < 0.05
        )


def test_screening_with_single_class(dirty):
    active = dirty.read("prepared_features").where("estado = 'Activo'")
    chi_square_results = screening.chi_square(active)
    assert set(
        collect_sorted_tuples(chi_square_results, "chi2", "dof", "significativa")
    ) == {(0, 0, False)}
    assert set(collect_sorted_tuples(screening.t_test(active), "n_inactivo", "t")) == {
        (0, None)
    }
    with pytest.raises(ClassBalanceError, match="both classes"):
        screening.logistic_coefficients(active)


def test_t_statistic_is_shift_invariant_and_null_for_zero_variance(small):
    features = small.read("prepared_features").repartition(7)
    df = features.selectExpr(
        "estado", "edad", "edad + 1e9 AS shifted", "0.1D AS constant"
    )
    actual = screening.t_test(df, ["edad", "shifted", "constant"])
    t_by_feature = {row.feature: row.t for row in actual.collect()}
    assert t_by_feature["shifted"] == pytest.approx(t_by_feature["edad"], rel=1e-5)
    assert t_by_feature["constant"] is None


def test_logistic_coefficients_minimize_l2_regularized_loss(tables):
    pdf = load_labelled_frame(tables)
    numeric_pdf = pdf[list(NUMERIC_FEATURES)]
    scaled = (
        ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0))
        .fillna(0)
        .assign(intercept=1.0)
    )
    x, y = scaled.to_numpy(), pdf.label.to_numpy()
    penalty = np.diag([0.01] * len(NUMERIC_FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    actual = dict(
        queries.logistic_churn_coefficients(tables.spark, tables.folder).collect()
    )
    assert actual == pytest.approx(dict(zip(scaled.columns, weights)), abs=1e-6)


def test_principal_components_reconstruct_covariance_matrix(tables):
    numeric_pdf = (
        tables.read("prepared_features").toArrow().to_pandas()[list(NUMERIC_FEATURES)]
    )
    covariance = (
        ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0))
        .fillna(0)
        .cov()
        .to_numpy()
    )

    actual = (
        queries.principal_components(tables.spark, tables.folder).toArrow().to_pandas()
    )
    loadings = actual.pivot(index="componente", columns="feature", values="carga")
    axes = loadings[list(NUMERIC_FEATURES)].to_numpy()
    variance_ratios = actual.groupby("componente").varianza.first()
    assert variance_ratios.is_monotonic_decreasing
    assert axes @ axes.T == pytest.approx(np.eye(len(NUMERIC_FEATURES)), abs=1e-9)
    assert axes.T @ np.diag(variance_ratios) @ axes == pytest.approx(
        covariance / covariance.trace(), abs=1e-9
    )


def reference_drift(baseline, current) -> dict[str, tuple[int, float]]:
    baseline = baseline.toArrow().to_pandas()
    current = current.toArrow().to_pandas()
    results = {}
    for name in FEATURES:
        samples = [baseline[name], current[name]]
        if name in NUMERIC_FEATURES:
            non_null = np.sort(baseline[name].dropna())
            bin_edges = [
                non_null[-(-k * len(non_null) // 10) - 1]
                for k in range(1, 10)
                if len(non_null)
            ]
            samples = [
                pd.Series(np.searchsorted(bin_edges, sample)).where(sample.notna(), -1)
                for sample in samples
            ]
        counts = pd.concat(
            [sample.fillna("nan").value_counts() for sample in samples], axis=1
        )
        baseline_dist, current_dist = (
            ((counts.fillna(0) + 0.5) / (counts.sum() + len(counts) / 2)).to_numpy().T
        )
        results[name] = pytest.approx(
            (
                len(counts),
                (
                    (current_dist - baseline_dist)
                    * np.log(current_dist / baseline_dist)
                ).sum(),
            )
        )
    return results


def collect_drift_by_feature(df) -> dict[str, tuple[int, float]]:
    return {name: (bins, psi) for name, bins, psi in df.collect()}


def test_drift_matches_reference_on_sample_files(small):
    actual = collect_drift_by_feature(queries.feature_drift(small.spark, small.folder))
    current = parse_feature_rows(small.read("feature_files"))
    assert actual == reference_drift(small.read("prepared_features"), current)


def test_drift_matches_reference_from_dirty_to_clean_features(
    dirty, tiny, as_on_a_cluster
):
    baseline = dirty.read("prepared_features")
    current = tiny.read("prepared_features")
    actual = collect_drift_by_feature(
        drift.population_stability_index(baseline, current)
    )
    assert actual == reference_drift(baseline, current)
