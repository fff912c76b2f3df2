"""End-to-end tests of the production model's predictive performance on the sample tables."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, col

from lapsewatch.jobs import churn
from lapsewatch.jobs.updates import FeatureStore, build_incremental_batches
from lapsewatch.model import selection
from lapsewatch.plans import watchlist
from lapsewatch.settings import ModelSettings


def shares(df, by: str, of: str) -> dict:
    return dict(df.groupBy(by).agg(avg(col(of).cast("int"))).collect())


@pytest.mark.parametrize(
    ("source", "recall", "most_flagged"),
    [("features", 67, 0.40), ("tables", 60, 0.45), ("workbooks", 60, 0.45)],
)
def test_runs_meet_recall_and_flag_rate_bounds(full_runs, source, recall, most_flagged):
    run = full_runs[source]
    assert run.scores["tasa"] >= recall
    assert 0.05 <= run.active.agg(avg("results")).first()[0] <= most_flagged


def test_saved_retention_list_is_consistent_and_meets_quality_bounds(full_runs):
    pdf = full_runs["retention_list"].toPandas()
    assert pdf.listed.equals((pdf.label == 0) & (pdf.probability > 0.7))
    assert (
        pdf.entradas == pdf.groupby("codigo_programa").listed.transform("sum")
    ).all()
    assert 0.03 <= pdf[pdf.label == 0].listed.mean() <= 0.35
    test_pdf = pdf[pdf.split == "test"]
    ranks = test_pdf.probability.rank()[test_pdf.label == 1]
    positives = test_pdf.label.sum()
    assert (ranks.mean() - (positives + 1) / 2) / (len(test_pdf) - positives) >= 0.60


def test_flagged_programs_cancel_more_often(full_runs, small):
    backtest = churn.backtest(
        full_runs["tables"].outputs, small.read("program_updates")
    )
    cancellation_rates = shares(backtest.read("outcomes"), by="flagged", of="cancelado")
    assert cancellation_rates[True] > cancellation_rates[False]


def test_flags_tend_to_persist_after_incremental_refresh(full_runs, small, tmp_path):
    export_df, roster_df, stop_words = small.raw_inputs()
    store = FeatureStore(small.spark, str(tmp_path), stop_words)
    store.create(export_df, roster_df)
    refreshed_df = store.refresh(
        build_incremental_batches(small.read("program_updates"))
    )
    refreshed_run = churn.run_from_features(
        refreshed_df, str(tmp_path), date.max, ModelSettings(trees=5)
    )

    watchlists = [
        run.outputs.read_watchlist() for run in (full_runs["tables"], refreshed_run)
    ]
    still_active_df = watchlist.compare_watchlists(*watchlists).where(
        "activo_antes AND activo_ahora"
    )
    flag_rates = shares(still_active_df, by="flagged_antes", of="flagged_ahora")
    assert flag_rates[True] > flag_rates[False]


def test_threshold_curve_matches_run_metrics(full_runs, small, monkeypatch):
    run = full_runs["features"]
    features_df = small.read("prepared_features")

    def stub_train(df, row_key, settings):
        assert settings == ModelSettings()
        return run.model, selection.Holdout.of(df, row_key, settings)

    monkeypatch.setattr(selection, "train", stub_train)
    curve = {
        row.umbral: row
        for row in selection.threshold_curve(features_df, ["fila"]).collect()
    }
    assert curve[0.5].cancelados == run.scores["tp"]
    cancellation_rate = run.labelled.agg(avg("label")).first()[0]
    assert curve[0.0].flag_precision == pytest.approx(cancellation_rate, abs=0.05)
