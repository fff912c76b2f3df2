"""Test promotion of a candidate model to production, using small ensembles."""

from dataclasses import replace

import pytest

from lapsewatch.jobs.promotion import Candidate
from lapsewatch.model.splitting import with_program_split
from lapsewatch.model.training import ChurnModel, train
from lapsewatch.settings import ModelSettings
from lapsewatch.storage import outputs
from lapsewatch.storage.outputs import Output


def test_promotion_is_atomic_and_requires_better_candidate(small, tmp_path):
    features_df = small.read("prepared_features")
    settings = ModelSettings(trees=3, max_depth=4)
    production, trials = (
        Output(small.spark, f"{tmp_path}/{name}") for name in ("in_use", "trials")
    )
    train(features_df, ["fila"], replace(settings, trees=1, features=("hija",)))[
        0
    ].save(production)
    candidate = Candidate.fit(features_df, small.read("feature_files"), settings)
    initial_version = production.current()
    create_marker = outputs.create_marker

    def interrupt_promotion(spark, location: str) -> None:
        if location.startswith(production.folder):
            raise InterruptedError
        create_marker(spark, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "create_marker", interrupt_promotion)
        candidate.challenge(production, trials)
    assert production.current() == initial_version

    pdf = candidate.challenge(production, trials).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    for model in ("vigente", "candidato"):
        ranks = test_pdf[f"prob_{model}"].rank()[test_pdf.label == 1]
        n_positives = test_pdf.label.sum()
        auc = (ranks.mean() - (n_positives + 1) / 2) / (len(test_pdf) - n_positives)
        assert pdf[f"auc_{model}"].unique() == pytest.approx([auc])
    assert (
        pdf.promovido.all() and ChurnModel.load(production).classifier.getNumTrees == 3
    )

    promoted_version = production.current()
    assert not candidate.challenge(production, trials).first().promovido
    assert (
        production.current() == promoted_version
        and not trials.read("decision").first().promovido
    )


def test_split_groups_by_program_and_keeps_ratio_with_skewed_keys(spark):
    code_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS codigo_programa"
    pdf = with_program_split(
        spark.range(1_200).selectExpr(code_expr), ModelSettings()
    ).toPandas()
    assert len(pdf) == 1_200 and (pdf.split == "test").mean() == pytest.approx(
        0.3, abs=0.01
    )
    assert pdf.groupby("codigo_programa", dropna=False).split.nunique().max() == 1
