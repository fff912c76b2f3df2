"""Tests for the note sentiment model. Inline notes are synthetic."""

import math
from datetime import datetime

import pytest

from lapsewatch.jobs.estimates import write_note_sentiment
from lapsewatch.model.tone import ESTIMATE_COLUMNS, ToneModel, fit_sentiment_model
from lapsewatch.plans.notes import sentiment_by_program
from lapsewatch.storage.outputs import Output
from tests import made_up
from tests.made_up import STOP_WORDS
from tests.support import assert_same_table, collect_sorted_tuples


def test_model_beats_mean_baseline_on_holdout_and_can_be_reloaded(small, tmp_path):
    notes = small.read("program_notes").distinct()
    output = write_note_sentiment(
        small.read("program_notes"), small.stop_words(), str(tmp_path)
    )
    scored = output.read("notes").join(notes.drop("codigo_programa"), "nota_id")
    pdf = scored.toPandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    assert len(pdf) == notes.count()
    assert len(test_pdf) == math.ceil((len(train_pdf) + len(test_pdf)) * 3 / 10)
    assert (
        (pdf.split != "unscored") == (pdf.neg.between(0, 1) & pdf.pos.between(0, 1))
    ).all()

    for target, test_count, model_mse, baseline_mse in collect_sorted_tuples(
        output.read("errors")
    ):
        assert pdf[ESTIMATE_COLUMNS[target]].between(0, 1).all() and test_count == len(
            test_pdf
        )
        assert model_mse == pytest.approx(
            ((test_pdf[target] - test_pdf[ESTIMATE_COLUMNS[target]]) ** 2).mean()
        )
        assert baseline_mse == pytest.approx(
            ((test_pdf[target] - train_pdf[target].mean()) ** 2).mean()
        )
        assert model_mse < 0.85 * baseline_mse

    expected = sentiment_by_program(
        scored.withColumns(
            {name: scored[estimate] for name, estimate in ESTIMATE_COLUMNS.items()}
        )
    )
    label_columns = ["codigo_programa", "sentimiento"]
    assert_same_table(
        scored.select(label_columns).dropna().distinct(), expected.select(label_columns)
    )
    rescored = ToneModel.load(Output(small.spark, f"{tmp_path}/model")).score(notes)
    assert_same_table(
        *(df.select("nota_id", *ESTIMATE_COLUMNS.values()) for df in (rescored, scored))
    )


def test_model_fits_only_training_notes_and_scores_normalized_text(spark):
    samples = [("cobro doble", 0.9, 0.0), ("muy amable", 0.0, 0.8)] * 20
    samples += [
        ("¡El COBRO, doble!", None, 0.5),
        ("inaudito", 2.0, 0.0),
        (None, math.nan, 0.0),
    ]
    rows = [
        dict(
            nota_id=n,
            codigo_programa=n,
            fecha=datetime(2023, 1, 1),
            texto=text,
            neg=neg,
            pos=pos,
        )
        for n, (text, neg, pos) in enumerate(samples)
    ]
    result = fit_sentiment_model(
        made_up.table(spark, "program_notes", rows * 2), STOP_WORDS
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(result.notes.drop("codigo_programa", "split"))
    ]
    assert (
        actual[0]
        == actual[40]
        == (pytest.approx(0.9, abs=0.03), pytest.approx(0, abs=0.03), "1")
    )
    assert actual[1][2] == "2" and actual[41] == actual[42] and len(actual) == 43
    assert "inaudito" not in result.model.stages.stages[2].vocabulary


def test_predicts_neutral_without_labelled_notes(spark):
    notes = made_up.table(spark, "program_notes", [{"nota_id": 1, "texto": "cobro"}])
    assert collect_sorted_tuples(fit_sentiment_model(notes, STOP_WORDS).notes) == [
        (1, None, "unscored", 0.0, 0.0, None)
    ]
