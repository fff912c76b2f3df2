"""Scorecard tests: AdaBoost parity, edge cases and holdout AUC. Inline rows are synthetic."""

import math
from itertools import product

import numpy as np
import pytest

from lapsewatch.cli import main
from lapsewatch.model.scorecard import Scorecard
from lapsewatch.model.splitting import ClassBalanceError
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.storage.outputs import Output
from tests.support import assert_same_table, collect_sorted_tuples

SCHEMA = "id int, label int, plan string, age double"


def reference_log_odds(
    candidate_votes: np.ndarray, labels: np.ndarray, num_stumps: int
) -> np.ndarray:
    """Compute standard AdaBoost log-odds, given each candidate stump's vote on each row."""
    signs = 2 * labels - 1
    weights = np.full(len(labels), 1 / len(labels))
    log_odds = 0
    for _ in range(num_stumps):
        errors = (candidate_votes != signs) @ weights
        votes = candidate_votes[errors.argmin()]
        alpha = math.log(1 / errors.min() - 1)
        weights = weights * np.exp(alpha * (votes != signs))
        weights = weights / weights.sum()
        log_odds = log_odds + alpha * votes
    return log_odds


def test_points_match_reference_adaboost_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    plans = rng.integers(0, 3, 600)
    ages = rng.choice([*range(20, 70, 5), math.nan], 600)
    risk = 0.15 + 0.3 * (plans == 1) + 0.4 * (abs(ages - 45) < 12)
    labels = (rng.random(600) < risk).astype(int)
    rows = zip(
        range(600), labels.tolist(), ["abc"[plan] for plan in plans], ages.tolist()
    )
    df = create_small_dataframe(spark, rows, SCHEMA)

    plan_votes = [np.array(votes)[plans] for votes in product((-1, 1), repeat=3)]
    age_votes = [
        np.where(
            np.isnan(ages),
            missing_vote,
            np.where(ages > threshold, right_vote, -right_vote),
        )
        for threshold, right_vote, missing_vote in product(
            range(20, 70, 5), (-1, 1), (-1, 1)
        )
    ]
    expected = reference_log_odds(np.array(plan_votes + age_votes), labels, 8)
    scorecard = Scorecard.fit(df, ["plan", "age"], stumps=8)
    assert [
        p for _, p in collect_sorted_tuples(scorecard.score(df), "id", "puntos")
    ] == pytest.approx(expected)
    repartitioned_scorecard = Scorecard.fit(
        df.repartition(5), ["plan", "age"], stumps=8
    )
    assert repartitioned_scorecard.points.tolist() == scorecard.points.tolist()


def test_handles_perfect_stump_unseen_categories_and_all_null_feature(spark):
    train_df = create_small_dataframe(
        spark, [(1, 1, 'a"ñ', None), (2, 0, None, None)] * 2, SCHEMA
    )
    scorecard = Scorecard.from_table(
        Scorecard.fit(train_df, ["age", "plan"]).table(spark)
    )
    test_df = create_small_dataframe(
        spark, [(1, 0, 'a"ñ', math.inf), (2, 0, None, 1.0), (3, 0, "z", 1.0)], SCHEMA
    )
    assert collect_sorted_tuples(
        scorecard.score(test_df), "id", "prediction", "probability"
    ) == [
        (1, 1, pytest.approx(1)),
        (2, 0, pytest.approx(0, abs=1e-6)),
        (3, 0, 0.5),
    ]
    with pytest.raises(ClassBalanceError):
        Scorecard.fit(train_df.filter("label = 1"), ["plan"])


def test_saved_scorecard_reproduces_scores_and_meets_minimum_holdout_auc(
    small, tmp_path
):
    main(["estimate", "scorecard", f"--tables={small.folder}", f"--output={tmp_path}"])
    output = Output(small.spark, str(tmp_path))
    assert (
        dict(collect_sorted_tuples(output.read("scores"), "split", "auc"))["test"]
        >= 0.75
    )

    saved_scores = output.read("rows").select("fila", "puntos")
    rescored = Scorecard.from_table(output.read("card")).score(
        small.read("prepared_features")
    )
    assert_same_table(
        rescored.join(saved_scores, "fila", "semi").select("fila", "puntos"),
        saved_scores,
    )
