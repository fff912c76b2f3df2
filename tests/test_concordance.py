"""Tests for the concordance index against a brute-force pairwise count."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.operators import concordance
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.queries.runs import tenure_concordance


def measured(spark, rows) -> concordance.ConcordanceCounts:
    df = create_small_dataframe(spark, rows, "time bigint, ended boolean, risk double")
    return concordance.compute_concordance(df, *map(col, df.columns))


@pytest.mark.parametrize("strip", [40, 10_000])
def test_counts_match_brute_force(spark, as_on_a_cluster, monkeypatch, strip):
    monkeypatch.setattr(concordance, "STRIP_POINTS", strip)
    rng = np.random.default_rng(1)
    time = rng.integers(0, 30, 900)
    event = rng.random(900) < 0.4
    risk = np.round(rng.normal(-time / 20), 1) + 0.0
    time[::3], risk[1::3] = 7, -0.5

    survives_longer = (time[:, None] < time) | ((time[:, None] == time) & ~event)
    risk_diffs = (risk[:, None] - risk)[event[:, None] & survives_longer]
    actual = measured(spark, zip(time.tolist(), event.tolist(), risk.tolist()))
    assert actual == (len(risk_diffs), (risk_diffs > 0).sum(), (risk_diffs == 0).sum())
    assert actual.c_index == pytest.approx((np.sign(risk_diffs).mean() + 1) / 2)


def test_excludes_rows_with_missing_values(spark):
    actual = measured(
        spark, [(1, True, None), (None, True, 1.0), (2, False, float("nan"))]
    )
    assert actual == (0, 0, 0) and actual.c_index is None


def test_tenure_model_ranks_held_out_programs_better_than_chance(small):
    (result,) = tenure_concordance(small.spark, small.folder).collect()
    assert result.comparable > 1_000 and result.c_index > 0.55
