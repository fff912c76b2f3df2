"""Exact Harrell's concordance index over all row pairs, without enumerating the pairs.

A concordant pair is an *inversion*: one point lies left of and above the other in the time-risk
plane. The plane is partitioned into grid columns and rows with equal point counts. Each task counts
the inversions within one column, or across columns within one row. The remaining inversions are
counted recursively from the cell totals, a much smaller instance of the same problem.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from lapsewatch.operators.ordered import OrderedGroups, sum_after, sum_before
from lapsewatch.storage.scratch import materialize, scratch_scope

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of points per strip (a grid column or row), and therefore per task.
STRIP_POINTS = 500_000


class ConcordanceCounts(NamedTuple):
    """Pair counts: comparable (known event order), concordant (earlier is riskier), risk-tied."""

    comparable: int
    concordant: int
    tied: int

    @property
    def c_index(self) -> float | None:
        """The C-index: 1 for a perfect ranking, 0.5 for random, None with no comparable pairs."""
        return (
            (self.concordant + self.tied / 2) / self.comparable
            if self.comparable
            else None
        )


def compute_concordance(
    rows: DataFrame, time: Column, has_event: Column, risk: Column
) -> ConcordanceCounts:
    """Compare each row that has an event at `time` with all rows known to have survived longer.

    A censored row counts as surviving longer than rows with an event at the same time. Rows with a
    null or NaN are excluded. The counts are valid for up to four billion rows.
    """
    observations = rows.select(
        time.alias("time"), (~has_event).alias("running"), risk.alias("y")
    ).dropna()
    event_count = when(col("running"), 0).otherwise(count("*")).alias("left")
    with scratch_scope(rows.sparkSession):
        points = materialize(
            observations.groupBy(observations.columns).agg(
                event_count, count("*").alias("right")
            )
        )
        # Events at the same time are sorted by ascending risk, so they add no inversions.
        indexed = _with_row_index(points, ["time", "running", "y"], "x").select(
            "x", "y", "left", "right"
        )
        equal_risk_points = _sum_weights(points, "time", "running").withColumn(
            "y", lit(0)
        )
        concordant = _count_inversions(materialize(indexed))
        return ConcordanceCounts(
            _count_tied_risk_pairs(equal_risk_points),
            concordant,
            _count_tied_risk_pairs(points),
        )


def _count_tied_risk_pairs(points: DataFrame) -> int:
    ordered = OrderedGroups.of(points, ["y"], ["time", "running"])
    survivor_counts = ordered.with_running(later=sum_after("right")).rows()
    return survivor_counts.agg(F.sum(col("left") * col("later"))).first()[0] or 0


def _count_inversions(points: DataFrame) -> int:
    """Count weighted inversions: sum `a.left * b.right` where `a.x < b.x` and `a.y > b.y`.

    `x` must be a zero-based index of the points.
    """
    points = points.withColumn("column", expr(f"x DIV {STRIP_POINTS}"))
    within_columns = _count_inversions_within_strips(points, "column")
    if points.count() <= STRIP_POINTS:
        return within_columns
    ranked = _with_row_index(points, ["y", "x"], "rank")
    grid = materialize(ranked.withColumn("row", expr(f"rank DIV {STRIP_POINTS}")))
    within_rows = _count_inversions_within_strips(
        grid.withColumn("x", col("column")), "row"
    )
    cells = _with_row_index(_sum_weights(grid, "column", "row"), ["column", "row"], "x")
    between_cells = _count_inversions(materialize(cells.withColumnRenamed("row", "y")))
    return within_columns + within_rows + between_cells


def _count_inversions_within_strips(points: DataFrame, strip_col: str) -> int:
    grouped = points.select(strip_col, "x", "y", "left", "right").groupBy(strip_col)
    return (
        grouped.applyInArrow(_count_strip_inversions, "pairs bigint")
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _count_strip_inversions(points: pa.Table) -> pa.Table:
    """Count each inversion at the most significant bit where its two `y` ranks differ."""
    points = points.sort_by([("x", "ascending"), ("y", "ascending")])
    _, ranks = np.unique(points["y"].to_numpy(), return_inverse=True)
    left = points["left"].to_numpy()
    right = points["right"].to_numpy()
    inversions = 0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        prefixes = ranks >> bit + 1
        is_set = ranks >> bit & 1
        cum_weights = np.cumsum(left * is_set) - left * is_set
        inversions += int(
            (cum_weights - cum_weights[prefixes.searchsorted(prefixes)])
            @ (right * (1 - is_set))
        )
        order = np.argsort(ranks >> bit, kind="stable")
        ranks = ranks[order]
        left = left[order]
        right = right[order]
    return pa.table({"pairs": [inversions]})


def _with_row_index(points: DataFrame, order: list[str], name: str) -> DataFrame:
    ordered = OrderedGroups.of(points.withColumn("all", lit(0)), ["all"], order)
    return ordered.with_running(**{name: sum_before(lit(1))}).rows().drop("all")


def _sum_weights(points: DataFrame, *keys: str) -> DataFrame:
    return points.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("left", "right")]
    )
