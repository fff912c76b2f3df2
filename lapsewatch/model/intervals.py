"""Bootstrap confidence intervals for test metrics and for the difference between two predictors.

Rows of the same program are correlated, so whole programs are resampled (a cluster bootstrap). A
row with a null code is its own cluster. Both predictors are evaluated on the same resamples, which
gives a paired interval for their difference.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewatch.model.metrics import (
    CONFUSION_CELLS,
    scores_from_counts,
    with_baseline_prediction,
)
from lapsewatch.operators.bootstrap import (
    OBSERVED_RESAMPLE_ID,
    percentile_intervals,
    resampled_totals,
)
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ordered import OrderedGroups, sum_after, sum_before
from lapsewatch.plans.programs import CODE
from lapsewatch.storage.scratch import materialize

DIFFERENCE = "difference"

_METRIC_STRUCT = "struct<metric: string, predictor: string, value: double>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for bootstrap resampling.

    With 2,000 resamples, the Monte Carlo error of a 95% interval's bounds is about 1.5% of its
    width.
    """

    resamples: int = 2_000
    confidence: float = 0.95
    seed: int = 0


def metric_intervals(
    test: DataFrame,
    row_key: Sequence[str],
    predictors: tuple[str, str],
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute recall, F1 and AUC intervals for two binary predictors and their difference.

    Args:
        test: A materialized DataFrame with the program code, `label` and the `predictors`.
        row_key: The columns that identify a row.
        predictors: The two 0/1 prediction columns. The difference is the first minus the second.
        settings: Bootstrap settings. Resamples that lack either class are excluded.

    Returns:
        One row per `metric` and `predictor`, with `test_rows`, the point estimate (`valor`) and
        the interval bounds (`inferior`, `superior`).
    """
    counts = {
        f"{name}_{cell}": count_if((col("label") == label) & (col(name) == prediction))
        for name, (cell, (label, prediction)) in product(
            predictors, CONFUSION_CELLS.items()
        )
    }
    scores = {
        name: scores_from_counts(*[col(f"{name}_{cell}") for cell in CONFUSION_CELLS])
        for name in predictors
    }
    return _bootstrap_intervals(test, row_key, counts, scores, settings)


def model_vs_baseline_intervals(
    scored: DataFrame,
    row_key: Sequence[str],
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute `metric_intervals` on scored test rows for the `model` and the baseline `rule`."""
    with_baseline = with_baseline_prediction(
        scored.withColumnRenamed("prediction", "model")
    )
    columns = dict.fromkeys([*row_key, CODE, "label", "model"])
    test = materialize(with_baseline.select(*columns, col("prediction").alias("rule")))
    return metric_intervals(test, row_key, ("model", "rule"), settings)


def auc_intervals(
    test: DataFrame,
    row_key: Sequence[str],
    predictors: tuple[str, str],
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Compute intervals for the exact ROC AUC of two probability columns, as in `metric_intervals`.

    AUC is the mean *placement value* of either class: the fraction of the opposite class that a row
    is ranked correctly against. To first order, the change in AUC under resampling is the sum of
    the changes in both means (DeLong, DeLong and Clarke-Pearson, 1988), so the rows only need to be
    ranked once.
    """
    df, aggregations, scores = test, {}, {}
    for label in (0, 1):
        aggregations[f"rows_{label}"] = count_if(col("label") == label)
    negatives, positives = test.agg(*aggregations.values()).first()

    for name in predictors:
        df = lookup_join(df, _count_doubled_wins(test, name), [name], "inner")
        for label in (0, 1):
            wins = when(col("label") == label, col(f"{name}_wins")[label]).otherwise(0)
            aggregations[f"{name}_{label}"] = F.sum(wins)
        doubled_pairs = lit(2.0 * negatives * positives)
        (observed_auc,) = df.agg(
            try_divide(aggregations[f"{name}_1"], doubled_pairs)
        ).first()
        mean_placements = [
            try_divide(f"{name}_{label}", col(f"rows_{label}") * 2 * other_class_size)
            for label, other_class_size in enumerate((positives, negatives))
        ]
        scores[name] = {
            "auc": mean_placements[0] + mean_placements[1] - lit(observed_auc)
        }
    return _bootstrap_intervals(df, row_key, aggregations, scores, settings)


def _count_doubled_wins(test: DataFrame, predictor: str) -> DataFrame:
    """Compute a row's 2 * concordant pairs + ties, for each distinct probability and label."""
    label = col("label")
    counts = test.groupBy(predictor).agg(
        F.sum(1 - label).alias("n0"), F.sum(label).alias("n1")
    )
    ordered = OrderedGroups.of(counts.withColumn("all", lit(0)), ["all"], [predictor])
    ranked = ordered.with_running(below=sum_before("n0"), above=sum_after("n1")).rows()
    return ranked.selectExpr(
        predictor, f"array(2 * above + n1, 2 * below + n0) AS {predictor}_wins"
    )


def _bootstrap_intervals(
    test: DataFrame,
    row_key: Sequence[str],
    aggregations: Mapping[str, Column],
    scores: Mapping[str, Mapping[str, Column]],
    settings: BootstrapSettings,
) -> DataFrame:
    """Resample per-program `aggregations` and compute intervals for `scores` from their totals."""
    programs = test.groupBy(CODE, when(isnull(CODE), struct(*row_key)))
    clusters = programs.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    ).select(*aggregations)
    totals = resampled_totals(clusters, settings.resamples, settings.seed)

    first, second = scores.values()
    differences = {metric: first[metric] - second[metric] for metric in first}
    metric_structs = [
        struct(lit(metric), lit(name), value).cast(_METRIC_STRUCT)
        for name, predictor_scores in {**scores, DIFFERENCE: differences}.items()
        for metric, value in predictor_scores.items()
    ]
    valid_resamples = totals.filter(
        (col("resample") == OBSERVED_RESAMPLE_ID) | first["auc"].isNotNull()
    )
    values = valid_resamples.select("resample", inline(array(*metric_structs)))
    values = values.withColumn("test_rows", lit(test.count()).cast("bigint"))
    return percentile_intervals(
        values, ["metric", "predictor", "test_rows"], settings.confidence
    )
