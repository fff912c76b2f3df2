"""Classification metrics, each derived from counts aggregated in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.shares import rounded_percent
from lapsewatch.functions.status import ACTIVE, INACTIVE
from lapsewatch.functions.values import nan_as_null
from lapsewatch.operators.ordered import OrderedGroups, sum_before

# The (label, prediction) of each confusion matrix cell. Cancellation is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def with_baseline_prediction(features: DataFrame) -> DataFrame:
    """Add the rule-based baseline `prediction`: 1 if more attempts were skipped than succeeded."""
    at_risk = nan_as_null("gestion_no_ejecutada") > nan_as_null("gestion_exitosa")
    return features.withColumn("prediction", when(at_risk, 1).otherwise(0))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Aggregate `label` and `prediction` into one row of `CONFUSION_CELLS` counts."""
    return scored.agg(
        *[
            count_if((col("label") == label) & (col("prediction") == prediction)).alias(
                name
            )
            for name, (label, prediction) in CONFUSION_CELLS.items()
        ]
    )


def scores(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion counts, support-weighted `recall` and `f1`, and `auc`.

    Weighted recall equals accuracy. For hard predictions the area under the ROC curve is the mean
    of the two classes' recalls; it is null if a class is absent.
    """
    return confusion_counts(scored).withColumns(
        scores_from_counts(*map(col, CONFUSION_CELLS))
    )


def scores_from_counts(
    tn: Column, fp: Column, fn: Column, tp: Column
) -> dict[str, Column]:
    """Build the `recall`, `f1` and `auc` expressions used by `scores`, keyed by name."""
    negatives, positives = tn + fp, fn + tp

    def class_f1(correct: Column) -> Column:
        return zeroifnull(try_divide(2 * correct, 2 * correct + fp + fn))

    weighted_f1 = class_f1(tp) * positives + class_f1(tn) * negatives
    return {
        "recall": try_divide(tp + tn, positives + negatives),
        "f1": try_divide(weighted_f1, positives + negatives),
        "auc": (try_divide(tp, positives) + try_divide(tn, negatives)) / 2,
    }


def rounded_scores(scored: DataFrame) -> DataFrame:
    """Round `scores` for run reports, adding percentages for each prediction and recall (`tasa`)."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    total = tn + fp + fn + tp
    return scores(scored).select(
        total.alias("test_rows"),
        *CONFUSION_CELLS,
        *[bround(name, 2).alias(name) for name in ("recall", "f1", "auc")],
        rounded_percent(tn + fn, total).alias("pct_activo"),
        rounded_percent(fp + tp, total).alias("pct_inactivo"),
        rounded_percent(tn + tp, total).alias("tasa"),
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Return prediction count, support, precision and recall per class, even if never predicted."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)

    def build_class_row(
        name: str, correct: Column, predicted: Column, support: Column
    ) -> Column:
        return struct(
            lit(name).alias("clase"),
            predicted.alias("conteo"),
            rounded_percent(predicted, tn + fp + fn + tp).alias("porcentaje"),
            support.alias("soporte"),
            try_divide(correct, predicted).alias("class_precision"),
            try_divide(correct, support).alias("class_recall"),
        )

    class_rows = array(
        build_class_row(ACTIVE, tn, tn + fn, tn + fp),
        build_class_row(INACTIVE, tp, tp + fp, tp + fn),
    )
    return confusion_counts(scored).select(inline(class_rows))


def ranking_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row, cancellation and flagged counts, precision, recall and `auc` for each group.

    Here `auc` is computed exactly from the predicted probabilities: it is the probability that a
    cancelled row ranks above an active row, with ties counting half. Ratios with a zero denominator
    are null.
    """
    label = col("label")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    counts = scored.groupBy(*keys, "probability").agg(
        F.sum(label).alias("positives"),
        F.sum(1 - label).alias("negatives"),
        F.sum("prediction").alias("flags"),
        F.sum(label * col("prediction")).alias("hits"),
    )
    ordered = OrderedGroups.of(counts, keys, ["probability"])
    mann_whitney_u = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    return (
        ordered.with_running(below=sum_before("negatives"))
        .rows()
        .groupBy(*keys)
        .agg(
            (positives + negatives).alias("test_rows"),
            positives.alias("cancelados"),
            F.sum("flags").alias("flagged"),
            try_divide(F.sum("hits"), F.sum("flags")).alias("flag_precision"),
            try_divide(F.sum("hits"), positives).alias("flag_recall"),
            try_divide(mann_whitney_u, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def threshold_curve(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Compute precision and recall at `steps` evenly spaced probability thresholds (`umbral`).

    Also returns the number of rows flagged above each threshold and the cancellations among them.
    Thresholds that no row exceeds are omitted.
    """
    bucket_index = ceil(col("probability") * steps) - 1
    buckets = scored.groupBy(bucket_index.alias("band")).agg(
        count("*").alias("rows"), F.sum("label").alias("positives")
    )
    above_threshold = col("band") >= col("step")
    flagged, tp = (
        F.sum(when(above_threshold, col(name))) for name in ("rows", "positives")
    )
    return (
        buckets.withColumn("step", explode(sequence(lit(0), lit(steps - 1))))
        .groupBy((col("step") / steps).alias("umbral"))
        .agg(
            flagged.alias("flagged"),
            tp.alias("cancelados"),
            (tp / flagged).alias("flag_precision"),
            try_divide(tp, F.sum("positives")).alias("flag_recall"),
        )
        .filter("flagged > 0")
    )
