"""Calibrate probabilities learned on balanced classes to actual cancellation rates.

The holdout set is biased because most cancelled rows are used for training. All means are
therefore weighted to restore the class proportions of the full table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, least, lit, when

from lapsewatch.model.splitting import TRAIN, ClassSizes, row_fold
from lapsewatch.storage.scratch import materialize

CALIBRATION, CHECK = "calibration", "check"

_SEED = 11
# Number of equal-width probability bins whose cancellation rates the regression is fitted to.
_BINS = 50
_RISK_BANDS = 10


class CalibrationResult(NamedTuple):
    """Calibrated rows and a reliability table comparing predicted risk with observed rates.

    Attributes:
        rows: The scored rows with their updated `split`, calibrated `risk`, `tramo` (one of ten
            equal-width risk bands) and that band's means from `reliability`.
        reliability: Row count (`filas`), mean risk (`riesgo_medio`) and observed cancellation
            rate (`tasa_observada`) per `tramo`, computed on the check split.
    """

    rows: DataFrame
    reliability: DataFrame


def calibrate(scored_df: DataFrame, row_key: Sequence[str]) -> CalibrationResult:
    """Fit an isotonic regression on a random half of the holdout set and evaluate it on the rest.

    `scored_df` is a materialized table with `label`, `split` and `probability`. If the calibration
    split is missing a class, `risk` falls back to the uncalibrated probability.
    """
    holdout_split = when(row_fold(row_key, 2, _SEED) == 0, CALIBRATION).otherwise(CHECK)
    df = scored_df.withColumn(
        "split", when(col("split") == TRAIN, TRAIN).otherwise(holdout_split)
    )
    total_sizes = ClassSizes.of(df)
    risk_band = least(floor(_RISK_BANDS * col("risk")), lit(_RISK_BANDS - 1)).cast(
        "int"
    )
    df = _with_calibrated_risk(df, total_sizes).withColumn("tramo", risk_band)

    check_df = df.filter(col("split") == CHECK)
    weight = _class_weight(total_sizes, ClassSizes.of(check_df))
    reliability_df = materialize(
        check_df.groupBy("tramo").agg(
            count("*").alias("filas"),
            _weighted_mean("risk", weight).alias("riesgo_medio"),
            _weighted_mean("label", weight).alias("tasa_observada"),
        )
    )
    band_means_df = broadcast(reliability_df.drop("filas"))
    return CalibrationResult(df.join(band_means_df, "tramo", "left"), reliability_df)


def _with_calibrated_risk(df: DataFrame, total_sizes: ClassSizes) -> DataFrame:
    calibration_df = df.filter(col("split") == CALIBRATION)
    sample_sizes = ClassSizes.of(calibration_df)
    if not all(sample_sizes):
        return df.withColumn("risk", col("probability"))
    weight = _class_weight(total_sizes, sample_sizes)
    bin_midpoint = (
        least(floor(_BINS * col("probability")), lit(_BINS - 1)) + 0.5
    ) / _BINS
    rates_df = calibration_df.groupBy(bin_midpoint.alias("probability")).agg(
        _weighted_mean("label", weight).alias("rate"), F.sum(weight).alias("weight")
    )
    calibrator = IsotonicRegression(
        featuresCol="probability",
        labelCol="rate",
        weightCol="weight",
        predictionCol="risk",
    )
    return calibrator.fit(rates_df).transform(df)


def _class_weight(total_sizes: ClassSizes, sample_sizes: ClassSizes) -> Column:
    active, inactive = (
        total / max(sampled, 1)
        for total, sampled in zip(total_sizes, sample_sizes, strict=True)
    )
    return when(col("label") == 1, inactive).otherwise(active)


def _weighted_mean(column: str, weight: Column) -> Column:
    return F.sum(weight * col(column)) / F.sum(weight)
