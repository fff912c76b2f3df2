"""Impute missing fees from the other columns using chained regressions.

Fees grow multiplicatively, so all models are fitted on a log scale. For each fee, a first-stage
regression uses only the program's features. A second-stage regression also uses the other fee: its
observed value if available, otherwise its first-stage estimate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    year,
    zeroifnull,
)

from lapsewatch.functions.status import churn_label
from lapsewatch.functions.values import in_open_range
from lapsewatch.model.encoding import FeatureEncoder
from lapsewatch.model.splitting import TEST, TRAIN, UNUSED
from lapsewatch.operators.means import mean_column_name, with_group_means
from lapsewatch.operators.sampling import exact_fraction_filter
from lapsewatch.plans import programs
from lapsewatch.plans.programs import FEE_COLUMNS, HOUSEHOLD_SIZE_COLUMNS
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.scratch import materialize

MISSING = "missing"

# Just enough regularization to keep collinear features from making the normal equations singular.
_RIDGE_PENALTY = 1e-6


class FeeEstimates(NamedTuple):
    """Observed and estimated `fees`, and per-fee test `errors` for the model and the group mean."""

    fees: DataFrame
    errors: DataFrame


def predict_fees(
    export: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    test_fraction: float = 0.1,
    seed: int = 100,
) -> FeeEstimates:
    """Estimate both fees for every cleaned program and evaluate the estimates on a holdout set.

    Null fees go to the `missing` split and implausible amounts to `unused`. Exactly `test_fraction`
    of each column's remaining fees, rounded up, are held out. Only the rest are used as training
    targets or model inputs.

    Returns:
        A result whose `fees` has one row per `fila` and `columna`, with: the fee (`valor`); its
        `split`; the estimate (`estimado`), clipped to the range of the training fees and null if
        there are none; the training mean for the same number of people and pets (`media_grupo`);
        and the fee with nulls filled by the estimate (`valor_final`).
    """
    df = materialize(_build_fee_features(materialize(programs.clean_export(export))))
    feature_cols = df.drop("fila", *HOUSEHOLD_SIZE_COLUMNS, *FEE_COLUMNS).columns
    for index, fee_col in enumerate(FEE_COLUMNS):
        is_valid = in_open_range(col(fee_col), 0, settings.fee_limit)
        is_test = exact_fraction_filter(
            df.filter(is_valid), ["fila"], test_fraction, seed + index
        )
        split = (
            when(isnull(fee_col), MISSING).when(~is_valid, UNUSED).when(is_test, TEST)
        )
        known = when(is_valid & ~is_test, col(fee_col))
        df = df.withColumns(
            {f"split_{fee_col}": split.otherwise(TRAIN), f"known_{fee_col}": known}
        )

    known_fee_cols = [f"known_{fee_col}" for fee_col in FEE_COLUMNS]
    first_stage = {
        known: _fit_log_fee_regression(df, known, feature_cols)
        for known in known_fee_cols
    }
    fee_structs = []
    for fee_col, known, other in zip(
        FEE_COLUMNS, known_fee_cols, reversed(known_fee_cols)
    ):
        df = df.withColumn(f"log_{other}", coalesce(log(other), first_stage[other]))
        second_stage = _fit_log_fee_regression(
            df.filter(isnotnull(other)), known, [*feature_cols, f"log_{other}"]
        )
        fields = {
            "columna": lit(fee_col),
            "valor": col(fee_col),
            "split": col(f"split_{fee_col}"),
            "estimado": exp(coalesce(second_stage, first_stage[known])),
            "media_grupo": col(mean_column_name(known)),
        }
        fee_structs.append(
            struct(*[value.alias(name) for name, value in fields.items()])
        )

    with_means = with_group_means(df, HOUSEHOLD_SIZE_COLUMNS, known_fee_cols)
    fees = with_means.select("fila", inline(array(*fee_structs)))
    fees = materialize(fees.withColumn("valor_final", coalesce("valor", "estimado")))
    return FeeEstimates(fees, _compute_test_errors(fees))


def _build_fee_features(cleaned: DataFrame) -> DataFrame:
    """Select the row ID, household size and fees, and derive the numeric regression features."""
    years = when(col("dias") >= 0, col("dias") / 365.25)
    return programs.with_days_held(cleaned).select(
        "fila",
        *HOUSEHOLD_SIZE_COLUMNS,
        *FEE_COLUMNS,
        log1p("q_personas").alias("people"),
        log1p("q_mascotas").alias("pets"),
        when(in_open_range(col("edad"), 0, 130), col("edad")).alias("age"),
        churn_label("estado").alias("cancelled"),
        year("fecha_solicitud").alias("first_year"),
        year("fecha_fin").alias("last_year"),
        years.alias("years"),
        floor(years).alias("anniversaries"),
        sqrt(years).alias("root_of_years"),
    )


def _fit_log_fee_regression(
    df: DataFrame, fee_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a regression on the non-null fees and return the predicted log fee as a column.

    Predictions are clipped to the training range, and are null if there are no training rows.
    """
    training = df.filter(isnotnull(fee_col)).select(
        log(fee_col).alias("target"), *feature_cols
    )
    min_target, max_target = training.agg(F.min("target"), F.max("target")).first()
    if min_target == max_target:
        return lit(min_target).cast("double")
    encoder = FeatureEncoder.fit(training, feature_cols)
    estimator = LinearRegression(
        featuresCol="vector", labelCol="target", regParam=_RIDGE_PENALTY
    )
    model = estimator.setSolver("normal").fit(encoder.with_vector(training))
    z_scores = [encoder.scaling.z_score(name) for name in feature_cols]
    inputs = [
        *map(zeroifnull, z_scores),
        *[z.isNull().cast("double") for z in z_scores],
    ]
    terms = [
        weight * x for weight, x in zip(model.coefficients.toArray().tolist(), inputs)
    ]
    return greatest(
        least(sum(terms, lit(model.intercept)), lit(max_target)), lit(min_target)
    )


def _compute_test_errors(fees: DataFrame) -> DataFrame:
    """Summarize absolute error by `columna` and `predictor` on test fees that have a group mean."""
    test = fees.filter((col("split") == TEST) & isnotnull("media_grupo"))
    predictors = ["estimado", "media_grupo"]
    predictions = test.unpivot(["columna", "valor"], predictors, "predictor", "guess")
    error = F.abs(col("guess") - col("valor"))
    return predictions.groupBy("columna", "predictor").agg(
        count("*").alias("test_rows"),
        percentile_approx(error, 0.5).alias("median_error"),
        avg(error).alias("mean_error"),
    )
