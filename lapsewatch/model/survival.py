"""Remaining tenure of active programs, estimated by Weibull regression on right-censored data.

A cancelled program's tenure is an observed event time; an active program's is right-censored. The
survival function at t days is exp(-(t / L) ^ shape), where ln L is linear in the covariates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    explode,
    expm1,
    isnull,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.values import nan_as_null, parse_number
from lapsewatch.model.encoding import Scaling
from lapsewatch.model.splitting import (
    TEST,
    TRAIN,
    ClassBalanceError,
    labelled,
    with_program_split,
)
from lapsewatch.operators.concordance import compute_concordance
from lapsewatch.operators.dedup import first_per_key
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.scratch import materialize

COVARIATES = (
    "edad",
    "dia_pago_cuota",
    "prom_perc_desc",
    "promedio_edad_inscritos",
    "q_personas",
    "q_mascotas",
    "tasa_no_ejecutada",
)
DAYS_PER_MONTH = 365.25 / 12


def build_survival_data(features: DataFrame) -> DataFrame:
    """Return the active and cancelled rows that have a positive tenure, with their `COVARIATES`."""
    skipped = col("gestion_no_ejecutada")
    succeeded = col("gestion_exitosa")
    covariate_exprs = {
        name: parse_number(col(name)) for name in ("q_personas", "q_mascotas")
    }
    covariate_exprs["tasa_no_ejecutada"] = try_divide(skipped, skipped + succeeded)
    return (
        labelled(features)
        .filter(nan_as_null("duracion") > 0)
        .withColumns(covariate_exprs)
    )


@dataclass(frozen=True)
class WeibullModel:
    """A Weibull AFT model: `shape`, and ln L as `intercept` plus `weights` on covariate z-scores."""

    shape: float
    intercept: float
    weights: Sequence[float]
    scaling: Scaling

    @classmethod
    def fit(
        cls, df: DataFrame, covariates: Sequence[str] = COVARIATES
    ) -> "WeibullModel":
        """Fit to `duracion` and `label` by maximum likelihood, without regularization or balancing.

        Missing values are imputed with the mean. Constant or all-null covariates get zero weight.

        Raises:
            ClassBalanceError: No program has cancelled.
        """
        num_cancelled, mean_tenure = df.agg(F.sum("label"), avg("duracion")).first()
        if not num_cancelled:
            raise ClassBalanceError(
                "a tenure model needs at least one cancelled program"
            )
        scaling = Scaling.fit(df, covariates)
        # Rescale so that the optimizer starts near the optimum and its exponentials can't overflow.
        train_df = (
            scaling.scale(df)
            .fillna(0.0, covariates)
            .select(
                array_to_vector(array(*covariates)).alias("features"),
                (col("duracion") / mean_tenure).alias("time"),
                col("label").cast("double").alias("ended"),
            )
        )
        estimator = AFTSurvivalRegression(
            labelCol="time", censorCol="ended", maxIter=500, tol=1e-12
        )
        aft_model = estimator.fit(train_df)
        intercept = aft_model.intercept + math.log(mean_tenure)
        return cls(
            1 / aft_model.scale,
            intercept,
            aft_model.coefficients.toArray().tolist(),
            scaling,
        )

    def forecast(self, df: DataFrame, horizon_days: int = 365) -> DataFrame:
        """Add forecast columns, conditional on each program having survived `duracion` days.

        The columns are `forma`, the shape parameter; `dias_restantes`, the median remaining tenure;
        and `riesgo_<horizon_days>`, the probability of cancelling within the horizon.
        """
        tenure = col("duracion")
        cumulative_hazard = self._hazard_so_far()
        median_remaining = tenure * expm1(
            log1p(try_divide(lit(math.log(2)), cumulative_hazard)) / self.shape
        )
        forecast_exprs = {
            "dias_restantes": median_remaining,
            f"riesgo_{horizon_days}": self._risk(horizon_days),
        }
        return df.withColumns({"forma": lit(self.shape), **forecast_exprs})

    def income(self, df: DataFrame, months: int = 36) -> DataFrame:
        """Forecast monthly fee revenue from the active programs in `df`.

        Programs are deduplicated by code, keeping the first `fila`, and are assumed to keep paying
        their last fee. Each row with a null code is a separate program. A missing fee counts as 0.

        Returns:
            One row per `mes`, starting at 1, with the expected programs active at month end
            (`programas`), their expected fees (`cuotas`) and the standard deviation of those fees
            (`desviacion`). The standard deviation assumes a correct model and independent
            cancellations, so it is a lower bound on the uncertainty.
        """
        programs_df = df.select(
            struct(CODE, when(isnull(CODE), col("fila"))).alias("program"),
            *dict.fromkeys(
                ["fila", "duracion", "valor_ultima_cuota", *self.scaling.moments]
            ),
        )
        month = explode(sequence(lit(1), lit(months)))
        program_months_df = first_per_key(
            programs_df, ["program"], ["fila"]
        ).withColumn("mes", month)
        risk = col("risk")
        fee = zeroifnull(nan_as_null("valor_ultima_cuota"))
        risk_df = program_months_df.withColumn(
            "risk", self._risk(col("mes") * DAYS_PER_MONTH)
        )
        return risk_df.groupBy("mes").agg(
            F.sum(1 - risk).alias("programas"),
            F.sum(fee * (1 - risk)).alias("cuotas"),
            sqrt(F.sum(fee * fee * risk * (1 - risk))).alias("desviacion"),
        )

    def effects(self, spark: SparkSession) -> DataFrame:
        """Return each covariate's `mean` and `time_ratio`, the tenure multiplier per unit increase."""
        rows = [
            (name, mean, math.exp(weight / (stddev or 1)))
            for weight, (name, (mean, stddev)) in zip(
                self.weights, self.scaling.moments.items()
            )
        ]
        return create_small_dataframe(
            spark, rows, "covariate string, mean double, time_ratio double"
        )

    def log_scale(self) -> Column:
        """Return the linear predictor ln L. Lower values mean an earlier expected cancellation."""
        terms = [
            weight * zeroifnull(self.scaling.z_score(name))
            for weight, name in zip(self.weights, self.scaling.moments, strict=True)
        ]
        return sum(terms, lit(self.intercept))

    def _hazard_so_far(self) -> Column:
        """Return the current cumulative hazard. Forecasts are relative to it to preserve precision."""
        return exp(self.shape * (log("duracion") - self.log_scale()))

    def _risk(self, horizon_days: Column | int) -> Column:
        hazard_growth = expm1(self.shape * log1p(horizon_days / col("duracion")))
        return -expm1(-self._hazard_so_far() * hazard_growth)


def held_out_concordance(
    df: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Split `build_survival_data` output by program, fit a model and compute its test C-index.

    Returns:
        One row for the held-out programs, with the fields of `ConcordanceCounts` and its `c_index`.
    """
    df = materialize(with_program_split(df, settings))
    model = WeibullModel.fit(df.filter(col("split") == TRAIN))
    test_df = df.filter(col("split") == TEST)
    counts = compute_concordance(
        test_df, col("duracion"), col("label") == 1, -model.log_scale()
    )
    schema = "comparable bigint, concordant bigint, tied bigint, c_index double"
    return create_small_dataframe(df.sparkSession, [(*counts, counts.c_index)], schema)
