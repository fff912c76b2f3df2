"""Feature screening for association with churn and collinearity, using classical linear methods."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from lapsewatch.functions.status import churn_label
from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.model.encoding import Scaling
from lapsewatch.model.splitting import ClassSizes, labelled
from lapsewatch.operators.reshape import unpivot_columns, create_small_dataframe
from lapsewatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def chi_square(
    features: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    significance: float = 0.05,
) -> DataFrame:
    """Compute Pearson's chi-square test and Cramer's V of each categorical feature against the label.

    The contingency tables stay distributed; only one statistic per column is collected.
    """
    labelled_df = labelled(features)
    class_sizes = ClassSizes.of(labelled_df)
    contingency_df = (
        unpivot_columns(labelled_df, columns, keep=["label"])
        .groupBy("feature", fill_missing_category("value"))
        .agg(count("*").alias("rows"), F.sum("label").alias("inactive"))
    )
    # With a binary label, both cells of a category deviate equally from their expected counts.
    churn_rate = class_sizes.inactive / max(sum(class_sizes), 1)
    residual = col("inactive") - col("rows") * churn_rate
    chi2_term = try_divide(
        residual * residual, col("rows") * (churn_rate * (1 - churn_rate))
    )
    totals_df = contingency_df.groupBy("feature").agg(
        count("*"), zeroifnull(F.sum(chi2_term))
    )
    statistics = {
        feature: (num_categories, chi2)
        for feature, num_categories, chi2 in totals_df.collect()
    }

    results = []
    for feature in columns:
        num_categories, chi2 = statistics.get(feature, (0, 0.0))
        dof = num_categories - 1 if all(class_sizes) else 0
        chi2 = chi2 if dof else 0.0
        cramers_v = math.sqrt(chi2 / sum(class_sizes)) if num_categories else None
        is_significant = dof > 0 and chi_square_p_value(chi2, dof) < significance
        results.append((feature, num_categories, chi2, dof, cramers_v, is_significant))
    return create_small_dataframe(
        features.sparkSession,
        results,
        "feature string, categorias bigint, chi2 double, dof bigint, cramers_v double, "
        "significativa boolean",
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability, using the incomplete gamma series."""
    shape, half_statistic = dof / 2, statistic / 2
    if half_statistic <= 0:
        return 1.0
    term = math.exp(
        shape * math.log(half_statistic) - half_statistic - math.lgamma(shape + 1)
    )
    if term < 1e-300:
        return float(half_statistic < shape)
    cdf = 0.0
    while term > cdf * 1e-16:
        cdf += term
        shape += 1
        term *= half_statistic / shape
    return max(1 - cdf, 0.0)


def t_test(features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Compute Student's pooled-variance t per numeric feature (inactive mean minus active mean)."""
    labelled_df = features.withColumn("label", churn_label("estado"))
    counts, means, sums_of_squares = [], [], []
    for label in (0, 1):
        value = when(col("label") == label, nan_as_null("value"))
        has_variance = F.min(value) < F.max(value)
        counts.append(count(value))
        means.append(avg(value))
        sums_of_squares.append(
            when(has_variance, var_pop(value) * count(value)).otherwise(0)
        )

    pooled_var = try_divide(
        sums_of_squares[0] + sums_of_squares[1], counts[0] + counts[1] - 2
    )
    std_error = sqrt(
        try_divide(pooled_var, counts[0]) + try_divide(pooled_var, counts[1])
    )
    return (
        unpivot_columns(labelled_df, columns, keep=["label"])
        .groupBy("feature")
        .agg(
            counts[0].alias("n_activo"),
            counts[1].alias("n_inactivo"),
            means[0].alias("mean_activo"),
            means[1].alias("mean_inactivo"),
            try_divide(means[1] - means[0], std_error).alias("t"),
        )
    )


def logistic_coefficients(
    features: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Return the intercept and each feature's effect on churn log-odds per standard deviation.

    The fit minimizes the mean logistic loss plus `l2_penalty` times the sum of squared
    coefficients. Missing values are imputed with the column mean.
    """
    labelled_df = labelled(features)
    ClassSizes.of(labelled_df).require_both()
    # Double regParam because MLlib halves the L2 penalty.
    estimator = LogisticRegression(
        featuresCol="vector",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = estimator.fit(_with_standardized_vector(labelled_df, columns))
    terms = [*zip(columns, model.coefficients.toArray().tolist(), strict=True)]
    return create_small_dataframe(
        features.sparkSession,
        [*terms, ("intercept", model.intercept)],
        "term string, coefficient double",
    )


def principal_components(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Run PCA on the standardized numeric features to measure their redundancy.

    Returns one row per component and feature, with the loading in `carga`. `componente` is numbered
    from 1 by descending explained variance ratio (`varianza`). Each component's sign is chosen so
    that its largest-magnitude loading is positive.
    """
    vectors_df = _with_standardized_vector(features, columns)
    model = PCA(k=len(columns), inputCol="vector").fit(vectors_df)
    rows = []
    for index, loadings in enumerate(model.pc.toArray().T.tolist()):
        variance_ratio = float(model.explainedVariance[index])
        sign = math.copysign(1, max(loadings, key=abs))
        for feature, loading in zip(columns, loadings, strict=True):
            rows.append((index + 1, variance_ratio, feature, sign * loading))
    return create_small_dataframe(
        features.sparkSession,
        rows,
        "componente int, varianza double, feature string, carga double",
    )


def _with_standardized_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    scaled_df = Scaling.fit(df, columns).scale(df).fillna(0.0, list(columns))
    return scaled_df.withColumn("vector", array_to_vector(array(*columns)))
