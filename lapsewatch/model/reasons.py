"""Predict a program's cancellation reason, conditional on it being cancelled."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from lapsewatch.functions.shares import to_exact_fraction
from lapsewatch.functions.status import detail
from lapsewatch.model.encoding import FeatureEncoder
from lapsewatch.model.splitting import TEST, TRAIN, labelled
from lapsewatch.model.training import build_training_matrix
from lapsewatch.operators.categories import POOLED_CATEGORY, frequent_values
from lapsewatch.operators.sampling import exact_sample_filter, random_draw
from lapsewatch.schemas import LEAK_FREE_FEATURES, require_columns
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.scratch import materialize

SCORE = "score"
FOREST_SETTINGS = ModelSettings(features=LEAK_FREE_FEATURES, trees=50, max_depth=6)

# Probabilities come from a leaf's class frequencies, which are unreliable with too few rows.
_MIN_ROWS_PER_LEAF = 10


class ReasonForecast(NamedTuple):
    """The result of `predict_reasons`.

    Attributes:
        chances: One row per labelled row and reason, with the input columns, `split`, the reason
            (`motivo`) and its `probability`.
        accuracy: One row with `test_rows`, the model's top-1 test `accuracy`, and the `baseline`
            accuracy of always predicting the most frequent training reason.
    """

    chances: DataFrame
    accuracy: DataFrame


def predict_reasons(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = FOREST_SETTINGS,
    min_frequency: float = 0.01,
) -> ReasonForecast:
    """Fit a random forest on the reasons of the cancelled rows and score all labelled rows.

    The reason is the detail part of the status. Missing reasons, and those whose share of cancelled
    rows is below `min_frequency`, are pooled into one category. If there are no training rows, all
    reasons get equal probability.
    """
    require_columns(
        features, [*row_key, "estado_actual", *settings.features], "the feature table"
    )
    df = _with_reason(labelled(features), min_frequency)
    cancelled = df.filter(isnotnull("reason"))
    reason_counts = dict(cancelled.groupBy("reason").count().collect())
    num_cancelled = sum(reason_counts.values())
    test_size = math.ceil(num_cancelled * to_exact_fraction(settings.test_share))
    draw = random_draw(row_key, settings.split_seed)
    is_test = exact_sample_filter(cancelled, draw, test_size, num_cancelled)
    split = when(isnull("reason"), SCORE).when(is_test, TEST).otherwise(TRAIN)
    reasons = lit(sorted(reason_counts)).cast("array<string>")
    label_index = array_position(reasons, col("reason")) - 1
    df = df.withColumns({"split": split, "label": label_index})

    training = df.filter(col("split") == TRAIN)
    if test_size < num_cancelled:
        scored = materialize(
            _with_reason_probabilities(df, training, row_key, settings)
        )
    else:
        scored = df.withColumn(
            "chances", transform(reasons, lambda _: 1 / size(reasons))
        )

    training_counts = training.groupBy("reason").count()
    (majority_reason,) = training_counts.agg(
        min_by("reason", struct(-col("count"), "reason"))
    ).first()
    predicted_label = array_position("chances", array_max("chances")) - 1
    accuracy = scored.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg((col("label") == predicted_label).cast("int")).alias("accuracy"),
        avg((col("reason") == majority_reason).cast("int")).alias("baseline"),
    )
    by_reason = scored.select("*", posexplode(reasons).alias("number", "motivo"))
    probability = zeroifnull(get("chances", col("number"))).alias("probability")
    return ReasonForecast(
        by_reason.select(*features.columns, "split", "motivo", probability), accuracy
    )


def _with_reason(df: DataFrame, min_frequency: float) -> DataFrame:
    """Add `reason`, pooling rare and missing values. It is null only for active rows."""
    is_cancelled = col("label") == 1
    raw_reason = detail("estado_actual")
    cancelled = df.filter(is_cancelled).select(raw_reason.alias("reason"))
    frequent = list(
        filter(None, frequent_values(cancelled, ["reason"], min_frequency)["reason"])
    )
    pooled = when(raw_reason.isin(frequent), raw_reason).otherwise(POOLED_CATEGORY)
    return df.withColumn("reason", when(is_cancelled, pooled))


def _with_reason_probabilities(
    df: DataFrame, training: DataFrame, row_key: Sequence[str], settings: ModelSettings
) -> DataFrame:
    encoder = FeatureEncoder.fit(training, settings.features)
    forest = RandomForestClassifier(
        featuresCol="vector",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        seed=settings.fit_seed,
    ).fit(build_training_matrix(training, row_key, encoder, settings.partitions))
    scored = forest.transform(encoder.with_vector(df))
    return scored.select(*df.columns, vector_to_array("probability").alias("chances"))
