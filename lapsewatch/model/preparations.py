"""Compare oversampling and target encoding against the default preprocessing."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.model.encoding import FeatureEncoder, get_categorical_features
from lapsewatch.model.metrics import ranking_scores
from lapsewatch.model.oversampling import oversample
from lapsewatch.model.selection import STUDY_SETTINGS
from lapsewatch.model.splitting import (
    TEST,
    undersampling_filter,
    labelled,
    with_stratified_split,
)
from lapsewatch.model.target_encoding import encode_out_of_fold
from lapsewatch.model.training import fit_trees
from lapsewatch.session import run_concurrently
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.scratch import materialize


def compare_preprocessing(
    features: DataFrame, settings: ModelSettings = STUDY_SETTINGS
) -> DataFrame:
    """Fit boosted trees per preprocessing strategy (`preparation`) and return `ranking_scores`.

    `undersampled` drops active rows and ordinal-encodes categorical features, as a regular run
    does. `oversampled` adds synthetic rows instead, and `target_encoded` replaces ordinal encoding
    with target encoding. All use the same train/test split, and the test set preserves the input's
    class distribution.
    """
    df = with_stratified_split(labelled(features), ["fila"], settings)
    is_test = col("split") == TEST
    is_sampled = undersampling_filter(
        df.filter(~is_test), ["fila"], settings.balance_seed
    )

    def fit_and_score(
        name: str, training: DataFrame, test: DataFrame, *extra_keys: str
    ) -> DataFrame:
        encoder = FeatureEncoder.fit(training, settings.features)
        scored = fit_trees(training, ["fila", *extra_keys], encoder, settings).score(
            test
        )
        return scored.select(
            lit(name).alias("preparation"), "label", "probability", "prediction"
        )

    def run_undersampling() -> DataFrame:
        return fit_and_score(
            "undersampled", df.filter(~is_test & is_sampled), df.filter(is_test)
        )

    def run_oversampling() -> DataFrame:
        augmented = materialize(oversample(features, settings))
        return fit_and_score(
            "oversampled",
            augmented.filter(~is_test),
            augmented.filter(is_test),
            "numero",
        )

    def run_target_encoding() -> DataFrame:
        categorical_cols = get_categorical_features(features, settings.features)
        numeric_cols = [
            name for name in settings.features if name not in categorical_cols
        ]
        training, target_encoder = encode_out_of_fold(
            df.filter(~is_test), categorical_cols, keep=numeric_cols
        )
        test = target_encoder.encode(
            df.filter(is_test), ["fila", "label", *numeric_cols]
        )
        return fit_and_score(
            "target_encoded", materialize(training.filter(is_sampled)), test
        )

    scored = run_concurrently(
        features.sparkSession,
        [run_undersampling, run_oversampling, run_target_encoding],
    )
    return ranking_scores(
        materialize(reduce(DataFrame.unionByName, scored)), ["preparation"]
    )
