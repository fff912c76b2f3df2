"""Training, scoring, persistence and feature importances for the churn classifier."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from lapsewatch.model.boosting import fit_packed
from lapsewatch.model.encoding import (
    FeatureEncoder,
    OrdinalCodes,
    PassthroughEncoder,
    Scaling,
    get_categorical_features,
)
from lapsewatch.model.oversampling import oversample_minority_class
from lapsewatch.model.splitting import (
    TEST,
    TRAIN,
    ClassSizes,
    labelled,
    with_split,
    with_stratified_split,
)
from lapsewatch.model.target_encoding import target_encode_out_of_fold
from lapsewatch.model.tree_arrays import (
    TreeArrays,
    probability,
    load_tree_arrays,
    extract_tree_arrays,
)
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.operators.sampling import random_draw
from lapsewatch.plans.programs import CODE
from lapsewatch.schemas import require_columns
from lapsewatch.settings import OVERSAMPLE, RATES, ModelSettings
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import checkpoint, materialize

# MLlib keeps about 850 bytes per row in memory and scans a whole partition on every pass.
_ROWS_PER_PARTITION = 250_000
# Up to about this size, fit time is dominated by job startup, where MLlib is faster than Python.
MAX_UNPACKED_ROWS = 250_000
# Ensembles with more nodes than this don't fit in the CPU cache, so they score rows in batches.
MAX_ROW_WISE_NODES = 10_000


def boosted_trees(settings: ModelSettings) -> GBTClassifier:
    """Create a gradient-boosted tree estimator from the given settings."""
    return GBTClassifier(
        featuresCol="vector",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        seed=settings.fit_seed,
        checkpointInterval=5,
    )


def build_training_matrix(
    rows: DataFrame, row_key: Sequence[str], encoder: FeatureEncoder, partitions: int
) -> DataFrame:
    """Return each row's `label`, `vector` and `row_hash`, evenly partitioned and checkpointed.

    Estimators sample rows by position, so rows are partitioned and sorted by key to make the model
    independent of input order. With the checkpoint, losing an executor only requires rereading the
    lost partitions. `partitions` is increased if the partitions would otherwise be too large.
    """
    partitions = max(partitions, math.ceil(rows.count() / _ROWS_PER_PARTITION))
    partitioned = encoder.with_vector(rows).repartition(partitions, *row_key)
    return checkpoint(
        _select_matrix_columns(partitioned.sortWithinPartitions(*row_key), row_key)
    )


def _select_matrix_columns(encoded: DataFrame, row_key: Sequence[str]) -> DataFrame:
    return encoded.select("label", "vector", random_draw(row_key, 0).alias("row_hash"))


def fit_classifier(estimator: Estimator, matrix: DataFrame) -> Model:
    """Fit `estimator` on `build_training_matrix` output. GBTs use `fit_packed` for large inputs."""
    if (
        isinstance(estimator, GBTClassifier)
        and (row_count := matrix.count()) > MAX_UNPACKED_ROWS
    ):
        return fit_packed(
            estimator, matrix.withColumn("vector", vector_to_array("vector")), row_count
        )
    return estimator.fit(matrix)


@dataclass(frozen=True)
class ChurnModel:
    """A classifier with its fitted feature encoder and decision threshold.

    For a loaded model, `classifier_folder` is the path the classifier was read from.
    """

    encoder: FeatureEncoder
    classifier: Model
    threshold: float = 0.5
    classifier_folder: str | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn `probability` and a `prediction` that is 1 above the threshold."""
        require_columns(rows, self.encoder.features, "the table to score")
        if self._is_large:
            scored = self.encoder.with_array(rows)
            churn_probability = probability(self.trees, "vector")
        else:
            disabled_outputs = {
                self.classifier.predictionCol: "",
                self.classifier.rawPredictionCol: "",
            }
            scored = self.classifier.transform(
                self.encoder.with_vector(rows), disabled_outputs
            )
            churn_probability = vector_to_array("probability")[1]
        return (
            scored.withColumn("probability", churn_probability)
            .withColumn("prediction", (col("probability") > self.threshold).cast("int"))
            .drop("vector")
        )

    @cached_property
    def trees(self) -> TreeArrays:
        """The array representation of a boosted-tree model."""
        if self.classifier_folder:
            return load_tree_arrays(
                self.classifier, SparkSession.active(), self.classifier_folder
            )
        return extract_tree_arrays(self.classifier, SparkSession.active())

    @property
    def _is_large(self) -> bool:
        is_boosted = isinstance(self.classifier, GBTClassificationModel)
        return is_boosted and self.classifier.totalNumNodes > MAX_ROW_WISE_NODES

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by share of total gain, including their missing-value indicators' gain."""
        gain_by_feature = dict.fromkeys(self.encoder.features, 0.0)
        gains = self.classifier.featureImportances.toArray().tolist()
        for feature, gain in zip(self.encoder.slots, gains, strict=True):
            gain_by_feature[feature] += gain
        ranked = sorted(gain_by_feature.items(), key=lambda item: (-item[1], item[0]))
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, puesto int"
        )

    def save(self, output: Output) -> None:
        """Atomically commit this boosted-tree model as the current version in `output`."""
        with output.commit() as folder:
            self.write(folder)

    def write(self, folder: str) -> None:
        """Write the encoder, classifier and threshold to the folder of an in-progress commit."""
        self.encoder.save(folder)
        self.classifier.save(f"{folder}/trees")
        spark = self.encoder.codes.values.sparkSession
        threshold_df = create_small_dataframe(
            spark, [(self.threshold,)], "threshold double"
        )
        threshold_df.write.parquet(f"{folder}/threshold")

    @classmethod
    def load(cls, output: Output) -> "ChurnModel":
        """Load the latest model saved in `output`."""
        folder = output.current()
        classifier = GBTClassificationModel.load(f"{folder}/trees")
        (threshold,) = output.spark.read.parquet(f"{folder}/threshold").first()
        return cls(
            FeatureEncoder.load(output.spark, folder),
            classifier,
            threshold,
            f"{folder}/trees",
        )


@dataclass(frozen=True)
class Holdout:
    """Labelled rows with a train/test `split` column, and the encoder fitted for that split."""

    rows: DataFrame
    encoder: FeatureEncoder

    @classmethod
    def of(
        cls, features: DataFrame, row_key: Sequence[str], settings: ModelSettings
    ) -> "Holdout":
        """Balance and split `features`. Fit ordinal codes on all rows, scaling on training rows."""
        require_columns(
            features, [*row_key, "estado", *settings.features], "the feature table"
        )
        split_fn = (
            with_stratified_split if settings.balance == OVERSAMPLE else with_split
        )
        split_df = split_fn(labelled(features), row_key, settings)
        train_df = split_df.filter(col("split") == TRAIN)
        ClassSizes.of(train_df).require_both()
        codes = OrdinalCodes.fit(
            features, get_categorical_features(features, settings.features)
        )
        return cls(split_df, FeatureEncoder.fit(train_df, settings.features, codes))

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(col("split") == TEST)


def fit_trees(
    train_df: DataFrame,
    row_key: Sequence[str],
    encoder: FeatureEncoder,
    settings: ModelSettings,
) -> ChurnModel:
    """Fit boosted trees on all of the given labelled rows."""
    estimator = boosted_trees(settings)
    if (row_count := train_df.count()) > MAX_UNPACKED_ROWS:
        # Packed rows are sampled by key, so no repartition, sort or checkpoint is needed first.
        matrix = _select_matrix_columns(encoder.with_array(train_df), row_key)
        classifier = fit_packed(estimator, matrix, row_count)
    else:
        classifier = estimator.fit(
            build_training_matrix(train_df, row_key, encoder, settings.partitions)
        )
    return ChurnModel(encoder, classifier, settings.threshold)


def training_key(row_key: Sequence[str], settings: ModelSettings) -> list[str]:
    """Return the key columns for training rows. Target encoding also needs the program code."""
    return list(
        dict.fromkeys([*row_key, CODE] if settings.encoding == RATES else row_key)
    )


def fit_target_encoded_trees(
    train_df: DataFrame, row_key: Sequence[str], settings: ModelSettings
) -> ChurnModel:
    """Run `fit_trees` with each category target-encoded as its churn rate in `train_df`.

    Training uses out-of-fold rates that exclude the row's own program; scoring uses rates from all
    rows. Synthetic rows are grouped with their source row's program and don't contribute to rates.
    """
    categorical_cols = get_categorical_features(train_df, settings.features)
    if not categorical_cols:
        encoder = FeatureEncoder.fit(train_df, settings.features)
        return fit_trees(train_df, row_key, encoder, settings)
    program_key = coalesce(
        CODE, xxhash64(*[name for name in row_key if name != "numero"])
    )
    is_original = col("numero") == 0 if "numero" in row_key else lit(True)
    target = when(is_original, col("label"))
    keyed = train_df.withColumn("_key", struct(*row_key))
    keep_cols = [
        "_key",
        "label",
        *[name for name in settings.features if name not in categorical_cols],
    ]
    encoded, rates = target_encode_out_of_fold(
        keyed, program_key, target, categorical_cols, keep_cols
    )

    encoded = materialize(encoded)
    scaling = Scaling.fit(encoded, settings.features).rounded()
    model = fit_trees(
        encoded,
        ["_key"],
        FeatureEncoder(PassthroughEncoder(categorical_cols), scaling),
        settings,
    )
    return replace(model, encoder=FeatureEncoder(rates.as_codes(), scaling))


def train(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = ModelSettings(),
) -> tuple[ChurnModel, Holdout]:
    """Fit boosted trees on the balanced training rows of a feature table.

    Balancing, splitting and encoding each scan `features`, so it should be materialized.

    Raises:
        ClassBalanceError: A class is missing or too small for the configured balancing.
    """
    holdout = Holdout.of(features, row_key, settings)
    train_df = holdout.training
    row_key = training_key(row_key, settings)
    require_columns(train_df, row_key, "the feature table")
    if settings.balance == OVERSAMPLE:
        train_df = materialize(oversample_minority_class(train_df, row_key, settings))
        row_key = [*row_key, "numero"]
    if settings.encoding == RATES:
        return fit_target_encoded_trees(train_df, row_key, settings), holdout
    return fit_trees(train_df, row_key, holdout.encoder, settings), holdout
