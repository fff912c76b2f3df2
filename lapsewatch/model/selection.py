"""Model validation, hyperparameter tuning and model comparison.

Experiments that fit many models use smaller ensembles than the production run and fit
them concurrently. Each individual fit is distributed.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lapsewatch.functions.shares import to_exact_fraction
from lapsewatch.model import intervals, metrics
from lapsewatch.model.encoding import FeatureEncoder
from lapsewatch.model.splitting import (
    TEST,
    TRAIN,
    UNUSED,
    ClassSizes,
    undersampling_filter,
    labelled,
    program_fold,
    row_fold,
)
from lapsewatch.model.training import (
    ChurnModel,
    Holdout,
    boosted_trees,
    fit_classifier,
    fit_trees,
    train,
    build_training_matrix,
)
from lapsewatch.operators.reshape import create_small_dataframe, ensure_parallelism
from lapsewatch.plans.point_in_time import (
    BILLING_FEATURES,
    compute_cutoff_date,
    billing_features,
)
from lapsewatch.plans.programs import CODE
from lapsewatch.session import run_concurrently
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.scratch import materialize, new_scratch_path

STUDY_SETTINGS = ModelSettings(trees=30, max_depth=4)
TUNING_SETTINGS = ModelSettings(trees=20)
BACKTEST_SETTINGS = replace(STUDY_SETTINGS, features=BILLING_FEATURES)

_FOLD_SEED = 7
_HIDDEN_UNITS = 8


def cross_validate(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = STUDY_SETTINGS,
    num_folds: int = 5,
) -> DataFrame:
    """Return the labelled rows with their `fold` and out-of-fold scores, grouping folds by program."""
    labelled_df = labelled(features).withColumn(
        "fold", program_fold(row_key, num_folds, _FOLD_SEED)
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return _fit_on_subset(
            labelled_df.filter(~is_held_out), row_key, settings
        ).score(labelled_df.filter(is_held_out))

    scored_dfs = run_concurrently(
        labelled_df.sparkSession,
        [partial(score_fold, fold) for fold in range(num_folds)],
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def score_without_leakage(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = STUDY_SETTINGS,
) -> DataFrame:
    """Add a `split` by program and score the labelled rows with a model that excludes tenure.

    The default holdout has two sources of leakage: tenure is truncated by the cancellation being
    predicted, and a program with several rows can appear in both the training and test sets.
    """
    test_fraction = to_exact_fraction(settings.test_share)
    is_held_out = (
        program_fold(row_key, test_fraction.denominator, settings.split_seed)
        < test_fraction.numerator
    )
    split_df = labelled(features).withColumn(
        "split", when(is_held_out, TEST).otherwise(TRAIN)
    )
    leak_free_settings = replace(
        settings, features=tuple(f for f in settings.features if f != "duracion")
    )
    return _fit_on_subset(
        split_df.filter(~is_held_out), row_key, leak_free_settings
    ).score(split_df)


def feature_lift(
    features: DataFrame,
    row_key: Sequence[str],
    candidate_features: Sequence[str],
    settings: ModelSettings = STUDY_SETTINGS,
) -> DataFrame:
    """Return `metrics.ranking_scores` for the leak-free model with and without `candidate_features`.

    The `extended` column distinguishes the two rows. Both models use the same train/test split.
    """
    scored_df = _score_plain_and_extended(
        features, row_key, candidate_features, settings
    )
    return metrics.ranking_scores(scored_df, ["extended"])


def feature_lift_interval(
    features: DataFrame,
    row_key: Sequence[str],
    candidate_features: Sequence[str],
    settings: ModelSettings = STUDY_SETTINGS,
) -> DataFrame:
    """Return `intervals.auc_intervals` for the `extended` and `plain` models of `feature_lift`.

    The lift is statistically significant only if the interval of the difference lies above 0.
    """
    scored_df = _score_plain_and_extended(
        features, row_key, candidate_features, settings
    )
    is_extended = col("extended")
    probability = col("probability")
    paired_df = scored_df.groupBy(*dict.fromkeys([*row_key, CODE, "label"])).agg(
        F.max(when(is_extended, probability)).alias("extended"),
        F.max(when(~is_extended, probability)).alias("plain"),
    )
    return intervals.auc_intervals(
        materialize(paired_df), row_key, ("extended", "plain")
    )


def _score_plain_and_extended(
    features: DataFrame,
    row_key: Sequence[str],
    candidate_features: Sequence[str],
    settings: ModelSettings,
) -> DataFrame:
    def score_test_set(extra_features: Sequence[str]) -> DataFrame:
        variant_settings = replace(
            settings, features=(*settings.features, *extra_features)
        )
        test_df = score_without_leakage(features, row_key, variant_settings).filter(
            col("split") == TEST
        )
        return test_df.withColumn("extended", lit(bool(extra_features)))

    scored_dfs = run_concurrently(
        features.sparkSession,
        [partial(score_test_set, ()), partial(score_test_set, candidate_features)],
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def backtest_in_time(
    export_df: DataFrame,
    horizon_days: int = 180,
    settings: ModelSettings = BACKTEST_SETTINGS,
) -> DataFrame:
    """Train on one period and return out-of-time `metrics.ranking_scores` for the next.

    The test period is the last `horizon_days` of the export, starting at `fecha_corte`. The training
    period has the same length and ends on that date, so no future data leaks into training.

    Raises:
        ClassBalanceError: Either no programs or most programs cancelled in the training period.
    """
    cutoffs = [
        compute_cutoff_date(export_df, periods * horizon_days) for periods in (2, 1)
    ]
    train_df, test_df = (
        billing_features(export_df, horizon_days, cutoff) for cutoff in cutoffs
    )
    model = _fit_on_subset(materialize(train_df), [CODE], settings)
    return metrics.ranking_scores(model.score(test_df), ["fecha_corte"])


def threshold_curve(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return `metrics.threshold_curve` for the same model that a run with these settings fits.

    The test set is balanced, so the test fraction of the unused active rows is added to it. This
    restores the original class distribution, so precision is representative of the full table.
    """
    model, holdout = train(features, row_key, settings)
    test_fraction = to_exact_fraction(settings.test_share)
    is_sampled = (
        row_fold(row_key, test_fraction.denominator, settings.split_seed)
        < test_fraction.numerator
    )
    eval_df = holdout.rows.filter(
        (col("split") == TEST) | (col("split") == UNUSED) & is_sampled
    )
    return metrics.threshold_curve(model.score(ensure_parallelism(eval_df)))


def _fit_on_subset(
    rows: DataFrame, row_key: Sequence[str], settings: ModelSettings
) -> ChurnModel:
    """Fit boosted trees, using only `rows` for undersampling, encoding and scaling."""
    train_df = rows.filter(undersampling_filter(rows, row_key, settings.balance_seed))
    ClassSizes.of(train_df).require_both()
    return fit_trees(
        train_df, row_key, FeatureEncoder.fit(train_df, settings.features), settings
    )


def tune_hyperparameters(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = TUNING_SETTINGS,
    depths: Sequence[int] = (3, 5, 7),
    rates: Sequence[float] = (0.05, 0.1),
    num_folds: int = 3,
) -> DataFrame:
    """Grid-search depth and learning rate with cross-validation on the training set.

    Returns the mean recall of each combination and flags the best one.
    """
    spark = features.sparkSession
    holdout = Holdout.of(features, row_key, settings)
    param_grid = list(product(sorted(depths), sorted(rates)))
    estimators = [
        boosted_trees(replace(settings, max_depth=depth, learning_rate=rate))
        for depth, rate in param_grid
    ]

    train_df = holdout.training
    fold_results = []
    for fold in range(num_folds):
        is_held_out = row_fold(row_key, num_folds, _FOLD_SEED) == fold
        fold_train_df = train_df.filter(~is_held_out)
        training_matrix = build_training_matrix(
            fold_train_df, row_key, holdout.encoder, settings.partitions
        )
        fold_results.append(
            _evaluate_learners(
                estimators,
                training_matrix,
                holdout.encoder,
                train_df.filter(is_held_out),
            )
        )
    mean_recalls = [
        fmean(result.recall for result in results)
        for results in zip(*fold_results, strict=True)
    ]

    best_index = mean_recalls.index(max(mean_recalls))
    return create_small_dataframe(
        spark,
        [
            (*params, settings.trees, mean_recalls[index], index == best_index)
            for index, params in enumerate(param_grid)
        ],
        "max_depth int, learning_rate double, rounds int, mean_recall double, best boolean",
    )


def compare_models(
    features: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = STUDY_SETTINGS,
) -> DataFrame:
    """Evaluate boosted trees, logistic regression and a small neural network on the same split."""
    holdout = Holdout.of(features, row_key, settings)
    estimators = {
        "boosted_trees": boosted_trees(settings),
        "logistic": LogisticRegression(featuresCol="vector", regParam=0.01),
        "neural_network": MultilayerPerceptronClassifier(
            featuresCol="vector",
            layers=[len(holdout.encoder.slots), _HIDDEN_UNITS, 2],
            maxIter=30,
            seed=settings.fit_seed,
        ),
    }
    training_matrix = build_training_matrix(
        holdout.training, row_key, holdout.encoder, settings.partitions
    )
    results = _evaluate_learners(
        list(estimators.values()), training_matrix, holdout.encoder, holdout.test
    )
    rows = []
    for name, result in zip(estimators, results, strict=True):
        confusion_counts = [result[cell] for cell in metrics.CONFUSION_CELLS]
        rows.append(
            (name, sum(confusion_counts), *confusion_counts, result.recall, result.auc)
        )
    return create_small_dataframe(
        features.sparkSession,
        rows,
        "model string, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
        "recall double, auc double",
    )


def _evaluate_learners(
    estimators: Sequence[Estimator],
    training_matrix: DataFrame,
    encoder: FeatureEncoder,
    test: DataFrame,
) -> list[Row]:
    """Fit each estimator on the shared training matrix and return its `metrics.scores` on `test`."""

    def evaluate(estimator: Estimator) -> Row:
        classifier = fit_classifier(estimator, training_matrix)
        model = ChurnModel(
            encoder, _strip_training_summary(classifier, test.sparkSession)
        )
        return metrics.scores(model.score(test)).first()

    return run_concurrently(
        test.sparkSession, [partial(evaluate, estimator) for estimator in estimators]
    )


def _strip_training_summary(classifier: Model, spark: SparkSession) -> Model:
    """Remove the training summary by saving and reloading the classifier.

    The summary references the session, which can't be serialized to executors once it has observed
    a query.
    """
    if not getattr(classifier, "hasSummary", False):
        return classifier
    model_path = new_scratch_path(spark, "classifier")
    classifier.save(model_path)
    return classifier.load(model_path)
