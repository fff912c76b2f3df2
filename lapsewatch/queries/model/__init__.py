"""Queries for each modelling step and for model evaluation on the prepared features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lapsewatch.functions.status import churn_label
from lapsewatch.functions.values import nan_as_null
from lapsewatch.jobs.estimates import write_scorecard, write_target_encoding
from lapsewatch.model import (
    drift,
    intervals,
    metrics,
    preparations,
    screening,
    selection,
)
from lapsewatch.model.calibration import calibrate
from lapsewatch.model.encoding import OrdinalCodes, Scaling
from lapsewatch.model.explanations import explain
from lapsewatch.model.oversampling import oversample_minority_class, oversample
from lapsewatch.model.splitting import (
    TRAIN,
    undersampling_filter,
    labelled,
    with_split,
    with_stratified_split,
)
from lapsewatch.model.training import train
from lapsewatch.operators.reshape import ensure_parallelism
from lapsewatch.plans.programs import CODE
from lapsewatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize, new_scratch_path

_ROW_KEY = ["fila"]


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode the categorical features and add a binary churn label."""
    features = _features(spark, folder)
    numeric_columns = [nan_as_null(name).alias(name) for name in NUMERIC_FEATURES]
    encoded = OrdinalCodes.fit(features).encode(features)
    return encoded.select(
        "fila",
        churn_label("estado").alias("label"),
        *CATEGORICAL_FEATURES,
        *numeric_columns
    )


def target_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode each category with its smoothed out-of-fold cancellation rate."""
    output = write_target_encoding(
        _features(spark, folder), new_scratch_path(spark, "rates")
    )
    return output.read("rows")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all rows' encoded features to z-scores, using statistics from the labelled rows."""
    encoded = encode_features(spark, folder)
    return (
        Scaling.fit(encoded.filter(isnotnull("label")), FEATURES)
        .scale(encoded)
        .drop("label")
    )


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the labelled rows that undersampling selects to balance active and inactive classes."""
    labelled_df = labelled(_features(spark, folder))
    is_selected = undersampling_filter(
        labelled_df, _ROW_KEY, ModelSettings().balance_seed
    )
    return labelled_df.select("fila", "label", is_selected.alias("selected"))


def oversample_minority(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled labelled rows plus SMOTE-style samples that balance the training set."""
    return oversample(_features(spark, folder))


def oversampled_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oversampled training set: real and synthetic rows with unencoded categories."""
    split_df = with_stratified_split(
        labelled(_features(spark, folder)), _ROW_KEY, ModelSettings()
    )
    return oversample_minority_class(split_df.filter(col("split") == TRAIN), _ROW_KEY)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled row to the train or test split, or mark it as unused."""
    labelled_df = labelled(_features(spark, folder))
    return with_split(labelled_df, _ROW_KEY, ModelSettings()).select(
        "fila", "label", "split"
    )


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the churn model and return a probability and prediction for every labelled row."""
    model, holdout = train(_features(spark, folder), _ROW_KEY)
    scored = model.score(ensure_parallelism(holdout.rows))
    return scored.select("fila", "label", "split", "probability", "prediction")


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's recall, F1, AUC and predicted class distribution on the test set."""
    model, holdout = train(_features(spark, folder), _ROW_KEY)
    return metrics.rounded_scores(model.score(ensure_parallelism(holdout.test))).drop(
        "tasa"
    )


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% confidence intervals for model and baseline test metrics and their difference."""
    model, holdout = train(_features(spark, folder), _ROW_KEY)
    return intervals.model_vs_baseline_intervals(
        model.score(ensure_parallelism(holdout.test)), _ROW_KEY
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features by their importance in the trained model."""
    model, _ = train(_features(spark, folder), _ROW_KEY)
    return model.importances(spark)


def risk_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to the predicted log-odds for every active row."""
    model, holdout = train(_features(spark, folder), _ROW_KEY)
    explained = explain(
        model, model.score(ensure_parallelism(holdout.rows.filter("label = 0")))
    )
    return explained.select(
        "fila", CODE, "probability", "base", "contributions.*", "factor_principal"
    )


def calibrated_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the model's probabilities and compare them with observed cancellation rates."""
    calibration = calibrate(materialize(train_churn_model(spark, folder)), _ROW_KEY)
    output = Output(spark, new_scratch_path(spark, "calibration")).write(
        calibration._asdict()
    )
    return output.read("rows").select(
        "fila",
        "label",
        "split",
        "probability",
        "risk",
        "tramo",
        "riesgo_medio",
        "tasa_observada",
    )


def baseline_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics for the rule-based baseline that a model must outperform."""
    return metrics.scores(
        metrics.with_baseline_prediction(labelled(_features(spark, folder)))
    )


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline rule's prediction frequency and precision per class."""
    return metrics.classification_report(
        metrics.with_baseline_prediction(labelled(_features(spark, folder)))
    )


def chi_square_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chi-square test of association between each categorical feature and cancellation."""
    return screening.chi_square(_features(spark, folder))


def t_test_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Run a t-test comparing each numeric feature's mean in cancelled and active programs."""
    return screening.t_test(_features(spark, folder))


def logistic_churn_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression coefficients for churn on the standardized numeric features."""
    return screening.logistic_coefficients(_features(spark, folder))


def churn_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build an additive AdaBoost scorecard with points per feature bin or value."""
    return write_scorecard(
        _features(spark, folder), new_scratch_path(spark, "card")
    ).read("card")


def scorecard_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorecard points, probability and prediction for every labelled row."""
    return write_scorecard(
        _features(spark, folder), new_scratch_path(spark, "card")
    ).read("rows")


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Run PCA on the numeric features to help identify redundant ones."""
    return screening.principal_components(_features(spark, folder))


def cross_validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled row's out-of-fold probability, with folds grouped by program."""
    scored = selection.cross_validate(_features(spark, folder), _ROW_KEY)
    return scored.select("fila", CODE, "label", "fold", "probability")


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cross-validated recall for six combinations of tree depth and learning rate."""
    return selection.tune_hyperparameters(_features(spark, folder), _ROW_KEY)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare boosted trees, logistic regression and a small neural network."""
    return selection.compare_models(_features(spark, folder), _ROW_KEY)


def compare_preparations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare undersampling, oversampling and target encoding on the same test set."""
    return preparations.compare_preprocessing(_features(spark, folder))


def leak_free_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predict probabilities without leakage by excluding tenure and splitting by program."""
    scored = selection.score_without_leakage(_features(spark, folder), _ROW_KEY)
    return scored.select("fila", CODE, "label", "split", "probability")


def flag_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall per decision threshold, to help size the retention list."""
    return selection.threshold_curve(_features(spark, folder), _ROW_KEY)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift (PSI) between the prepared features and the incoming files."""
    incoming = parse_feature_rows(Tables(spark, folder).read("feature_files"))
    return drift.population_stability_index(_features(spark, folder), incoming)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("prepared_features")
