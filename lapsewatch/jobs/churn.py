"""Churn jobs: retrain, score the active programs and publish those predicted to churn."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.jobs.features import write_feature_table
from lapsewatch.jobs.ingest import land_workbooks
from lapsewatch.model import metrics
from lapsewatch.model.reasons import FOREST_SETTINGS, predict_reasons
from lapsewatch.model.splitting import TEST
from lapsewatch.model.training import ChurnModel, train
from lapsewatch.operators.reshape import ensure_parallelism
from lapsewatch.plans import watchlist
from lapsewatch.plans.features import ROW_KEY, get_row_key
from lapsewatch.plans.programs import CODE, EXPORT_POSITION, WORKBOOK_POSITION
from lapsewatch.schemas import require_columns
from lapsewatch.session import run_concurrently
from lapsewatch.settings import FeatureSettings, ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT, ROSTER_LAYOUT
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.reports import RunOutputs
from lapsewatch.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChurnRunResult:
    """The model, metrics and outputs of a churn run.

    Attributes:
        model: The fitted model.
        scores: Recall, F1, AUC and predicted class proportions on the test set.
        labelled: Every active or cancelled feature row with its `label`, `split`, `probability`
            and `prediction`.
        active: Every active feature row with its `probability`, `results` (1 if flagged) and
            `tasa` (test recall as a percentage).
        outputs: The published files.
    """

    model: ChurnModel
    scores: dict[str, float]
    labelled: DataFrame
    active: DataFrame
    outputs: RunOutputs


def get_predicted_churners(predictions: DataFrame) -> DataFrame:
    """Return the active rows predicted to churn, with `prediction` renamed to `results`."""
    flagged_df = predictions.filter((col("label") == 0) & (col("prediction") == 1))
    return flagged_df.withColumnRenamed("prediction", "results")


def run_from_features(
    features: DataFrame,
    output_dir: str,
    run_date: date,
    settings: ModelSettings = ModelSettings(),
    business_headers: bool = False,
) -> ChurnRunResult:
    """Retrain on a feature table, score its active rows and publish the outputs for `run_date`.

    For features in a CSV file, pass `sources.feature_csv.read_feature_csv(spark, path)`. With
    `business_headers`, the CSV of flagged rows uses camel-case headers, like a feature CSV.
    """
    row_key = get_row_key(features)
    required_columns = dict.fromkeys([*row_key, CODE, "estado", *settings.features])
    require_columns(features, required_columns, "the feature table")
    model, holdout = train(features, row_key, settings)
    labelled_df = materialize(model.score(ensure_parallelism(holdout.rows)))
    test_metrics = (
        metrics.rounded_scores(labelled_df.filter(col("split") == TEST))
        .first()
        .asDict()
    )
    log.info("test scores of the run for %s: %s", run_date, test_metrics)

    outputs = RunOutputs(features.sparkSession, output_dir, run_date)
    with outputs.publishing() as staging:
        flagged_df = get_predicted_churners(labelled_df).drop(
            "label", "split", "probability"
        )
        staging.write_flagged(flagged_df, business_headers)
        staging.write_report(flagged_df, test_metrics)
        staging.write_watchlist(
            watchlist.risk_by_program(labelled_df.filter("label = 0"))
        )
    active_df = (
        labelled_df.filter("label = 0")
        .drop("label", "split")
        .withColumnRenamed("prediction", "results")
        .withColumn("tasa", lit(test_metrics["tasa"]))
    )
    return ChurnRunResult(model, test_metrics, labelled_df, active_df, outputs)


def run_from_tables(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    output_dir: str,
    run_date: date,
    feature_settings: FeatureSettings = FeatureSettings(),
    model_settings: ModelSettings = ModelSettings(),
    position: Sequence[str] = EXPORT_POSITION,
    business_headers: bool = False,
) -> ChurnRunResult:
    """Write the feature table for a landed export and roster, then run the churn job on it."""
    features = write_feature_table(
        export,
        roster,
        stop_words,
        f"{output_dir}/features-{run_date}",
        feature_settings,
        position,
    )
    return run_from_features(
        features, output_dir, run_date, model_settings, business_headers
    )


def run_from_workbooks(
    export_files: DataFrame,
    roster_files: DataFrame,
    stop_words: frozenset[str],
    output_dir: str,
    run_date: date,
    feature_settings: FeatureSettings = FeatureSettings(),
    model_settings: ModelSettings = ModelSettings(),
    business_headers: bool = False,
) -> ChurnRunResult:
    """Run the job end to end on ODS exports and XLSX rosters from `sources.files.read_files`.

    The landed rows and the file ingestion logs, including rejection reasons, are written to
    `programs-<date>` and `roster-<date>`.
    """
    export, roster = run_concurrently(
        export_files.sparkSession,
        [
            lambda: land_workbooks(
                export_files, PROGRAM_LAYOUT, f"{output_dir}/programs-{run_date}"
            ),
            lambda: land_workbooks(
                roster_files, ROSTER_LAYOUT, f"{output_dir}/roster-{run_date}"
            ),
        ],
    )
    return run_from_tables(
        export.read("rows"),
        roster.read("rows"),
        stop_words,
        output_dir,
        run_date,
        feature_settings,
        model_settings,
        WORKBOOK_POSITION,
        business_headers,
    )


def score_files(files: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score feature CSVs with a saved model and return the `scores` written to `output_dir`."""
    spark = files.sparkSession
    scored_df = ChurnModel.load(Output(spark, model_dir)).score(
        parse_feature_rows(files)
    )
    results_col = col("prediction").alias("results")
    scores = scored_df.select("file_name", CODE, "estado", "probability", results_col)
    return Output(spark, output_dir).write({"scores": scores}).read("scores")


def predict_cancellation_reasons(
    features: DataFrame,
    output_dir: str,
    settings: ModelSettings = FOREST_SETTINGS,
    position: Sequence[str] = EXPORT_POSITION,
) -> Output:
    """Write each row's probability per cancellation reason (`chances`) and the test `accuracy`."""
    forecast = predict_reasons(features, ROW_KEY, settings)
    probabilities = forecast.chances.select(
        *position, *ROW_KEY, "split", "motivo", "probability"
    )
    output = Output(features.sparkSession, output_dir)
    output.write({"chances": probabilities, "accuracy": forecast.accuracy})
    log.info("test scores of the reasons: %s", output.read("accuracy").first().asDict())
    return output


def backtest(run: RunOutputs, updates_df: DataFrame) -> Output:
    """Evaluate a published run against later exports, writing `outcomes` and `quality` metrics."""
    outcomes = materialize(watchlist.with_outcomes(run.read_watchlist(), updates_df))
    tables = {"outcomes": outcomes, "quality": watchlist.compute_flag_metrics(outcomes)}
    return run.output("backtest").write(tables)
