"""Queries for end-to-end churn runs, their published outputs and their backtests."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from lapsewatch.jobs import churn
from lapsewatch.jobs.estimates import write_remaining_tenures
from lapsewatch.jobs.features import write_feature_table
from lapsewatch.jobs.promotion import Candidate
from lapsewatch.jobs.updates import FeatureStore, build_incremental_batches
from lapsewatch.model import metrics, selection, survival, tone
from lapsewatch.model.splitting import labelled
from lapsewatch.model.training import train
from lapsewatch.operators.joins import lookup_join
from lapsewatch.plans import status_log, watchlist
from lapsewatch.plans.features import get_row_key
from lapsewatch.plans.households import PLAN_KEY
from lapsewatch.plans.programs import CODE, WORKBOOK_POSITION
from lapsewatch.schemas import LEAK_FREE_FEATURES
from lapsewatch.session import run_concurrently
from lapsewatch.settings import RATES, ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.sources.files import decode_files, read_files
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.reports import FLAGGED, RunOutputs
from lapsewatch.storage.scratch import materialize, new_scratch_path

# Fixed dates make these queries reproducible; the underlying jobs accept any date.
RUN_DATE = date(2024, 1, 15)
PREVIOUS_RUN_DATE = date(2023, 9, 15)
# Exclude tenure to avoid target leakage, and raise the threshold to keep the list short.
RETENTION_SETTINGS = ModelSettings(
    features=(*LEAK_FREE_FEATURES, "profesion_tomador"), threshold=0.7
)


def churn_run_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the churn pipeline on workbooks, publish outputs and return scored active programs."""
    tables = Tables(spark, folder)
    inputs = (
        tables.read("export_workbooks"),
        tables.read("roster_workbooks"),
        tables.stop_words(),
    )
    run = churn.run_from_workbooks(*inputs, new_scratch_path(spark, "run"), RUN_DATE)
    return run.active.select(
        *WORKBOOK_POSITION,
        *PLAN_KEY,
        CODE,
        "nombre_plan",
        "duracion",
        "results",
        "tasa",
    )


def churn_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the churn pipeline on the landed export and roster tables."""
    inputs = Tables(spark, folder).raw_inputs()
    run = churn.run_from_tables(*inputs, new_scratch_path(spark, "run"), RUN_DATE)
    return run.active.select(
        "fila", *PLAN_KEY, CODE, "tomador", "valor_ultima_cuota", "results", "tasa"
    )


def retrain_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Run the churn pipeline on precomputed features."""
    features = Tables(spark, folder).read("prepared_features")
    run = churn.run_from_features(features, new_scratch_path(spark, "run"), RUN_DATE)
    return run.active.select("fila", CODE, "results", "tasa")


def score_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, then score the incoming feature files."""
    return _train_and_score_files(Tables(spark, folder), ModelSettings())


def score_files_by_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Score feature files with a smaller, target-encoded model; unseen categories get the prior."""
    return _train_and_score_files(
        Tables(spark, folder), replace(selection.STUDY_SETTINGS, encoding=RATES)
    )


def promote_retrained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming rows with the champion model and a retrained candidate for promotion."""
    tables = Tables(spark, folder)
    champion_output = Output(spark, new_scratch_path(spark, "model"))
    features = tables.read("prepared_features")
    files = tables.read("feature_files")
    candidate, _ = run_concurrently(
        spark,
        [
            lambda: Candidate.fit(features, files),
            lambda: train(features, ["fila"])[0].save(champion_output),
        ],
    )
    return candidate.challenge(
        champion_output, Output(spark, new_scratch_path(spark, "trials"))
    )


def remaining_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Predict median remaining days and one-year churn probability for each active feature row."""
    return (
        _write_tenure_forecasts(Tables(spark, folder))
        .read("outlook")
        .select(
            "fila", *PLAN_KEY, CODE, "duracion", "forma", "dias_restantes", "riesgo_365"
        )
    )


def fee_income_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the remaining active programs and their fees for each of the next 36 months."""
    return _write_tenure_forecasts(Tables(spark, folder)).read("income")


def tenure_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival model's concordance index on held-out programs."""
    output_path = new_scratch_path(spark, "features")
    features = write_feature_table(*Tables(spark, folder).raw_inputs(), output_path)
    return survival.held_out_concordance(survival.build_survival_data(features))


def publish_flagged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows flagged by the baseline rule to the dated CSV and read them back."""
    flagged = churn.get_predicted_churners(
        _predict_with_baseline_rule(spark, folder)
    ).drop("label")
    outputs = RunOutputs(spark, new_scratch_path(spark, "run"), RUN_DATE)
    with outputs.publishing() as staging:
        staging.write_flagged(flagged)
    return outputs.read_flagged(flagged.schema)


def publish_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write program codes flagged by the baseline rule to the dated report and read them back."""
    predictions = _predict_with_baseline_rule(spark, folder)
    outputs = RunOutputs(spark, new_scratch_path(spark, "run"), RUN_DATE)
    scores = metrics.rounded_scores(predictions).first().asDict()
    with outputs.publishing() as staging:
        staging.write_report(churn.get_predicted_churners(predictions), scores)
    return outputs.read_report()


def publish_retention_list(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline with `RETENTION_SETTINGS` and return all labelled rows with a `listed` flag.

    `entradas` counts occurrences of the row's program code in the published CSV, which is parsed
    like any incoming feature file.
    """
    run = churn.run_from_tables(
        *Tables(spark, folder).raw_inputs(),
        new_scratch_path(spark, "run"),
        RUN_DATE,
        model_settings=RETENTION_SETTINGS,
        business_headers=True,
    )
    published = parse_feature_rows(
        decode_files(read_files(spark, f"{run.outputs.path}/{FLAGGED}", "csv"))
    )
    return lookup_join(run.labelled, published.groupBy(CODE).count(), [CODE]).select(
        "fila",
        *PLAN_KEY,
        CODE,
        "label",
        "split",
        "probability",
        ((col("label") == 0) & (col("prediction") == 1)).alias("listed"),
        zeroifnull("count").alias("entradas"),
    )


def fees_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the latest fees of programs flagged by `churn_run`, by locality and plan."""
    inputs = Tables(spark, folder).raw_inputs()
    run = churn.run_from_tables(*inputs, new_scratch_path(spark, "run"), RUN_DATE)
    return watchlist.fees_at_risk(run.active)


def predict_cancellation_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each reason's probability, given cancellation, for every active or cancelled row."""
    output_path = new_scratch_path(spark, "reasons")
    features = write_feature_table(
        *Tables(spark, folder).raw_inputs(), f"{output_path}/features"
    )
    probabilities = churn.predict_cancellation_reasons(
        features, f"{output_path}/forecast"
    ).read("chances")
    return probabilities.select(
        "fila", *PLAN_KEY, CODE, "split", "motivo", "probability"
    )


def backtest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each active program's churn flag with its actual outcome in later exports."""
    tables = Tables(spark, folder)
    run = churn.run_from_tables(
        *tables.raw_inputs(), new_scratch_path(spark, "run"), RUN_DATE
    )
    return churn.backtest(run.outputs, tables.read("program_updates")).read("outcomes")


def point_in_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest on billing data as of six months ago, training on a cutoff six months earlier."""
    return selection.backtest_in_time(
        Tables(spark, folder).read_spread("program_export")
    )


def past_cancellation_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the leak-free model's test metrics with and without past cancellation counts."""
    return selection.feature_lift(
        *_load_features_with_past_cancellations(spark, folder)
    )


def past_cancellation_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether adding past cancellation counts significantly changes the model's ROC AUC."""
    return selection.feature_lift_interval(
        *_load_features_with_past_cancellations(spark, folder)
    )


def note_tone_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether adding predicted note sentiment significantly changes the model's ROC AUC."""
    tables = Tables(spark, folder)
    features = write_feature_table(
        *tables.raw_inputs(), new_scratch_path(spark, "features")
    )
    sentiment_fit = tone.fit_sentiment_model(
        tables.read("program_notes"), tables.stop_words()
    )
    enriched = materialize(sentiment_fit.with_sentiment(features))
    return selection.feature_lift_interval(
        enriched, get_row_key(features), ["sentimiento"]
    )


def flag_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Identify watchlist additions and removals between the initial and latest exports."""
    tables = Tables(spark, folder)
    runs_path = new_scratch_path(spark, "runs")
    export, roster, stop_words = tables.raw_inputs()
    store = FeatureStore(spark, f"{runs_path}/store", stop_words)
    initial_features = store.create(export, roster)
    batches = build_incremental_batches(tables.read("program_updates"))
    previous_run, current_run = run_concurrently(
        spark,
        [
            lambda: churn.run_from_features(
                initial_features, runs_path, PREVIOUS_RUN_DATE
            ),
            lambda: churn.run_from_features(
                store.refresh(batches), runs_path, RUN_DATE
            ),
        ],
    )
    return watchlist.compare_watchlists(
        previous_run.outputs.read_watchlist(), current_run.outputs.read_watchlist()
    )


def _load_features_with_past_cancellations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Sequence[str], list[str]]:
    """Return the features with past cancellation counts, the row key and the count column names."""
    export, roster, stop_words = Tables(spark, folder).raw_inputs()
    features = write_feature_table(
        export, roster, stop_words, new_scratch_path(spark, "features")
    )
    enriched = materialize(
        status_log.with_past_cancellations(features, export, stop_words)
    )
    return enriched, get_row_key(features), list(status_log.REASON_COUNT_COLUMNS)


def _predict_with_baseline_rule(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_baseline_prediction(
        labelled(Tables(spark, folder).read("prepared_features"))
    )


def _train_and_score_files(tables: Tables, settings: ModelSettings) -> DataFrame:
    model_output = Output(tables.spark, new_scratch_path(tables.spark, "model"))
    model, _ = train(tables.read("prepared_features"), ["fila"], settings)
    model.save(model_output)
    files = tables.read("feature_files")
    return churn.score_files(
        files, model_output.folder, new_scratch_path(tables.spark, "scores")
    )


def _write_tenure_forecasts(tables: Tables) -> Output:
    output_path = new_scratch_path(tables.spark, "tenure")
    features = write_feature_table(*tables.raw_inputs(), f"{output_path}/features")
    return write_remaining_tenures(features, f"{output_path}/forecast")
