"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.model.tone import fit_sentiment_model
from lapsewatch.model.training import train
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT
from lapsewatch.storage.scratch import new_scratch_path
from lapsewatch.streaming.files import ingest_workbook_stream, score_file_stream
from lapsewatch.streaming.notes import score_note_stream
from lapsewatch.streaming.tables import (
    validate_households,
    count_cancellations,
    deduplicate_programs,
    summarize_invoices,
)


def stream_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each program workbook once on arrival and return the ingestion log."""
    files = Tables(spark, folder).stream("export_workbooks")
    job = ingest_workbook_stream(
        files, PROGRAM_LAYOUT, new_scratch_path(spark, "workbooks")
    )
    return job.catch_up().drop("detalle")


def stream_dedup_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the export stream, keeping the earliest application per program and status."""
    export = Tables(spark, folder).stream("program_export")
    return deduplicate_programs(export, new_scratch_path(spark, "programs")).catch_up()


def stream_invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute discount features from each program's latest record in the update stream."""
    updates = Tables(spark, folder).stream("program_updates")
    return summarize_invoices(updates, new_scratch_path(spark, "invoices")).catch_up()


def stream_weekly_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancelled programs in the update stream by week and reason."""
    updates = Tables(spark, folder).stream("program_updates")
    return count_cancellations(
        updates, new_scratch_path(spark, "cancellations")
    ).catch_up()


def stream_household_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each policyholder's household size, mean age and validity from the roster stream."""
    tables = Tables(spark, folder)
    roster = tables.stream("member_roster")
    stop_words = tables.stop_words()
    return validate_households(
        roster, stop_words, new_scratch_path(spark, "households")
    ).catch_up()


def stream_note_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the note stream with a saved model and return each program's dominant sentiment."""
    tables = Tables(spark, folder)
    job = score_note_stream(
        tables.stream("program_notes"),
        lambda: fit_sentiment_model(
            tables.read("program_notes"), tables.stop_words()
        ).model,
        new_scratch_path(spark, "tones"),
    )
    return job.catch_up()


def stream_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature file stream and return the watchlist of active programs."""
    tables = Tables(spark, folder)
    job = score_file_stream(
        tables.stream("feature_files"),
        lambda: train(tables.read("prepared_features"), ["fila"])[0],
        new_scratch_path(spark, "watchlist"),
    )
    return job.catch_up()
