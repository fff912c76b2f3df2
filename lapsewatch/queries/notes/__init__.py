"""Text and sentiment analysis queries on the service notes."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs.estimates import write_note_sentiment
from lapsewatch.plans import notes
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.scratch import new_scratch_path


def clean_note_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each note's text and remove stop words."""
    tables = Tables(spark, folder)
    return notes.clean_notes(tables.read_spread("program_notes"), tables.stop_words())


def note_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each program's dominant sentiment in notes from the last 300 days."""
    return notes.sentiment_by_program(Tables(spark, folder).read("program_notes"))


def score_note_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each note's sentiment from its text and add its program's dominant sentiment."""
    tables = Tables(spark, folder)
    notes_df = tables.read("program_notes")
    stop_words = tables.stop_words()
    return write_note_sentiment(
        notes_df, stop_words, new_scratch_path(spark, "tone")
    ).read("notes")


def note_terms_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cancellation rate per term among the programs whose notes contain it."""
    tables = Tables(spark, folder)
    notes_df = tables.read("program_notes")
    export = tables.read("program_export")
    return notes.terms_by_status(notes_df, export, tables.stop_words())
