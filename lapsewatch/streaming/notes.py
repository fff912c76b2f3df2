"""Streaming sentiment scoring of service notes, based only on their text."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.model.tone import ESTIMATE_COLUMNS, ToneModel
from lapsewatch.plans.notes import sentiment_by_program
from lapsewatch.plans.programs import CODE
from lapsewatch.storage.outputs import Output
from lapsewatch.streaming.sinks import (
    StreamJob,
    create_batch_writer,
    read_batches,
    write_batch,
)


def score_note_stream(
    notes: DataFrame, model_factory: Callable[[], ToneModel], output_dir: str
) -> StreamJob:
    """Score each incoming note once. The job's result is the current `sentiment_by_program`.

    The stream is stateless. The window of recent notes is relative to the latest note, so it is
    applied at read time. Late notes are therefore included, and duplicates are counted once.

    Args:
        notes: A streaming DataFrame of service notes. Any existing scores are ignored.
        model_factory: Called only on the first run. The model is saved in `output_dir` and
            reused, so that scores stay comparable across restarts.
        output_dir: Also holds the checkpoint and `scores`, a Parquet table without the note text.
    """
    spark = notes.sparkSession
    scores_path = f"{output_dir}/scores"
    model_output = Output(spark, f"{output_dir}/model")
    if not model_output.has():
        model_factory().save(model_output)
    model = ToneModel.load(model_output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        estimate_cols = [
            col(name).alias(alias) for alias, name in ESTIMATE_COLUMNS.items()
        ]
        scores_df = model.score(batch_df).select(
            "nota_id", CODE, "fecha", *estimate_cols
        )
        write_batch(scores_df, scores_path, batch_id)

    writer = create_batch_writer(notes, output_dir, process_batch)
    return StreamJob(
        writer, lambda: sentiment_by_program(read_batches(spark, scores_path))
    )
