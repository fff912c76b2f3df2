"""Streaming jobs over incoming files, as read from a folder by `sources.files.stream_files`."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.status import churn_label
from lapsewatch.jobs.ingest import decoded_workbooks
from lapsewatch.model.training import ChurnModel
from lapsewatch.plans.programs import CODE
from lapsewatch.plans.watchlist import combined_risks, risk_by_program
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.sources.workbooks import WorkbookLayout
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.upserts import UpsertTable
from lapsewatch.streaming.sinks import (
    StreamJob,
    format_batch_label,
    create_batch_writer,
    read_batches,
    write_batch,
)


def ingest_workbook_stream(
    files: DataFrame, layout: WorkbookLayout, output_dir: str
) -> StreamJob:
    """Append each file's rows to the landing table exactly once. The job's result is the file log.

    `rows` and `files` in `output_dir` are plain Parquet tables partitioned by micro-batch. A file
    is logged only after its rows have been written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with decoded_workbooks(batch_df, layout) as tables:
            for name in ("rows", "files"):
                write_batch(tables[name], f"{output_dir}/{name}", batch_id)

    read_file_log = partial(read_batches, files.sparkSession, f"{output_dir}/files")
    return StreamJob(
        create_batch_writer(files, output_dir, process_batch), read_file_log
    )


def read_landed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows that `ingest_workbook_stream` has written to `output_dir`."""
    return read_batches(spark, f"{output_dir}/rows")


def score_file_stream(
    files: DataFrame, model_factory: Callable[[], ChurnModel], output_dir: str
) -> StreamJob:
    """Score feature files and maintain a watchlist of the highest risk seen per active program.

    Each micro-batch is scored as a static DataFrame, so skewed categories are detected and salted
    if a vocabulary is too large to broadcast. Per-batch totals accumulate in the stored watchlist.

    Args:
        files: A streaming DataFrame with `file_name` and `file_text` columns.
        model_factory: Called only on the first run. The model is saved alongside the watchlist
            and reused, so that scores stay comparable across restarts.
        output_dir: Directory for the model, the watchlist and the checkpoint.
    """
    model_output = Output(files.sparkSession, f"{output_dir}/model")
    if not model_output.has():
        model_factory().save(model_output)
    model = ChurnModel.load(model_output)
    watchlist = UpsertTable(
        files.sparkSession, f"{output_dir}/watchlist", [CODE], combined_risks
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if watchlist.last_batch() != format_batch_label(batch_id):
            active_df = parse_feature_rows(batch_df).filter(churn_label("estado") == 0)
            watchlist.append(
                risk_by_program(model.score(active_df)), format_batch_label(batch_id)
            )

    return StreamJob(
        create_batch_writer(files, output_dir, process_batch), watchlist.read
    )
