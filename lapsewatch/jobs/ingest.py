"""Ingest source files into typed tables. Invalid files are recorded and never fail the job.

Each file is decoded once, into a temporary table on shared storage that survives executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import feature_csv, workbooks
from lapsewatch.sources.workbooks import WorkbookLayout
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import scratch_scope, short_lived_table


def land_workbooks(
    files_df: DataFrame, layout: WorkbookLayout, output_dir: str
) -> Output:
    """Ingest workbooks into `rows` (sheet rows) and `files` (file status and rejection reason).

    Args:
        files_df: `file_name` and `file_bytes`, as returned by `sources.files.read_files`.
        layout: `PROGRAM_LAYOUT` or `ROSTER_LAYOUT`.
        output_dir: The output directory. A rerun overwrites its contents.
    """
    with decoded_workbooks(files_df, layout) as tables:
        return Output(files_df.sparkSession, output_dir).write(tables)


@contextmanager
def decoded_workbooks(
    files_df: DataFrame, layout: WorkbookLayout
) -> Iterator[dict[str, DataFrame]]:
    """Yield the `rows` and `files` tables of `land_workbooks`, valid until the context exits."""
    with short_lived_table(workbooks.unpack(files_df, layout)) as records_df:
        yield {
            "rows": workbooks.typed_rows(records_df, layout),
            "files": workbooks.build_file_log(records_df, layout),
        }


def land_feature_files(files_df: DataFrame, output_dir: str) -> Output:
    """Ingest CSV files into `rows` and `rejects` (rejected files and records, with reasons).

    Args:
        files_df: `file_name` and `file_text`, as returned by `sources.files.decode_files`.
        output_dir: The output directory. A rerun overwrites its contents.
    """
    return _land_records(feature_csv.split_records(files_df), output_dir)


def land_feature_folder(
    spark: SparkSession, source_dir: str, output_dir: str
) -> Output:
    """Ingest the CSV files in `source_dir` like `land_feature_files`, with no file size limit."""
    with scratch_scope(spark):
        return _land_records(feature_csv.scan_records(spark, source_dir), output_dir)


def _land_records(records_df: DataFrame, output_dir: str) -> Output:
    with short_lived_table(records_df) as staged_df:
        tables = {
            "rows": feature_csv.to_typed_rows(staged_df),
            "rejects": feature_csv.rejects(staged_df),
        }
        return Output(records_df.sparkSession, output_dir).write(tables)
