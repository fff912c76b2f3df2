"""Tests for streaming jobs across micro-batches, with failures before and after a commit."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.jobs.ingest import land_workbooks
from lapsewatch.model import encoding
from lapsewatch.model.training import train
from lapsewatch.plans.watchlist import risk_by_program
from lapsewatch.queries.definitions import build_query_sql
from lapsewatch.queries.streams import stream_workbook_ingest
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.sources.files import decode_files, stream_files
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT
from lapsewatch.storage import outputs
from lapsewatch.streaming import files, sinks, tables
from tests.made_up import STOP_WORDS
from tests.support import assert_same_table, run_sql, unpack_files

JOBS = {
    "stream_dedup_programs": ("program_export", tables.deduplicate_programs),
    "stream_invoice_summary": ("program_updates", tables.summarize_invoices),
    "stream_weekly_cancellations": ("program_updates", tables.count_cancellations),
    "stream_household_checks": (
        "member_roster",
        lambda roster, folder: tables.validate_households(roster, STOP_WORDS, folder),
    ),
}


def interrupt_before_and_after_commit(
    start_job, module=outputs, commit_fn_name: str = "create_marker"
) -> None:
    """Fail the job just before its next batch commit, then restart it and fail just after."""
    commit = getattr(module, commit_fn_name)

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        commit(*args)
        raise InterruptedError

    for failing_commit in (fail_before_commit, fail_after_commit):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(module, commit_fn_name, failing_commit)
            start_job().catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_restarts_and_batch_boundaries(
    spark, dirty, tmp_path, name
):
    source, build_job = JOBS[name]
    source_table = pq.read_table(Path(dirty.folder, f"{source}.parquet"))
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()

    def write_part_file(part: int) -> None:
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            input_dir / f"{part}.parquet",
        )

    def start_job():
        return build_job(
            Tables(spark, str(tmp_path)).stream(source, 1), str(tmp_path / "stored")
        )

    write_part_file(2)
    start_job().catch_up()
    write_part_file(0)
    interrupt_before_and_after_commit(start_job)
    write_part_file(1)
    assert_same_table(
        start_job().catch_up(), run_sql(build_query_sql(name), dirty.folder)
    )


def test_workbooks_are_ingested_exactly_once(spark, small, tmp_path):
    workbooks = small.read("export_workbooks")
    workbook_paths = sorted(unpack_files(workbooks, tmp_path / "all").iterdir())
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "stored")
    input_dir.mkdir()

    def start_job():
        file_stream = stream_files(spark, str(input_dir), "ods", files_per_batch=8)
        return files.ingest_workbook_stream(file_stream, PROGRAM_LAYOUT, output_dir)

    for path in workbook_paths[:5]:
        shutil.copy(path, input_dir)
    assert start_job().catch_up().count() == 5
    for path in workbook_paths[5:]:
        shutil.copy(path, input_dir)
    interrupt_before_and_after_commit(start_job, sinks, "move")
    ingest_log = start_job().catch_up()

    batch_output = land_workbooks(workbooks, PROGRAM_LAYOUT, str(tmp_path / "at_once"))
    assert_same_table(ingest_log, batch_output.read("files"))
    assert_same_table(
        files.read_landed_rows(spark, output_dir), batch_output.read("rows")
    )
    assert spark.read.parquet(f"{output_dir}/files").filter("batch = 0").count() == 5
    assert_same_table(
        stream_workbook_ingest(spark, small.folder), ingest_log.drop("detalle")
    )


def test_streaming_scores_match_batch_scores_from_initial_model(
    spark, tiny, tmp_path, monkeypatch, as_on_a_cluster
):
    # Only the locality vocabulary exceeds this inline limit, so it alone is encoded with a join.
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 20)
    model, _ = train(tiny.read("prepared_features"), ["fila"], ModelSettings(trees=3))
    available_models = [model]
    feature_files = tiny.read("feature_files")
    input_dir = unpack_files(feature_files, tmp_path / "arrivals")

    def start_job():
        file_stream = decode_files(stream_files(spark, str(input_dir), "csv"))
        return files.score_file_stream(
            file_stream, available_models.pop, str(tmp_path / "stored")
        )

    start_job().catch_up()
    for path in list(input_dir.iterdir()):
        shutil.copy(path, input_dir / f"again_{path.name}")
    interrupt_before_and_after_commit(start_job)

    active = parse_feature_rows(feature_files.union(feature_files)).filter(
        "trim(estado) = 'Activo'"
    )
    assert_same_table(start_job().catch_up(), risk_by_program(model.score(active)))
