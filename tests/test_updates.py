"""Tests for incremental table updates with late, duplicate and interrupted batches."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lapsewatch.jobs import updates
from lapsewatch.jobs.updates import (
    ExportBatch,
    FeatureStore,
    build_initial_batch,
    build_incremental_batches,
)
from lapsewatch.plans.features import FIXED_COLUMNS
from lapsewatch.queries.definitions import build_query_sql
from lapsewatch.queries.updates import refresh_feature_table
from lapsewatch.settings import FeatureSettings
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.outputs import Output
from tests.made_up import STOP_WORDS, program, table, write_table
from tests.support import (
    assert_same_table,
    connect_duckdb,
    run_sql,
    collect_sorted_tuples,
)

JOBS = {
    "merge_program_updates": updates.merge_exports,
    "status_history": updates.extend_history,
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batch_order_replays_late_rows_and_compaction(
    spark, dirty, tmp_path, name
):
    run_job = JOBS[name]
    output_dir = str(tmp_path)
    updates_df = dirty.read("program_updates")
    initial_batch = build_initial_batch(dirty.read("program_export"))
    reversed_batches = build_incremental_batches(updates_df.filter("fila % 3 != 0"))[
        :0:-1
    ]
    run_job(spark, [initial_batch, *reversed_batches], output_dir).compact()
    output_table = run_job(
        spark,
        [initial_batch, *build_incremental_batches(updates_df), *reversed_batches],
        output_dir,
    )

    expected = run_sql(build_query_sql(name), dirty.folder)
    assert_same_table(output_table.read().select(expected.column_names), expected)


def test_failed_batch_leaves_table_consistent_and_restart_resumes(
    spark, dirty, tmp_path
):
    export_df = dirty.read("program_export")
    updates_df = dirty.read("program_updates")
    batches = [build_initial_batch(export_df), *build_incremental_batches(updates_df)]
    label, batch_df = batches[1]
    failing_batch = ExportBatch(
        label, batch_df.withColumn("tomador", raise_error("lost").cast("string"))
    )
    with pytest.raises(PySparkException):
        updates.merge_exports(spark, [batches[0], failing_batch], str(tmp_path))
    after_failure_df = updates.merge_exports(spark, [], str(tmp_path)).read()
    assert set(collect_sorted_tuples(after_failure_df, "accion")) == {("kept",)}

    after_restart_df = updates.merge_exports(spark, batches, str(tmp_path)).read()
    expected = run_sql(build_query_sql("current_programs"), dirty.folder)
    assert_same_table(after_restart_df.select(expected.column_names), expected)
    assert len(Output(spark, f"{tmp_path}/programs").folders()) == len(batches)

    null_key_df = updates_df.unionByName(export_df, allowMissingColumns=True).filter(
        "codigo_programa IS NULL"
    )
    quarantined = collect_sorted_tuples(
        updates.read_quarantined_rows(spark, str(tmp_path)), "fecha_corte", "fila"
    )
    assert quarantined == collect_sorted_tuples(
        null_key_df.distinct(), "fecha_corte", "fila"
    )


def rebuild_features_with_sql(input_dir: str):
    """Build the expected feature table in DuckDB, using the current programs as the export."""
    with connect_duckdb(input_dir) as conn:
        conn.execute(f"CREATE TABLE merged AS {build_query_sql('current_programs')}")
        conn.execute("UPDATE merged SET fila = rowid")
        conn.execute("CREATE OR REPLACE VIEW program_export AS SELECT * FROM merged")
        features_sql = build_query_sql("build_feature_table")
        statuses_sql = "SELECT fila, estado_actual FROM merged"
        return conn.sql(
            f"FROM ({features_sql}) JOIN ({statuses_sql}) USING (fila)"
        ).to_arrow_table()


def test_incremental_refresh_matches_full_rebuild(small):
    refreshed_df = refresh_feature_table(small.spark, small.folder)
    assert_same_table(
        refreshed_df,
        rebuild_features_with_sql(small.folder).select(refreshed_df.columns),
    )


def test_incremental_refreshes_aggregate_initial_input_once(spark, dirty, tmp_path):
    export_df, roster_df, stop_words = dirty.raw_inputs()
    batches = build_incremental_batches(dirty.read("program_updates"))
    store = FeatureStore(spark, str(tmp_path), stop_words)
    original_df = store.create(export_df, roster_df)
    store.refresh(batches[1:])

    restarted_store = FeatureStore(spark, str(tmp_path), stop_words)
    assert_same_table(
        restarted_store.create(export_df.repartition(3), roster_df.repartition(2)),
        original_df,
    )
    for output_name in ("first_digests", "profiles"):
        assert len(Output(spark, f"{tmp_path}/{output_name}").folders()) == 1
    restarted_store.refresh(batches)
    columns = ["estado_actual", *FIXED_COLUMNS]
    expected = rebuild_features_with_sql(dirty.folder).select(columns)
    assert_same_table(restarted_store.read().select(columns), expected)


def test_store_rebuilds_when_roster_export_or_kinship_share_changes(spark, tmp_path):
    def create_and_collect_features(
        fee: float, num_sons: int, kinship_share: float
    ) -> list[tuple]:
        son_row = {
            "nombre_tomador": "Holder 1",
            "parentesco": "Hijo",
            "sucursal_venta": "Sede",
        }
        export_df = table(spark, "program_export", [program(1, valor_ultima_cuota=fee)])
        store = FeatureStore(
            spark,
            str(tmp_path),
            STOP_WORDS,
            FeatureSettings(kinship_share=kinship_share),
        )
        features_df = store.create(
            export_df, table(spark, "member_roster", [son_row] * num_sons)
        )
        assert_same_table(store.read(), features_df)
        return collect_sorted_tuples(features_df, "valor_ultima_cuota", "hijo")

    assert create_and_collect_features(fee=10.0, num_sons=1, kinship_share=0.03) == [
        (10.0, "1")
    ]
    assert create_and_collect_features(fee=10.0, num_sons=2, kinship_share=0.03) == [
        (10.0, "2")
    ]
    assert create_and_collect_features(fee=10.0, num_sons=2, kinship_share=0.9) == [
        (10.0, "0")
    ]
    with pytest.raises(ValueError, match="settings"):
        FeatureStore(spark, str(tmp_path), STOP_WORDS).refresh([])
    assert create_and_collect_features(fee=20.0, num_sons=2, kinship_share=0.03) == [
        (20.0, "2")
    ]
    refreshed_df = FeatureStore(spark, str(tmp_path), STOP_WORDS).refresh([])
    assert collect_sorted_tuples(refreshed_df, "valor_ultima_cuota", "hijo") == [
        (20.0, "2")
    ]


@pytest.mark.parametrize("name", JOBS)
def test_existing_table_rejects_changed_initial_export(spark, tmp_path, name):
    def run_initial_load(fee: float) -> None:
        export_df = table(spark, "program_export", [program(1, valor_ultima_cuota=fee)])
        JOBS[name](spark, [build_initial_batch(export_df)], str(tmp_path))

    run_initial_load(10.0)
    run_initial_load(10.0)
    with pytest.raises(updates.ChangedExportError):
        run_initial_load(20.0)


def test_fingerprint_is_recomputed_only_when_input_files_change(
    spark, tmp_path, monkeypatch
):
    tables = Tables(spark, str(tmp_path))
    read_calls = []
    original_read = Tables.read
    monkeypatch.setattr(
        Tables,
        "read",
        lambda self, name: read_calls.append(name) or original_read(self, name),
    )

    def write_export_file(file_name: str, *rows: dict) -> None:
        write_table(
            tmp_path / "program_export.parquet" / file_name,
            "program_export",
            list(rows),
        )

    def get_fingerprint() -> str:
        return updates.table_fingerprint(tables, "program_export", f"{tmp_path}/inputs")

    write_export_file("a.parquet", program(1))
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint and len(read_calls) == 1
    write_export_file("b.parquet")
    assert get_fingerprint() == initial_fingerprint and len(read_calls) == 2
    assert build_initial_batch(original_read(tables, "program_export")).label.endswith(
        f"-{initial_fingerprint}"
    )
    write_export_file("b.parquet", program(2))
    assert get_fingerprint() != initial_fingerprint
