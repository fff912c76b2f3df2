"""End-to-end tests for CLI runs and their published outputs.

These tests cover the data flow from input files to outputs, so a few trees are enough. The
full-size model is tested in `test_full_runs`.
"""

import os
import subprocess
import sys
from datetime import date

import pytest

from lapsewatch.cli import main
from lapsewatch.jobs import churn
from lapsewatch.jobs.updates import FeatureStore
from lapsewatch.model.training import ChurnModel, train
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.plans import watchlist
from lapsewatch.plans.features import FIXED_COLUMNS
from lapsewatch.schemas import FEATURE_FILE_COLUMNS, MissingColumnsError
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows, read_feature_csv
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.reports import RunOutputs
from lapsewatch.streaming.files import read_landed_rows
from tests.made_up import STOP_WORDS, program, table
from tests.support import assert_same_table, collect_sorted_tuples, unpack_files

RUN_DATE = date(2024, 3, 1)


def run_cli(*args, **options) -> None:
    main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_run_scores_all_active_rows_and_publishes_flagged_rows(dirty, tmp_path):
    features = dirty.read("prepared_features")
    run = churn.run_from_features(
        features, str(tmp_path), RUN_DATE, ModelSettings(trees=3)
    )
    assert collect_sorted_tuples(run.active, "fila") == collect_sorted_tuples(
        features.where("trim(estado) = 'Activo'"), "fila"
    )
    assert set(collect_sorted_tuples(run.active, "results", "tasa")) == {
        (0, run.scores["tasa"]),
        (1, run.scores["tasa"]),
    }

    flagged = run.active.where("results = 1").drop("probability", "tasa")
    assert collect_sorted_tuples(
        run.outputs.read_flagged(flagged.schema), "fila"
    ) == collect_sorted_tuples(flagged, "fila")
    flagged_counts = (
        flagged.dropna(subset="codigo_programa").groupBy("codigo_programa").count()
    )
    assert collect_sorted_tuples(
        run.outputs.read_report(), "codigo_programa", "entradas"
    ) == collect_sorted_tuples(flagged_counts)
    flagged_watchlist = run.outputs.read_watchlist().where("flagged")
    assert collect_sorted_tuples(
        flagged_watchlist, "codigo_programa"
    ) == collect_sorted_tuples(flagged_counts, "codigo_programa")
    assert {"recall", "f1", "auc", "pct_activo", "pct_inactivo"} <= set(
        run.outputs.read_summary()
    )


def test_run_supports_custom_features_threshold_and_headers(tiny, tmp_path):
    features = tiny.read("prepared_features").selectExpr(
        "*", "upper(localidad) AS zona_venta"
    )
    settings = ModelSettings(
        features=("zona_venta", "gestion_exitosa"), threshold=0.7, trees=3
    )
    run = churn.run_from_features(features, str(tmp_path), RUN_DATE, settings, True)
    assert run.model.encoder.features == ["zona_venta", "gestion_exitosa"]

    path = f"{tmp_path}/run-{RUN_DATE}/flagged.csv"
    assert {"zonaVenta", "results"} <= set(
        tiny.spark.read.csv(path, header=True).columns
    )
    expected = collect_sorted_tuples(
        run.active.where("probability > 0.7"), "codigo_programa"
    )
    assert (
        collect_sorted_tuples(read_feature_csv(tiny.spark, path), "codigo_programa")
        == expected
    )
    assert 0 < len(expected) < run.active.where("probability > 0.5").count()

    run.model.save(model_output := Output(tiny.spark, f"{tmp_path}/model"))
    assert_same_table(
        ChurnModel.load(model_output).score(features), run.model.score(features)
    )
    with pytest.raises(MissingColumnsError, match="zona_venta"):
        churn.run_from_features(
            features.drop("zona_venta"), str(tmp_path), RUN_DATE, settings
        )


def test_training_is_deterministic_across_core_counts(small, tmp_path):
    path = f"{small.folder}/prepared_features.parquet"
    features = small.read("prepared_features")
    cores = 2 if small.spark.sparkContext.defaultParallelism == 1 else 1
    submit_args = f"--master local[{cores}] --conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    fit_args = [
        "fit",
        f"--features={path}",
        f"--output={tmp_path}/model",
        "--trees=4",
        "--partitions=5",
    ]
    environment = os.environ | {
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "PYTHONPATH": ":".join(sys.path),
    }
    subprocess.run(
        [sys.executable, "-m", "lapsewatch", *fit_args], env=environment, check=True
    )

    subprocess_model = ChurnModel.load(Output(small.spark, f"{tmp_path}/model"))
    in_process_model, _ = train(
        features, ["fila"], ModelSettings(trees=4, partitions=5)
    )
    assert_same_table(
        *[
            m.score(features).select("fila", "probability")
            for m in (in_process_model, subprocess_model)
        ]
    )


def test_run_handles_1200_frequent_professions(spark, tmp_path):
    statuses = ["Inactivo - Costo", "Activo - Vigente", "Activo - Vigente"]
    export = [program(n, estado_actual=statuses[n % 3]) for n in range(30)]
    roster = [
        {"nombre_tomador": f"Holder {n % 30}", "profesion_inscrito": chr(0x4E00 + n)}
        for n in range(1_200)
    ]
    inputs = table(spark, "program_export", export), table(
        spark, "member_roster", roster
    )
    run = churn.run_from_tables(
        *inputs,
        STOP_WORDS,
        str(tmp_path),
        RUN_DATE,
        model_settings=ModelSettings(trees=2),
    )
    features = run.outputs.output("features").read("features")
    assert sum(name.startswith("q_profesion_") for name in features.columns) == 1_200
    assert (features.count(), run.active.count()) == (30, 20)


def test_run_workbooks_publishes_flagged_rows_and_logs_unreadable_files(
    small, tmp_path, capsys
):
    exports = unpack_files(small.read("export_workbooks"), tmp_path / "exports")
    rosters = unpack_files(small.read("roster_workbooks"), tmp_path / "rosters")
    # Simulate a corrupt input file.
    (exports / "damaged.ods").write_bytes(b"not a workbook")
    run_cli(
        "run-workbooks",
        exports=exports,
        rosters=rosters,
        output=tmp_path,
        run_date=RUN_DATE,
        trees=3,
    )

    flagged = RunOutputs(small.spark, str(tmp_path), RUN_DATE).read_flagged()
    assert {"file_name", "sheet_row", *FIXED_COLUMNS} <= set(flagged.columns)
    assert set(collect_sorted_tuples(flagged, "estado", "results")) == {("Activo", "1")}
    ingest_log = Output(small.spark, f"{tmp_path}/programs-{RUN_DATE}").read("files")
    assert ("damaged.ods", "unreadable") in collect_sorted_tuples(
        ingest_log, "file_name", "resultado"
    )
    assert "tasa: " in capsys.readouterr().out


def test_backtest_after_run_covers_all_active_programs(tiny, tmp_path):
    run_cli(
        "run",
        tables=tiny.folder,
        output=tmp_path,
        run_date=RUN_DATE,
        trees=3,
        kinship_share=0.05,
    )
    run_cli("backtest", tables=tiny.folder, output=tmp_path, run_date=RUN_DATE)
    outputs = RunOutputs(tiny.spark, str(tmp_path), RUN_DATE)
    active = outputs.output("features").read("features").where("estado = 'Activo'")
    outcomes = outputs.output("backtest").read("outcomes")
    assert collect_sorted_tuples(outcomes, "codigo_programa") == sorted(
        set(collect_sorted_tuples(active, "codigo_programa"))
    )
    assert (
        outputs.output("backtest").read("quality").first().programas == outcomes.count()
    )


def test_retrain_reads_feature_csv_and_rejects_missing_columns(tiny, tmp_path):
    pdf = tiny.read("prepared_features").toArrow().to_pandas()
    pdf = pdf.rename(
        columns={column.name: column.header for column in FEATURE_FILE_COLUMNS}
    )
    pdf.to_csv(tmp_path / "features.csv", index=False)
    run_cli(
        "retrain",
        features=tmp_path / "features.csv",
        output=tmp_path,
        run_date=RUN_DATE,
        trees=3,
    )
    assert not RunOutputs(tiny.spark, str(tmp_path), RUN_DATE).read_report().isEmpty()

    pdf.drop(columns="hijo").to_csv(tmp_path / "narrow.csv", index=False)
    with pytest.raises(SystemExit, match="lacks the column.* hijo"):
        run_cli("retrain", features=tmp_path / "narrow.csv", output=tmp_path)


def test_scoring_files_with_saved_model_is_idempotent(tiny, tmp_path):
    input_dir = unpack_files(tiny.read("feature_files"), tmp_path / "files")
    model_dir = tmp_path / "model"
    scores_dir = tmp_path / "scores"
    run_cli(
        "fit",
        features=f"{tiny.folder}/prepared_features.parquet",
        output=model_dir,
        trees=3,
    )
    for _ in range(2):
        run_cli("score", files=input_dir, model=model_dir, output=scores_dir)
    scores = Output(tiny.spark, str(scores_dir)).read("scores")
    columns = ["file_name", "codigo_programa", "estado"]
    assert collect_sorted_tuples(scores, *columns) == collect_sorted_tuples(
        parse_feature_rows(tiny.read("feature_files")), *columns
    )


def test_query_command_runs_named_query(tiny, tmp_path):
    run_cli("query", "business_line_counts", tables=tiny.folder, output=tmp_path)
    result = Output(tiny.spark, str(tmp_path)).read("result")
    assert collect_sorted_tuples(result, "tipo_programa") == [
        ("Empresarial",),
        ("Familiar",),
    ]


def flags(spark, flag_by_program: dict[int, bool]):
    rows = [(code, float(flag), flag) for code, flag in flag_by_program.items()]
    return create_small_dataframe(
        spark, rows, "codigo_programa bigint, probability double, flagged boolean"
    )


def test_compare_watchlists_classifies_changes(spark):
    previous = flags(spark, {1: True, 2: True, 3: True, 4: False, 5: False})
    current = flags(spark, {1: True, 2: False, 4: True, 6: True, 7: False})
    assert collect_sorted_tuples(watchlist.compare_watchlists(previous, current)) == [
        (1, True, True, True, True, "kept"),
        (2, True, True, True, False, "dropped"),
        (3, True, False, True, False, "dropped"),
        (4, True, True, False, True, "new"),
        (5, True, False, False, False, "never"),
        (6, False, True, False, True, "new"),
        (7, False, True, False, False, "never"),
    ]


def test_fees_at_risk_deduplicates_programs_keeping_first_row(spark):
    rows = [
        (1, None, "a", 1, "sur", "plata", 99.0, 1),
        (1, "Oro", "b", 1, "norte", "oro", 10.0, 0),
        (2, "Oro", "a", 2, "norte", "oro", 30.0, 0),
        (3, "A", "a", 2, "sur", "plata", 99.0, 0),
        (4, None, None, 3, "nan", "", 5.0, 0),
    ]
    schema = (
        "fila long, plan_raw string, profesion_raw string, codigo_programa long, "
        "localidad string, nombre_plan string, valor_ultima_cuota double, results int"
    )
    assert collect_sorted_tuples(
        watchlist.fees_at_risk(create_small_dataframe(spark, rows, schema))
    ) == [
        ("nan", "", 1, 5.0, 0, 0.0, 0.0),
        ("norte", "oro", 2, 40.0, 1, 10.0, 0.25),
    ]


def test_flag_metrics_use_later_cancellations_as_outcomes(spark):
    statuses = [
        (1, "Inactivo - Costo"),
        (1, "Inactivo"),
        (1, "Activo"),
        (2, None),
        (9, "Inactivo"),
    ]
    later_export = create_small_dataframe(
        spark, statuses, "codigo_programa bigint, estado_actual string"
    )
    outcomes = watchlist.with_outcomes(
        flags(spark, {1: True, 2: True, 3: False, 4: False}), later_export
    )
    assert watchlist.compute_flag_metrics(outcomes).first() == (4, 2, 1, 0.5, 1.0, 2.0)


def test_maintenance_commands_write_their_tables(tiny, tmp_path):
    spark, output_dir = tiny.spark, str(tmp_path)
    run_cli("build-features", tables=tiny.folder, output=output_dir)
    included = (
        Output(spark, f"{output_dir}/table").read("features").select("fila").distinct()
    )
    excluded = Output(spark, f"{output_dir}/rows").read("rows")
    assert included.count() + excluded.count() == tiny.read("program_export").count()

    run_cli("apply-updates", "--compact", tables=tiny.folder, output=output_dir)
    assert Output(spark, f"{output_dir}/current/programs").has("compacted")
    assert Output(spark, f"{output_dir}/history").has("compacted")
    assert (
        FeatureStore(spark, f"{output_dir}/features", frozenset()).read().count()
        >= included.count()
    )


def test_streaming_ingest_matches_batch_ingest(tiny, tmp_path):
    rosters = unpack_files(tiny.read("roster_workbooks"), tmp_path / "rosters")
    run_cli("land", "roster", files=rosters, output=tmp_path / "at_once")
    run_cli("stream-workbooks", "roster", files=rosters, output=tmp_path / "streamed")
    batch_df = Output(tiny.spark, str(tmp_path / "at_once")).read("rows")
    assert_same_table(
        read_landed_rows(tiny.spark, str(tmp_path / "streamed")), batch_df
    )
