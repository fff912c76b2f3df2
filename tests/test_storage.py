"""Tests for committed outputs, the upsert table, dated reports and the scratch folder."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from lapsewatch.operators.dedup import last_per_key
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.reports import RunOutputs
from lapsewatch.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
    short_lived_folder,
    short_lived_table,
)
from lapsewatch.storage.upserts import UpsertTable
from tests.support import collect_sorted_tuples


def test_interrupted_commit_preserves_previous_output(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("rows")

    output.write({"rows": spark.range(2)})
    with pytest.raises(InterruptedError), output.commit() as folder:
        spark.range(5).write.parquet(f"{folder}/rows")
        raise InterruptedError
    assert output.read("rows").count() == 2

    output.write({"rows": spark.range(3)})
    assert output.read("rows").count() == 3
    assert [commit.number for commit in output.commits()] == [2, 1]


@pytest.mark.parametrize("large", [False, True])
def test_upserts_replace_by_key_across_compactions(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda df: last_per_key(df, ["key"], ["at"]),
        max_batches=3,
    )
    expected = {}
    for batch_id, keys in enumerate([["a", "b", None], ["b", "c"], [], [None], ["a"]]):
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id, key) for key in keys], "at int, key string"
            ),
            f"n-{batch_id}",
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().select("key", "at").collect(), key=str) == sorted(
            create_small_dataframe(
                spark, list(expected.items()), "key string, at int"
            ).collect(),
            key=str,
        )
    table.upsert(create_small_dataframe(spark, [(9, "a")], "at int, key string"), "n-0")
    assert table.read().filter("at = 9").isEmpty()
    assert Output(spark, str(tmp_path)).has("compacted")


def test_flagged_csv_round_trips(spark, tmp_path):
    texts = [
        "#ñandú 🙂",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "null",
    ]
    rows = [(text, i * 1e-7 / 3) for i, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, [*rows, ("", float("nan"))], "text string, number double"
    )
    run = RunOutputs(spark, str(tmp_path), date(2024, 1, 15))
    with run.publishing() as staging:
        staging.write_flagged(df)
    assert collect_sorted_tuples(run.read_flagged(df.schema)) == [
        (None, None),
        *sorted(rows),
    ]


def test_rerun_atomically_overwrites_only_its_run_date(spark, tmp_path):
    def publish(day: int, codes: list, interrupt: bool = False) -> RunOutputs:
        run = RunOutputs(spark, str(tmp_path), date(2024, 1, day))
        flagged = create_small_dataframe(
            spark, [(code, 1) for code in codes], "codigo_programa long, results int"
        )
        with run.publishing() as staging:
            staging.write_flagged(flagged)
            if interrupt:
                raise InterruptedError
            staging.write_report(flagged, {"tasa": 80 + len(codes)})
        return run

    previous_day_run = publish(14, [1])
    publish(15, [2, 3])
    rerun = publish(15, [4, 4, None])
    with pytest.raises(InterruptedError):
        publish(15, [5], interrupt=True)
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert (
        recursive_reader.csv(
            f"{tmp_path}/run-2024-01-15/flagged.csv", header=True
        ).count()
        == 3
    )
    assert collect_sorted_tuples(
        recursive_reader.text(f"{tmp_path}/run-2024-01-15/codes.txt")
    ) == [("4",), ("4",)]
    assert collect_sorted_tuples(rerun.read_flagged(), "codigo_programa") == [
        (None,),
        ("4",),
        ("4",),
    ]
    assert collect_sorted_tuples(rerun.read_report()) == [
        (4, 2, date(2024, 1, 15), 2, 1, 83)
    ]
    assert collect_sorted_tuples(previous_day_run.read_report()) == [
        (1, 1, date(2024, 1, 14), 1, 1, 81)
    ]

    empty_run = publish(16, [])
    assert empty_run.read_flagged().columns == ["codigo_programa", "results"]
    assert empty_run.read_report().isEmpty()
    assert empty_run.read_summary()["total_entradas"] == "0"


def test_report_lists_every_program_code(spark, tmp_path):
    run = RunOutputs(spark, str(tmp_path), date(2024, 1, 15))
    with run.publishing() as staging:
        staging.write_report(spark.range(5_000).toDF("codigo_programa"), {"tasa": None})
    assert run.read_report().filter("tasa IS NULL").count() == 5_000


def test_temporary_folder_is_deleted_on_exit(spark):
    with short_lived_folder(spark) as folder:
        spark.range(3).write.parquet(folder)
        assert Path(folder).is_dir()
    assert not Path(folder).exists()


def test_temporary_table_uses_shared_folder_and_is_deleted_on_error(spark):
    with pytest.raises(KeyError), short_lived_table(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert collect_sorted_tuples(df) == [(0,), (1,), (2,)]
        assert all(
            file.exists() and file.is_relative_to(get_shared_folder(spark))
            for file in files
        )
        raise KeyError
    assert files and not any(file.exists() for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            inner_df = materialize(spark.range(3))
        assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
    assert (
        exists_on_disk(unscoped_df)
        and not exists_on_disk(outer_df)
        and exists_on_disk(materialize(unscoped_df))
    )


def test_sessions_in_same_application_share_scratch_folder(spark):
    sessions = spark, spark.newSession()
    assert (
        len({Path(new_scratch_path(session, "stage")).parent for session in sessions})
        == 1
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
