"""Tests for ingesting a folder of feature files, each split across tasks. All data is synthetic."""

import random

import pytest

from lapsewatch.jobs.ingest import land_feature_folder
from lapsewatch.sources import feature_csv, quoted_csv
from lapsewatch.sources.files import decode_files, read_files
from tests.support import assert_same_table, configured, collect_sorted_tuples
from tests.test_feature_csv import HEADERS, to_csv_text, read_with_python

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "6000"}


def test_split_ingestion_matches_whole_file_ingestion(spark, tmp_path):
    rng = random.Random(7)
    fields = ["", "7", " 1e2 ", "12,5", '"', 'a,"b"\r\n\nc', "ñ\\"]
    texts = {"blank.csv": "\n \n", "narrow.CSV": to_csv_text([HEADERS[1:], [1] * 28])}
    for name, bom, line_ending in ("a b+ñ%.csv", "\N{BYTE ORDER MARK}", "\r\n"), (
        "b.csv",
        "",
        "\n",
    ):
        header = rng.sample([*HEADERS, "extra,\none"], len(HEADERS) + 1)
        field_counts = rng.choices([30, 29, 31, 0], [9, 1, 1, 1], k=200)
        records = [
            [],
            header,
            *[rng.choices(fields, k=count) for count in field_counts],
        ]
        texts[name] = bom + to_csv_text(records, line_ending)
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    whole_file_records = feature_csv.split_records(
        decode_files(read_files(spark, str(tmp_path), "csv"))
    )

    with configured(spark, SMALL_SPLITS_CONF):
        landed = land_feature_folder(spark, str(tmp_path), str(tmp_path / "_landed"))
    rows = landed.read("rows").toArrow()
    files = [{"file_name": name, "file_text": text} for name, text in texts.items()]
    assert rows.num_rows > 250
    assert_same_table(rows, read_with_python(files, rows.schema))
    assert collect_sorted_tuples(landed.read("rejects")) == collect_sorted_tuples(
        feature_csv.rejects(whole_file_records)
    )


def test_unclosed_quote_is_rejected_without_buffering_whole_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted_csv, "MAX_RECORD_BYTES", 1_000)
    valid_csv = to_csv_text([HEADERS, [1] * 29])
    (tmp_path / "long.csv").write_text(
        valid_csv + '2,"open\n' + to_csv_text([[3] * 29] * 300)
    )
    (tmp_path / "short.csv").write_text(valid_csv + '2,"open\nend')
    with configured(spark, SMALL_SPLITS_CONF):
        landed = land_feature_folder(spark, str(tmp_path), str(tmp_path / "_landed"))
    assert collect_sorted_tuples(landed.read("rows"), "codigo_programa") == [(1,), (1,)]
    assert collect_sorted_tuples(
        landed.read("rejects"), "file_name", "registro", "motivo", "texto"
    ) == [
        ("long.csv", 2, "oversized", '2,"open'),
        ("short.csv", 2, "unclosed_quote", '2,"open\nend'),
    ]
    with pytest.raises(Exception, match="record 2 of .*long.csv is too long"):
        quoted_csv.scan_csv(spark, str(tmp_path / "long.csv")).collect()
