"""Tests for feature CSV ingestion. The files built here, and their defects, are synthetic."""

import csv
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewatch import schemas
from lapsewatch.jobs.ingest import land_feature_files
from lapsewatch.queries.ingest import ingest_feature_csv
from lapsewatch.schemas import FEATURE_FILE_COLUMNS, MissingColumnsError
from lapsewatch.sources.feature_csv import (
    parse_feature_rows,
    read_feature_csv,
    scan_csv,
)
from lapsewatch.sources.files import decode_files, read_files
from tests import made_up
from tests.support import assert_same_table, configured, collect_sorted_tuples

HEADERS = [column.header for column in FEATURE_FILE_COLUMNS]


def to_csv_text(records: list[list], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def read_with_python(files: list[dict], schema: pa.Schema) -> pa.Table:
    def cast_field(field: str, dtype):
        if dtype == schemas.STRING:
            return field or None
        if not re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", field):
            return None
        if dtype == schemas.DOUBLE:
            return float(field)
        return int(float(field)) if float(field).is_integer() else None

    rows = []
    for file in files:
        lines = io.StringIO(
            file["file_text"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record in records:
            if set(HEADERS) <= set(header) and len(record) == len(header):
                row = {
                    name: cast_field(record[header.index(h)], dtype)
                    for h, name, dtype in FEATURE_FILE_COLUMNS
                }
                rows.append({"file_name": file["file_name"], **row})
    return pa.Table.from_pylist(rows, schema)


def test_sample_files_match_python_csv_reader(small):
    actual = ingest_feature_csv(small.spark, small.folder).toArrow()
    files = small.read("feature_files").toArrow().to_pylist()
    assert actual.num_rows > 100
    assert_same_table(actual, read_with_python(files, actual.schema))


def test_edge_case_files_match_python_csv_reader(spark):
    rng = random.Random(5)
    fields = [
        "",
        " ",
        "7",
        "7.0",
        "7.5",
        " 1e2 ",
        "nan",
        "12,5",
        '"',
        '""a',
        'a,"b"\r\n\nc',
        "ñ\\",
    ]
    files = []
    for i in range(30):
        header = rng.sample([*HEADERS, "edad", "extra, one"], len(HEADERS) + 2)
        field_counts = [
            len(header) + rng.choice([0, 0, 0, 1, -1, -len(header)]) for _ in range(i)
        ]
        records = [
            [],
            header,
            *[rng.choices(fields, k=count) for count in field_counts],
        ]
        text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + to_csv_text(
            records, rng.choice(["\n", "\r\n"])
        )
        files.append(
            {"file_name": str(i), "file_text": rng.choice([text, text.rstrip("\r\n")])}
        )
    actual = parse_feature_rows(made_up.table(spark, "feature_files", files)).toArrow()
    assert actual.num_rows > 100
    assert_same_table(actual, read_with_python(files, actual.schema))


def test_long_quoted_field_is_not_truncated(spark):
    long_status = 'say "no",\n' * 50_000
    text = to_csv_text([HEADERS, [1, long_status, *[0] * 27]])
    files_df = made_up.table(
        spark, "feature_files", [{"file_name": "a", "file_text": text}]
    )
    assert parse_feature_rows(files_df).first().estado == long_status


def test_large_file_is_split_across_partitions(spark, as_on_a_cluster):
    text = to_csv_text([HEADERS, *[[1] * 29] * 20_000])
    df = parse_feature_rows(
        made_up.table(spark, "feature_files", [{"file_text": text}])
    )
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 7_000


def test_ingestion_records_reject_reasons_and_is_idempotent(spark, tmp_path):
    (tmp_path / "mixed.csv").write_text(
        to_csv_text([HEADERS, [1] * 29, [2, 2], [3] * 29])
    )
    (tmp_path / "narrow.csv").write_text(to_csv_text([HEADERS[1:], [1] * 28]))
    (tmp_path / "header only.csv").write_text(to_csv_text([HEADERS]))
    for _ in range(2):
        files_df = decode_files(read_files(spark, str(tmp_path), "csv"))
        landed = land_feature_files(files_df, str(tmp_path / "landed"))
    assert collect_sorted_tuples(landed.read("rows"), "codigo_programa") == [(1,), (3,)]
    assert collect_sorted_tuples(landed.read("rejects")) == [
        ("mixed.csv", 2, "field_count", "2 fields under 29 headers", "2,2"),
        (
            "narrow.csv",
            None,
            "bad_header",
            "missing headers: codigoPrograma",
            ",".join(HEADERS[1:]),
        ),
    ]


def test_read_feature_csv_maps_columns_by_header_and_assigns_unique_row_numbers(
    spark, tmp_path
):
    record = [*["1"] * 27, " Activo\n", "7"]
    (tmp_path / "whole.csv").write_text(to_csv_text([HEADERS[::-1], record, record]))
    df = read_feature_csv(spark, str(tmp_path / "whole.csv"))
    assert df.schema == schemas.TABLE_SCHEMAS["prepared_features"]
    assert (
        collect_sorted_tuples(df, "codigo_programa", "estado", "edad")
        == [(7, " Activo\n", 1.0)] * 2
    )
    assert df.select("fila").distinct().count() == 2

    (tmp_path / "narrow.csv").write_text(to_csv_text([HEADERS[:-1]]))
    with pytest.raises(MissingColumnsError, match="promedioEdadInscritos"):
        read_feature_csv(spark, str(tmp_path / "narrow.csv"))


def test_csv_is_read_in_parallel_with_deterministic_row_numbers(spark, tmp_path):
    records = [[i // 2, 'say "no", twice', *[0] * 27] for i in range(2_000)]
    path = tmp_path / "whole.csv"
    parts_dir = tmp_path / "parts.csv"
    path.write_text(to_csv_text([HEADERS, *records]))
    parts_dir.mkdir()
    for part in range(3):
        (parts_dir / f"{part}.csv").write_text(
            to_csv_text([HEADERS, *records[::-1][part::3]])
        )

    expected_df = read_feature_csv(spark, str(path))
    assert collect_sorted_tuples(expected_df, "fila") == [(i,) for i in range(2_000)]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert (
            scan_csv(spark, str(path)).select(spark_partition_id()).distinct().count()
            > 4
        )
        assert_same_table(read_feature_csv(spark, str(path)), expected_df)
    assert_same_table(read_feature_csv(spark, str(parts_dir)), expected_df)
