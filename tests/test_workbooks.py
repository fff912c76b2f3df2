"""Tests for ODS and XLSX ingestion. All workbooks, including the corrupt ones, are synthetic."""

import html
import io
import re
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from lapsewatch.jobs.ingest import land_workbooks
from lapsewatch.queries import ingest
from lapsewatch.schemas import PROGRAM_SHEET_COLUMNS, ROSTER_SHEET_COLUMNS
from lapsewatch.sources import sheets, workbooks
from lapsewatch.sources.files import read_files
from lapsewatch.sources.sheets import DATE, NUMBER, TEXT
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT, ROSTER_LAYOUT
from tests import made_up
from tests.spreadsheets import (
    ods,
    ods_cell,
    ods_row,
    program_workbook,
    roster_workbook,
    xlsx,
    make_xlsx_row,
)
from tests.support import assert_same_table, collect_sorted_tuples

PROGRAM_HEADERS = [column.header for column in PROGRAM_SHEET_COLUMNS]
ROSTER_HEADERS = [column.header for column in ROSTER_SHEET_COLUMNS]


def land(spark, output_dir, layout, files: dict[str, bytes]):
    rows = [{"file_name": name, "file_bytes": data} for name, data in files.items()]
    return land_workbooks(
        made_up.table(spark, "export_workbooks", rows), layout, str(output_dir)
    )


def test_ods_parser_reads_stored_values_and_preserves_whitespace():
    row_xml = """<table:table-row>
        <table:table-cell office:value-type="currency" office:value="2.15E4"
            table:number-columns-repeated="2"><text:p>$ 21.500</text:p></table:table-cell>
        <table:covered-table-cell/>
        <table:table-cell office:value-type="date" office:date-value="2023-02-01">
            <text:p>1/2/23</text:p></table:table-cell>
        <table:table-cell office:value-type="string">
            <office:annotation><text:p>a comment</text:p></office:annotation>
            <text:p><text:s/>a<text:span> b<text:s text:c="2"/></text:span><text:tab/>c</text:p>
            <text:p/><text:p>d<text:line-break/>e</text:p></table:table-cell>
        <table:table-cell office:value-type="string"><text:p/></table:table-cell>
        <table:table-cell office:value-type="float" office:value="1e-7"/>
    </table:table-row>"""
    (parsed_row,) = sheets.ods_rows(
        ods(ods_row([], repeats=2) + row_xml, ods_row(["second sheet"]))
    )
    assert (parsed_row.number, parsed_row.repeats) == (3, 1)
    assert parsed_row.cells == {
        0: (NUMBER, "21500"),
        1: (NUMBER, "21500"),
        3: (DATE, "2023-02-01 00:00:00"),
        4: (TEXT, " a b  \tc\n\nd\ne"),
        6: (NUMBER, "0.0000001"),
    }


def test_xlsx_parser_handles_shared_inline_sparse_and_unaddressed_cells():
    shared_strings_xml = (
        "<si><r><t>Ama </t></r><r><t>de casa</t></r><rPh><t>reading</t></rPh></si>"
    )
    rows_xml = """<row r="4"><c r="B4" t="s"><v>0</v></c><c><v>0.10000000000000001</v></c>
        <c r="E4" s="1"/><c r="AA4" t="inlineStr"><is><t> x </t></is></c></row>
        <row><c t="str"><f>A1</f><v>12</v></c></row>"""
    assert list(sheets.xlsx_rows(xlsx(rows_xml, shared_strings_xml))) == [
        (4, 1, {1: (TEXT, "Ama de casa"), 2: (NUMBER, "0.1"), 26: (TEXT, " x ")}),
        (5, 1, {0: (TEXT, "12")}),
    ]


def test_program_columns_are_matched_by_header_and_typed(spark, tmp_path):
    headers = PROGRAM_HEADERS[::-1]

    def make_row(cells: dict, *extra_cells, repeats: int = 1) -> str:
        return ods_row([*map(cells.get, headers), *extra_cells], repeats)

    timestamp = datetime(2023, 2, 1, 9, 30, 0, 250_000)
    valid_cells = {
        "CodigoPrograma": 7.0,
        "fechaSolicitud": timestamp,
        "FechaRescindido": timestamp,
        "edad": 0.5,
    }
    mistyped_cells = {
        "CodigoPrograma": 7.5,
        "fechaSolicitud": "2023-02-01",
        "FechaRescindido": 2e4,
        "edad": "9",
    }
    sheet = (
        ods_row([*headers, None, "edad"])
        + make_row(valid_cells, None, 99, repeats=2)
        + make_row({}, repeats=3)
        + make_row(mistyped_cells, "spilled")
    )
    landed = land(spark, tmp_path, PROGRAM_LAYOUT, {"a.ods": ods(sheet)})
    columns = [
        "codigo_programa",
        "fecha_solicitud",
        "fecha_rescindido",
        "edad",
        "unnamed_21",
    ]
    assert collect_sorted_tuples(landed.read("rows"), "sheet_row", *columns) == [
        (2, 7, timestamp, "2023-02-01 09:30:00", 0.5, None),
        (3, 7, timestamp, "2023-02-01 09:30:00", 0.5, None),
        (7, None, None, "20000", None, "spilled"),
    ]
    assert collect_sorted_tuples(landed.read("files")) == [
        ("a.ods", "landed", None, 3, 1)
    ]


@pytest.mark.parametrize("buffered_bytes", [0, 10**6])
def test_invalid_file_yields_no_rows_and_logs_rejection_reason(
    spark, tmp_path, monkeypatch, buffered_bytes
):
    monkeypatch.setattr(workbooks, "_MAX_BUFFERED_FILE", buffered_bytes)
    valid_sheet = ods_row(PROGRAM_HEADERS) + ods_row([1])
    empty_archive = io.BytesIO()
    zipfile.ZipFile(empty_archive, "w").close()
    files = {
        "sound": ods(valid_sheet),
        "no rows": ods(ods_row(PROGRAM_HEADERS)),
        "cut short": ods(valid_sheet)[:-40],
        "empty archive": empty_archive.getvalue(),
        "no sheet": ods(),
        "broken at the end": ods(
            valid_sheet + ods_row([2]) * 5_000 + ods_cell("x")[:-1]
        ),
        "wrong compression": ods(valid_sheet).replace(
            b"\x00\x00\x08\x00", b"\x00\x00\x0c\x00"
        ),
        "endless run": ods(valid_sheet + ods_row([2], repeats=10**12)),
        "broken and lacks edad": ods(
            valid_sheet.replace("edad", "Edad") + ods_row([2]) * 5_000 + "<"
        ),
        "lacks edad": ods(valid_sheet.replace("edad", "Edad")),
        "starts blank": ods(ods_row([]) + valid_sheet),
    }
    landed = land(spark, tmp_path, PROGRAM_LAYOUT, files)
    assert collect_sorted_tuples(
        landed.read("rows"), "file_name", "codigo_programa"
    ) == [("sound", 1)]
    log_by_file = {row.file_name: row for row in landed.read("files").collect()}
    expected_outcomes = ["landed"] * 2 + ["unreadable"] * 7 + ["bad_header"] * 2
    assert [log_by_file[name].resultado for name in files] == expected_outcomes
    assert log_by_file["lacks edad"].detalle == "missing headers: edad"


def test_skips_roster_rows_without_values_in_known_columns(spark, tmp_path):
    sheet = (
        make_xlsx_row(1, ["NOTA", *ROSTER_HEADERS])
        + make_xlsx_row(2, ["only a note"])
        + make_xlsx_row(5, [None, 1200.0, "doce"])
        + make_xlsx_row(6, [None, " Ana ", 12])
    )
    roster_df = land(spark, tmp_path, ROSTER_LAYOUT, {"a.xlsx": xlsx(sheet)}).read(
        "rows"
    )
    actual = collect_sorted_tuples(
        roster_df, "sheet_row", "nombre_tomador", "edad_inscrito"
    )
    assert actual == [(5, "1200", None), (6, " Ana ", 12.0)]


@pytest.mark.parametrize(
    ("name", "layout", "write"),
    [
        ("program_export", PROGRAM_LAYOUT, program_workbook),
        ("member_roster", ROSTER_LAYOUT, roster_workbook),
    ],
)
def test_workbook_round_trip_is_lossless_and_idempotent(
    spark, tiny, tmp_path, name, layout, write
):
    source_df = (
        tiny.read(name).drop("fila").replace("", None).replace(float("nan"), None)
    )
    rows = source_df.toArrow().to_pylist()
    for index, file_name in enumerate(
        [f"año 1.{layout.extension}", f"B.{layout.extension.upper()}"]
    ):
        (tmp_path / file_name).write_bytes(write(rows[index::2]))
    (tmp_path / "notes.txt").write_text("not a workbook")

    for _ in range(2):
        files_df = read_files(spark, str(tmp_path), layout.extension)
        landed = land_workbooks(files_df, layout, str(tmp_path / "landed"))
    assert_same_table(landed.read("rows").drop("file_name", "sheet_row"), source_df)
    assert collect_sorted_tuples(landed.read("files"), "file_name")[1] == (
        f"año 1.{layout.extension}",
    )


def test_ingests_cells_and_rows_with_large_repeat_counts(spark, tmp_path):
    repeated_cell = ods_cell("x").replace(
        "-cell ", '-cell table:number-columns-repeated="1000000000" ', 1
    )
    sheet = (
        ods_row(PROGRAM_HEADERS)
        + ods_row([], repeats=2**24)
        + f"<table:table-row>{ods_cell(1)}{repeated_cell}</table:table-row>"
        + ods_row([2], repeats=70_000)
    )
    programs_df = land(spark, tmp_path, PROGRAM_LAYOUT, {"a.ods": ods(sheet)}).read(
        "rows"
    )
    summary_df = programs_df.groupBy("codigo_programa", "unnamed_21").agg(
        F.max("sheet_row"), count("*")
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, "x", 2**24 + 2, 1),
        (2, None, 2**24 + 70_002, 70_000),
    ]


@pytest.mark.parametrize(
    ("table", "query", "column"),
    [
        ("export_workbooks", ingest.ingest_program_workbooks, "tomador"),
        ("roster_workbooks", ingest.ingest_roster_workbooks, "nombre_tomador"),
    ],
)
def test_ingested_holder_names_appear_in_source_workbook_xml(
    small, table, query, column
):
    files = dict(small.read(table).collect())
    grouped_by_file = query(small.spark, small.folder).groupBy("file_name")
    holders_by_file = grouped_by_file.agg(collect_set(column)).collect()
    assert sum(len(holders) for _, holders in holders_by_file) > 100
    for file_name, holders in holders_by_file:
        archive = zipfile.ZipFile(io.BytesIO(files[file_name]))
        markup = "".join(archive.read(part).decode() for part in archive.namelist())
        normalized_text = html.unescape(re.sub("<[^>]*>| ", "", markup))
        assert all(
            len(name.split()) >= 2 and name.replace(" ", "") in normalized_text
            for name in holders
        )


@pytest.mark.parametrize(
    "query", [ingest.ingest_program_workbooks, ingest.ingest_roster_workbooks]
)
def test_ingests_sample_workbooks_without_duplicating_rows(small, query):
    row_keys = collect_sorted_tuples(
        query(small.spark, small.folder), "file_name", "sheet_row"
    )
    assert len(row_keys) == len(set(row_keys)) > 100


def test_reports_all_unusable_files_as_rejects(dirty):
    rejects_df = ingest.delivery_rejects(dirty.spark, dirty.folder)
    assert collect_sorted_tuples(
        rejects_df.groupBy("tabla", "registro", "motivo").count()
    ) == [
        ("export_workbooks", None, "unreadable", 11),
        ("feature_files", None, "bad_header", 4),
        ("roster_workbooks", None, "unreadable", 1),
    ]
    assert ingest.ingest_program_workbooks(dirty.spark, dirty.folder).isEmpty()


def test_streams_only_large_xml_parts_with_identical_results(monkeypatch):
    workbook_bytes = xlsx(
        "".join(
            make_xlsx_row(row_number, ["Ana", row_number, None, 2.5])
            for row_number in range(1, 40)
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            sheets, "iterparse", lambda _: pytest.fail("a small part was streamed")
        )
        in_memory_rows = list(sheets.xlsx_rows(workbook_bytes))
    monkeypatch.setattr(sheets, "_MAX_UNSTREAMED_PART", 0)
    assert (
        len(in_memory_rows) == 39
        and list(sheets.xlsx_rows(workbook_bytes)) == in_memory_rows
    )


def test_small_xml_part_with_multiple_errors_raises_first_error():
    with pytest.raises(ValueError, match="many"):
        list(
            sheets.xlsx_rows(
                xlsx('<row r="1"><c r="A1"><v>many</v></c></row><row></c>')
            )
        )
