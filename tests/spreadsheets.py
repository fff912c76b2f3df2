"""Helpers for building minimal ODS and XLSX files in tests."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

from lapsewatch.schemas import (
    OVERFLOW_COLUMN,
    PROGRAM_SHEET_COLUMNS,
    ROSTER_SHEET_COLUMNS,
)

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def ods_cell(value) -> str:
    if value is None:
        return "<table:table-cell/>"
    if isinstance(value, datetime):
        attributes = f'office:value-type="date" office:date-value="{value.isoformat()}"'
    elif isinstance(value, str):
        attributes = 'office:value-type="string"'
    else:
        attributes = f'office:value-type="float" office:value="{value}"'
    lines = escape(str(value)).replace("  ", '<text:s text:c="2"/>').split("\n")
    paragraphs = "".join(f"<text:p>{line}</text:p>" for line in lines)
    return f"<table:table-cell {attributes}>{paragraphs}</table:table-cell>"


def ods_row(values: list, repeats: int = 1) -> str:
    cells = (
        "".join(map(ods_cell, values))
        + '<table:table-cell table:number-columns-repeated="999"/>'
    )
    return f'<table:table-row table:number-rows-repeated="{repeats}">{cells}</table:table-row>'


def ods(*sheets: str) -> bytes:
    """Build an ODS workbook from row XML, padding each sheet with a million empty rows."""
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    tables = "".join(
        f"<table:table>{rows}{ods_row([], 10**6)}</table:table>" for rows in sheets
    )
    body = (
        f"<office:body><office:spreadsheet>{tables}</office:spreadsheet></office:body>"
    )
    root = "office:document-content"
    return _zip_parts({"content.xml": f"<{root} {namespaces}>{body}</{root}>"})


def make_xlsx_row(row_number: int, values: list) -> str:
    cells = []
    for column, value in zip("ABCDEFGHIJ", values):
        if isinstance(value, str):
            cells.append(
                f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif value is not None:
            cells.append(f'<c r="{column}{row_number}"><v>{value}</v></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def xlsx(rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook with `rows` in its first tab, which is stored as sheet2.xml."""
    parts_by_id = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "c": ("sharedStrings", "strings.xml"),
    }
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in parts_by_id.items()
    )
    tabs = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    sheet_template = f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{{}}</sheetData></worksheet>'
    return _zip_parts(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{tabs}</workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/worksheets/sheet1.xml": sheet_template.format(
                make_xlsx_row(1, ["second tab"])
            ),
            "xl/worksheets/sheet2.xml": sheet_template.format(rows),
            "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
        }
    )


def program_workbook(rows: list[dict]) -> bytes:
    """Build an ODS program export from rows in the landed table's schema."""
    names = [*(column.name for column in PROGRAM_SHEET_COLUMNS), OVERFLOW_COLUMN]
    sheet_rows = [
        [column.header for column in PROGRAM_SHEET_COLUMNS],
        *([*map(row.get, names)] for row in rows),
    ]
    return ods("".join(map(ods_row, sheet_rows)))


def roster_workbook(rows: list[dict]) -> bytes:
    """Build an XLSX roster from rows in the landed table's schema."""
    names = [column.name for column in ROSTER_SHEET_COLUMNS]
    sheet_rows = [
        [column.header for column in ROSTER_SHEET_COLUMNS],
        *([*map(row.get, names)] for row in rows),
    ]
    return xlsx(
        "".join(
            make_xlsx_row(i, values) for i, values in enumerate(sheet_rows, start=1)
        )
    )
