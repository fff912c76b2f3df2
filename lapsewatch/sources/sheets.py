"""Parse the first sheet of an ODS or XLSX file into cells, inside a Spark task.

Spark has no reader for either format. Large XML is streamed, and repeated rows and cells stay
run-length encoded because sheets usually end in a million empty ones.
"""

import io
import posixpath
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from decimal import Decimal
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

TEXT, NUMBER, DATE = "text", "number", "date"

# Spreadsheet applications use 32-bit row numbers, so a larger count indicates a corrupt file.
_VALID_ROW_COUNTS = range(1, 2**31)

# OpenDocument XML namespaces.
_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"
# Precomputed: these are looked up for every cell, and concatenation costs more than the lookup.
_ROW = _TABLE + "table-row"
_SHEET = _TABLE + "table"
_PARAGRAPH = _TEXT + "p"
_COLUMN_REPEATS = _TABLE + "number-columns-repeated"
_VALUE_TYPE = _OFFICE + "value-type"

# XLSX parts up to this many bytes are parsed in one call to avoid per-element Python overhead.
_MAX_UNSTREAMED_PART = 1024 * 1024


class Cell(NamedTuple):
    """A cell's type and its stored value as text, which can differ from the displayed value."""

    kind: str
    text: str


class SparseCells(Mapping[int, Cell]):
    """A row's non-empty cells by zero-based column index, stored as (start, end, cell) `runs`."""

    def __init__(self, runs: Iterable[tuple[int, int, Cell]]) -> None:
        self.runs = sorted([run for run in runs if run[0] < run[1] and run[2].text])
        self._firsts = [start for start, _, _ in self.runs]

    def get(self, column: int, default: Cell | None = None) -> Cell | None:
        """Return the cell at `column`, or `default` if it is empty."""
        index = bisect_right(self._firsts, column) - 1
        return (
            default
            if index < 0 or column >= self.runs[index][1]
            else self.runs[index][2]
        )

    def __getitem__(self, column: int) -> Cell:
        if (cell := self.get(column)) is None:
            raise KeyError(column)
        return cell

    def __bool__(self) -> bool:
        return bool(self.runs)

    def __iter__(self) -> Iterator[int]:
        return (column for start, end, _ in self.runs for column in range(start, end))

    def __len__(self) -> int:
        return sum(end - start for start, end, _ in self.runs)


class SheetRow(NamedTuple):
    """A run of `repeats` identical rows starting at row `number`, with their cells."""

    number: int
    repeats: int
    cells: SparseCells


def ods_rows(file_bytes: bytes) -> Iterator[SheetRow]:
    """Yield the non-empty rows of an ODS file's first sheet."""
    row_number, in_first_sheet = 1, True
    with ZipFile(io.BytesIO(file_bytes)) as archive, archive.open(
        "content.xml"
    ) as content:
        for _, element in iterparse(content):
            if element.tag == _ROW:
                repeat_count = int(element.get(_TABLE + "number-rows-repeated", 1))
                if in_first_sheet and (
                    cells := SparseCells(_iter_ods_cell_runs(element))
                ):
                    if repeat_count not in _VALID_ROW_COUNTS:
                        raise ValueError(
                            f"a row can't be repeated {repeat_count} times"
                        )
                    yield SheetRow(row_number, repeat_count, cells)
                row_number += repeat_count
                element.clear()
            elif element.tag == _SHEET:
                in_first_sheet = False
    if in_first_sheet:
        raise ValueError("the file has no sheet")


def _iter_ods_cell_runs(row: Element) -> Iterator[tuple[int, int, Cell]]:
    column = 0
    for element in row:
        end = column + int(element.get(_COLUMN_REPEATS, 1))
        yield column, end, _parse_ods_cell(element)
        column = end


def _parse_ods_cell(element: Element) -> Cell:
    kind = element.get(_VALUE_TYPE)
    if kind in ("float", "currency", "percentage"):
        return _parse_number_cell(element.attrib[_OFFICE + "value"])
    if kind == "date":
        return _parse_date_cell(element.attrib[_OFFICE + "date-value"])
    stored = element.get(f"{_OFFICE}{kind}-value")
    if stored is None:
        stored = "\n".join(
            [_extract_ods_text(child) for child in element if child.tag == _PARAGRAPH]
        )
    return Cell(TEXT, stored)


def _extract_ods_text(element: Element) -> str:
    if element.tag == _PARAGRAPH and not len(element):
        return element.text or ""
    if element.tag == _TEXT + "s":
        return " " * int(element.get(_TEXT + "c", 1))
    if element.tag == _TEXT + "tab":
        return "\t"
    if element.tag == _TEXT + "line-break":
        return "\n"
    child_text = "".join(
        _extract_ods_text(child) + (child.tail or "") for child in element
    )
    return (element.text or "") + child_text


def xlsx_rows(file_bytes: bytes) -> Iterator[SheetRow]:
    """Yield the non-empty rows of an XLSX file's first sheet in tab order."""
    with ZipFile(io.BytesIO(file_bytes)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        namespace = workbook.tag.removesuffix("workbook")
        part_paths = _read_xlsx_part_paths(archive)
        first_sheet = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
        (relationship_id,) = (
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )

        shared_strings = []
        if "sharedStrings" in part_paths:
            items = _iter_xml_elements(
                archive, part_paths["sharedStrings"], namespace + "si"
            )
            shared_strings = [
                Cell(TEXT, _extract_xlsx_text(item, namespace)) for item in items
            ]

        row_number, column_index_cache = 0, {}
        for row in _iter_xml_elements(
            archive, part_paths[relationship_id], namespace + "row"
        ):
            row_number = int(row.get("r", row_number + 1))
            if cells := SparseCells(
                _iter_xlsx_cell_runs(row, shared_strings, column_index_cache, namespace)
            ):
                yield SheetRow(row_number, 1, cells)


def _read_xlsx_part_paths(archive: ZipFile) -> dict[str, str]:
    """Return the workbook's part paths, keyed by both relationship ID and relationship type."""
    part_paths = {}
    for relationship in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return part_paths


def _iter_xml_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    if archive.getinfo(part).file_size <= _MAX_UNSTREAMED_PART:
        # Fall back to streaming for a corrupt part, so that its first error is the one reported.
        with suppress(Exception):
            return fromstring(archive.read(part)).iter(tag)
    return _stream_xml_elements(archive, part, tag)


def _stream_xml_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as content:
        for _, element in iterparse(content):
            if element.tag == tag:
                yield element
                element.clear()


def _iter_xlsx_cell_runs(
    row: Element, shared_strings: list[Cell], columns: dict[str, int], namespace: str
) -> Iterator[tuple[int, int, Cell]]:
    """Yield a (start, end, cell) run per cell. `columns` caches column indexes by their letters."""
    column = -1
    value_tag = namespace + "v"
    inline_string_tag = namespace + "is"
    for element in row.findall(namespace + "c"):
        if not (address := element.get("r")):
            column += 1
        elif (column := columns.get(letters := address.rstrip("0123456789"))) is None:
            column = columns[letters] = _parse_column_index(letters)
        if (item := element.find(inline_string_tag)) is not None:
            cell = Cell(TEXT, _extract_xlsx_text(item, namespace))
        else:
            cell = _parse_xlsx_cell(
                element.get("t", "n"), element.findtext(value_tag, ""), shared_strings
            )
        yield column, column + 1, cell


def _parse_column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_xlsx_cell(kind: str, stored: str, shared_strings: list[Cell]) -> Cell:
    if stored and kind == "s":
        return shared_strings[int(stored)]
    if stored and kind == "n":
        return _parse_number_cell(stored)
    if stored and kind == "d":
        return _parse_date_cell(stored)
    return Cell(TEXT, stored)


def _extract_xlsx_text(item: Element, namespace: str) -> str:
    runs = [item, *item.findall(namespace + "r")]
    text_tag = namespace + "t"
    return "".join([run.findtext(text_tag, "") for run in runs])


def _parse_number_cell(stored: str) -> Cell:
    """Normalize a number to its shortest decimal form, with no exponent or trailing ".0"."""
    if stored.isdigit():
        return Cell(NUMBER, str(int(stored)))
    return Cell(NUMBER, format(Decimal(repr(float(stored) + 0.0)).normalize(), "f"))


def _parse_date_cell(stored: str) -> Cell:
    date_part, _, time_part = stored.partition("T")
    return Cell(DATE, f"{date_part} {time_part or '00:00:00'}")
