"""Parse a DataFrame of spreadsheet files into typed rows and a per-file ingestion log.

A workbook is one compressed stream and isn't splittable, so parsing is parallelized by file.
Python only extracts the cells; Spark expands repeated rows and casts the values.
"""

import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from lzma import LZMAError
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch import schemas
from lapsewatch.functions.values import parse_as
from lapsewatch.operators.reshape import explode_range, ensure_parallelism
from lapsewatch.sources import sheets
from lapsewatch.sources.sheets import DATE, NUMBER, TEXT, Cell, SheetRow

LANDED = "landed"
BAD_HEADER = "bad_header"
UNREADABLE = "unreadable"

# Pickle the parsing code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sheets)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are decompressed in memory, so even an OSError means corrupt data, not an I/O failure.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
_CORRUPT_FILE_ERRORS = (
    *_CORRUPT_ARCHIVE_ERRORS,
    ParseError,
    LookupError,
    ValueError,
    OverflowError,
)
_CELL_KINDS = {
    schemas.STRING: TEXT,
    schemas.LONG: NUMBER,
    schemas.DOUBLE: NUMBER,
    schemas.TIMESTAMP_NTZ: DATE,
}
_ROWS_PER_BATCH = 2_000
_MAX_BUFFERED_FILE = 4 * 1024 * 1024

# A record is either a run of identical sheet rows or a status record (one per file).
_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "first_row": pa.int64(),
        "repeats": pa.int64(),
        "cells": pa.list_(pa.string()),
        "resultado": pa.string(),
        "detalle": pa.string(),
    }
)


@dataclass(frozen=True)
class WorkbookLayout:
    """A workbook's file format, named columns and optional trailing headerless overflow column."""

    extension: str
    read_rows: Callable[[bytes], Iterator[SheetRow]]
    columns: Sequence[schemas.FileColumn]
    overflow: str | None = None


PROGRAM_LAYOUT = WorkbookLayout(
    "ods", sheets.ods_rows, schemas.PROGRAM_SHEET_COLUMNS, schemas.OVERFLOW_COLUMN
)
ROSTER_LAYOUT = WorkbookLayout("xlsx", sheets.xlsx_rows, schemas.ROSTER_SHEET_COLUMNS)


class _MissingHeadersError(Exception):
    """Raised when a sheet is readable but lacks required headers."""


def unpack(files: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Parse `file_name`, `file_bytes` rows into records for `typed_rows` and `build_file_log`."""
    read_file = partial(
        _iter_row_records,
        read_rows=layout.read_rows,
        kinds={column.header: _CELL_KINDS[column.type] for column in layout.columns},
        has_overflow=layout.overflow is not None,
    )
    return ensure_parallelism(files.select("file_name", "file_bytes")).mapInArrow(
        partial(_parse_file_batches, read_file=read_file),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def typed_rows(records_df: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Return `file_name`, `sheet_row` and the typed columns for each data row of the landed files."""
    columns = [
        parse_as(get("cells", index), column.type).alias(column.name)
        for index, column in enumerate(layout.columns)
    ]
    if layout.overflow:
        columns.append(get("cells", len(layout.columns)).alias(layout.overflow))
    exploded_df = explode_range(
        records_df, "sheet_row", col("first_row"), col("repeats")
    )
    return exploded_df.select("file_name", "sheet_row", *columns)


def build_file_log(records_df: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Summarize each file's status, rejection reason, and landed and overflow row counts."""
    has_overflow_value = get("cells", len(layout.columns)).isNotNull()
    return records_df.groupBy("file_name").agg(
        F.max("resultado").alias("resultado"),
        F.max("detalle").alias("detalle"),
        F.sum(zeroifnull("repeats")).alias("filas"),
        F.sum(when(has_overflow_value, col("repeats")).otherwise(0)).alias(
            "desbordadas"
        ),
    )


def _parse_file_batches(
    batches: Iterable[pa.RecordBatch], read_file: Callable[[bytes], Iterator[dict]]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for file_name, file_bytes in zip(
            batch["file_name"].to_pylist(), batch["file_bytes"], strict=True
        ):
            for record in _iter_file_records(file_bytes.as_py(), read_file):
                buffer.append({"file_name": file_name, **record})
                if len(buffer) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _iter_file_records(
    file_bytes: bytes, read_file: Callable[[bytes], Iterator[dict]]
) -> Iterator[dict]:
    """Yield all of a file's rows (none if it is invalid), followed by its status record.

    Corruption may only surface at the end of a file, so no rows are yielded until it has been fully
    parsed. Large files are parsed twice to avoid buffering their rows in memory.
    """
    try:
        if len(file_bytes) <= _MAX_BUFFERED_FILE:
            rows = list(read_file(file_bytes))
        else:
            _check_readable(read_file(file_bytes))
            rows = read_file(file_bytes)
    except _MissingHeadersError as error:
        yield {"resultado": BAD_HEADER, "detalle": str(error)}
    except _CORRUPT_FILE_ERRORS as error:
        yield {"resultado": UNREADABLE, "detalle": f"{type(error).__name__}: {error}"}
    else:
        yield from rows
        yield {"resultado": LANDED}


def _iter_row_records(
    file_bytes: bytes,
    read_rows: Callable[[bytes], Iterator[SheetRow]],
    kinds: dict[str, str],
    has_overflow: bool,
) -> Iterator[dict]:
    rows = read_rows(file_bytes)
    header = next(rows, None)
    header_positions = {}
    if header is not None and header.number == 1:
        for position, _, cell in header.cells.runs:
            header_positions.setdefault(cell.text, position)
    if missing_headers := [name for name in kinds if name not in header_positions]:
        _check_readable(rows)
        raise _MissingHeadersError(f"missing headers: {', '.join(missing_headers)}")
    if header.repeats > 1:
        rows = chain([SheetRow(2, header.repeats - 1, header.cells)], rows)

    selected_columns = [(header_positions[name], kind) for name, kind in kinds.items()]
    if has_overflow:
        selected_columns.append((len(kinds), TEXT))
    for row in rows:
        # If the layout allows overflow, a value in any column is enough to count as a data row.
        if has_overflow or any(
            position in row.cells for position, _ in selected_columns
        ):
            cells = [
                _get_cell_text(row.cells.get(position), kind)
                for position, kind in selected_columns
            ]
            yield {"first_row": row.number, "repeats": row.repeats, "cells": cells}


def _check_readable(rows: Iterator) -> None:
    """Exhaust the iterator to surface any parse errors in the remaining rows."""
    for _ in rows:
        pass


def _get_cell_text(cell: Cell | None, kind: str) -> str | None:
    """Return the cell's text, or None if it is empty or doesn't match the column type.

    Text columns accept any cell type, with timestamps truncated to seconds.
    """
    if cell is None or kind not in (TEXT, cell.kind):
        return None
    if (kind, cell.kind) == (TEXT, DATE):
        return cell.text[: len("yyyy-MM-dd HH:mm:ss")]
    return cell.text
