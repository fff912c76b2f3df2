"""Readers for CSV files of prepared features.

Spark's CSV reader assumes one column order for all files in a folder. Incoming files vary in
column order, so `split_records` parses them with Spark SQL expressions and maps columns by each
file's header. Parsing runs entirely in the JVM and also supports streams. `scan_records` does the
same for a folder, without requiring any task to load a whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    floor,
    format_string,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from lapsewatch.functions.values import parse_as
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ordered import OrderedGroups, sum_before
from lapsewatch.operators.reshape import explode_range, ensure_parallelism
from lapsewatch.schemas import FEATURE_FILE_COLUMNS, require_columns
from lapsewatch.sources.files import extract_file_name, read_files, read_lines
from lapsewatch.sources.quoted_csv import (
    FIELD_PATTERN,
    OVERSIZED,
    UNCLOSED_QUOTE,
    assemble_records,
    scan_csv,
)
from lapsewatch.storage.scratch import materialize

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"

_RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORDS_PER_CHUNK = 1_000


def split_records(files: DataFrame) -> DataFrame:
    """Split `file_name`, `file_text` rows into records for `to_typed_rows` and `rejects`.

    A file with missing columns yields a single rejected record containing its header.
    """
    lines = regexp_extract_all(
        ltrim("file_text", lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN)
    )
    records = F.filter(
        transform(lines, lambda line: regexp_replace(line, r"\r\z", "")),
        lambda record: trim(record) != "",
    )
    header = coalesce(get("records", 0), lit(""))
    files_with_layout = _with_header_layout(
        _with_non_inlined_column(ensure_parallelism(files), "records", records), header
    )

    has_valid_header = col("missing") == ""
    body = when(has_valid_header, F.slice("records", 2, size("records"))).otherwise(
        array(header)
    )
    # Only record splitting needs the whole file. Repartition to parse large files in parallel.
    exploded = files_with_layout.select(
        "*", posexplode(body).alias("index", "texto")
    ).repartition("file_name", floor(col("index") / _RECORDS_PER_CHUNK))
    return _parse_and_validate_records(
        exploded, col("index") + 1, lit(None).cast("string")
    )


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder's CSV files like `split_records`, splitting files of any size across tasks.

    An unclosed quote turns the rest of its file into a single record, which is rejected.
    """
    record_columns = {
        "file_name": extract_file_name(col("file")),
        "texto": col("value"),
    }
    records = assemble_records(read_lines(spark, folder, "csv")).withColumns(
        record_columns
    )
    records = materialize(records.drop("file", "value"))
    # Use the file listing so that files with no records are included.
    file_names = read_files(spark, folder, "csv").select("file_name")
    header_records = file_names.join(
        records.filter("number = 0"), "file_name", "left"
    ).fillna({"texto": ""})
    files = materialize(
        _with_header_layout(header_records, col("texto")).drop("headers")
    )

    layouts = files.filter("missing = ''").drop("number", "texto", "fault")
    data_records = lookup_join(
        records.filter("number > 0"), layouts, ["file_name"], "inner"
    )
    combined = data_records.unionByName(files.filter("missing != ''"))
    return _parse_and_validate_records(combined, col("number"), col("fault"))


def to_typed_rows(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast valid records to rows of `file_name`, passthrough columns, code, status and 27 features."""
    columns = [
        parse_as(get("values", index), column.type).alias(column.name)
        for index, column in enumerate(FEATURE_FILE_COLUMNS)
    ]
    return records.filter(col("motivo").isNull()).select(
        "file_name", *passthrough_columns, *columns
    )


def rejects(records: DataFrame) -> DataFrame:
    """Return the rejected files and records with their record number, reason and raw text."""
    return records.filter(col("motivo").isNotNull()).drop("values")


def parse_feature_rows(files: DataFrame) -> DataFrame:
    """Parse `file_name`, `file_text` rows into typed feature rows, discarding rejected records."""
    return to_typed_rows(split_records(files))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed feature rows with `scan_csv` and add a zero-based row number, `fila`.

    Row numbers are derived from record content, so they and the train/test split are
    deterministic regardless of record order, file boundaries or partitioning.
    """
    raw = scan_csv(spark, path)
    headers = [column.header for column in FEATURE_FILE_COLUMNS]
    require_columns(raw, headers, path)
    distinct = raw.groupBy(*headers).count().withColumn("hash", xxhash64(*headers))
    ordered = OrderedGroups.of(
        distinct.withColumn("all", lit(0)), ["all"], ["hash", *headers]
    )
    with_offsets = ordered.with_running(before=sum_before("count")).rows()
    numbered = explode_range(with_offsets, "fila", col("before"), col("count"))
    columns = [
        parse_as(col(header), data_type).alias(name)
        for header, name, data_type in FEATURE_FILE_COLUMNS
    ]
    return materialize(numbered.select("fila", *columns))


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add each file's `missing` headers, column count (`width`) and column positions (`order`)."""
    expected = lit([column.header for column in FEATURE_FILE_COLUMNS])
    return _with_non_inlined_column(files, "headers", _fields(header)).withColumns(
        {
            "missing": array_join(array_except(expected, "headers"), ", "),
            "width": size("headers"),
            "order": transform(
                expected, lambda name: array_position("headers", name) - 1
            ),
        }
    )


def _parse_and_validate_records(
    records: DataFrame, record_number: Column, parse_error: Column
) -> DataFrame:
    """Parse each `texto` into `values` using its file's layout, and add any rejection reason."""

    def field_or_null(index: Column) -> Column:
        field = get("fields", index.cast("int"))
        return when(field != "", field)

    has_valid_header = col("missing") == ""
    field_count = size("fields")
    field_count_error = when(field_count != col("width"), FIELD_COUNT)
    return _with_non_inlined_column(records, "fields", _fields(col("texto"))).select(
        "file_name",
        when(has_valid_header, record_number).alias("registro"),
        coalesce(
            when(~has_valid_header, BAD_HEADER), parse_error, field_count_error
        ).alias("motivo"),
        when(~has_valid_header, concat(lit("missing headers: "), "missing"))
        .when(parse_error == UNCLOSED_QUOTE, "the file ends within quotes")
        .when(
            parse_error == OVERSIZED, "too long to hold; only its first line is shown"
        )
        .otherwise(format_string("%d fields under %d headers", field_count, "width"))
        .alias("detalle"),
        "texto",
        transform("order", field_or_null).alias("values"),
    )


def _with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so Catalyst doesn't inline it at every use."""
    return df.withColumn(name, explode(array(expr)))


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, '(?s)^"(.*)"', "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
