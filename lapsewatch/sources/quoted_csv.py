"""Read each CSV file in parallel, even when quoted fields contain line breaks.

Spark can only split a CSV file if every line is a record, so this module reads plain text lines
instead. A task can't tell whether its input split starts inside quotes, so it tracks the running
quote parity for both cases. One summary row per split is then used to resolve the actual start
states, and each record is reassembled from its lines, even if it spans multiple splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    from_csv,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from lapsewatch.operators.joins import lookup_join
from lapsewatch.storage.scratch import materialize

# A field's optional quoted section can contain commas, line feeds and doubled quotes. A quote
# anywhere else is a literal. Possessive quantifiers avoid backtracking and stack overflows.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}")?+[^,\n]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'

# An unclosed quote can turn the rest of a file into one record too large for a task's memory.
MAX_RECORD_BYTES = 64 * 1024 * 1024
UNCLOSED_QUOTE = "unclosed_quote"
OVERSIZED = "oversized"

_CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST"}
_SPLIT_KEY = ["file", "split"]
_RECORD_KEY = ["file", "number"]


class HeaderMismatchError(ValueError):
    """Raised when the part files of a CSV table have different headers."""


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table whose part files share a header, with all columns as strings.

    Records end in LF or CRLF, and blank lines are skipped. A record with too few or too many fields
    is an error, as is a multiline record larger than `MAX_RECORD_BYTES`. If no field contains a
    line break, Spark's built-in CSV reader is used directly.

    Raises:
        HeaderMismatchError: Fields contain line breaks and the part files have different headers.
    """
    lines = spark.read.text(path, lineSep="\n")
    if lines.filter(_ends_in_quotes(col("value"))).isEmpty():
        return spark.read.csv(path, header=True, enforceSchema=False, **_CSV_OPTIONS)

    # Only the first record is read to get the schema.
    schema = spark.read.csv(path, header=True, multiLine=True, **_CSV_OPTIONS).schema
    error_message = format_string(
        "record %d of %s is too long; is a quote open?", "number", "file"
    )
    text = when(col("fault") == OVERSIZED, raise_error(error_message)).otherwise(
        col("value")
    )
    fields = from_csv(text, schema.toDDL(), _CSV_OPTIONS)
    parsed_df = assemble_records(lines).select(col("number") == 0, fields)
    parsed_df = parsed_df.toDF("is_header", "fields")
    if parsed_df.filter("is_header").distinct().count() > 1:
        raise HeaderMismatchError(f"the parts of {path} have different headers")
    return parsed_df.filter("NOT is_header").select("fields.*")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from an LF-delimited text scan.

    Returns:
        One row per record, with `file` (the URL), `number` (zero-based index in the file, excluding
        blank lines), `value` (the text) and `fault`. The `fault` is null, `UNCLOSED_QUOTE` if the
        file ends inside quotes, or `OVERSIZED` if a multiline record exceeds `MAX_RECORD_BYTES`.
        For an oversized record, `value` contains only the first line.
    """
    line_states_df = materialize(_traced(lines))
    joined_df = lookup_join(
        line_states_df, _compute_split_states(line_states_df), _SPLIT_KEY, "inner"
    )
    line_state = when(col("entered"), col("if_inside")).otherwise(col("if_outside"))
    numbered_df = joined_df.filter(
        line_state["begins_inside"] | _is_non_blank()
    ).select(
        *_SPLIT_KEY,
        "line",
        make_valid_utf8("value").alias("value"),
        (col("earlier") + line_state["records"] - 1).alias("number"),
        *[line_state[name].alias(name) for name in ("begins_inside", "ends_inside")],
    )
    is_multiline = col("begins_inside") | col("ends_inside")
    single_line_df = numbered_df.filter(~is_multiline).select(*_RECORD_KEY, "value")
    records_df = single_line_df.unionByName(
        _joined(numbered_df.filter(is_multiline)), allowMissingColumns=True
    )
    return records_df.withColumn("value", regexp_replace("value", r"\r\z", ""))


def _joined(fragments_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, checking its size first to bound memory use."""
    sizes_df = fragments_df.groupBy(_RECORD_KEY).agg(
        F.sum(octet_length("value") + 1).alias("bytes")
    )
    flagged_df = lookup_join(
        fragments_df, sizes_df.filter(col("bytes") > MAX_RECORD_BYTES), _RECORD_KEY
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    error_code = when(count("bytes") > 0, OVERSIZED).when(
        bool_and("ends_inside"), UNCLOSED_QUOTE
    )
    grouped = flagged_df.filter("bytes IS NULL OR NOT begins_inside").groupBy(
        _RECORD_KEY
    )
    return grouped.agg(
        array_join(sorted_lines["value"], "\n").alias("value"),
        error_code.alias("fault"),
    )


def _traced(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state for both possible start states of its split.

    The `if_outside` and `if_inside` structs assume the split starts outside and inside quotes,
    respectively. Each holds the line's `begins_inside` and `ends_inside` flags, and `records`,
    the running count of records started in the split.
    """
    text = col("value")
    transitions_df = lines.select(
        text,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        _ends_in_quotes(text).alias("opens"),
        (~text.contains('"') | _ends_in_quotes(concat(lit('"'), text))).alias("stays"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")

    def build_line_state(split_starts_in_quotes: bool) -> Column:
        line_starts_in_quotes = _starts_in_quotes(lit(split_starts_in_quotes))
        return struct(
            when(line_starts_in_quotes, col("stays"))
            .otherwise(col("opens"))
            .alias("ends_inside"),
            line_starts_in_quotes.alias("begins_inside"),
            count_if(~line_starts_in_quotes & _is_non_blank())
            .over(split_window)
            .alias("records"),
        )

    state_columns = build_line_state(False).alias("if_outside"), build_line_state(
        True
    ).alias("if_inside")
    return _with_quote_parity(transitions_df, split_window).select(
        *_SPLIT_KEY, "line", "value", *state_columns
    )


def _compute_split_states(line_states_df: DataFrame) -> DataFrame:
    """Compute whether each split starts in quotes (`entered`) and its record offset (`earlier`)."""
    summaries_df = line_states_df.groupBy(*_SPLIT_KEY).agg(
        max_by("if_outside.ends_inside", "line").alias("opens"),
        max_by("if_inside.ends_inside", "line").alias("stays"),
        F.max("if_outside.records").alias("if_outside"),
        F.max("if_inside.records").alias("if_inside"),
    )
    # Partitioning by file is safe: there is one row per split, or about 8,000 per terabyte.
    file_window = Window.partitionBy("file").orderBy("split")
    starts_in_quotes = _starts_in_quotes(lit(False))
    record_count = when(starts_in_quotes, col("if_inside")).otherwise(col("if_outside"))
    record_offset = zeroifnull(
        F.sum(record_count).over(_preceding_rows_window(file_window))
    ).alias("earlier")
    return _with_quote_parity(summaries_df, file_window).select(
        *_SPLIT_KEY, starts_in_quotes.alias("entered"), record_offset
    )


def _with_quote_parity(segments_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the columns `_starts_in_quotes` needs to consecutive text segments (lines or splits).

    A segment ends inside quotes if it starts outside and `opens` is true, or starts inside and
    `stays` is true. Each segment therefore toggles the quote state, preserves it, or resets it to
    a value independent of the previous state.
    """
    opens_quote = col("opens")
    stays_in_quotes = col("stays")
    toggle_parity = (
        count_if(opens_quote & ~stays_in_quotes).over(_preceding_rows_window(order)) % 2
        == 1
    )
    reset_state = when(opens_quote == stays_in_quotes, opens_quote != col("flipped"))
    last_reset_state = last(reset_state, ignorenulls=True).over(
        _preceding_rows_window(order)
    )
    return segments_df.withColumn("flipped", toggle_parity).withColumn(
        "settled", last_reset_state
    )


def _starts_in_quotes(initially_in_quotes: Column) -> Column:
    return coalesce("settled", initially_in_quotes) != col("flipped")


def _preceding_rows_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def _is_non_blank() -> Column:
    return btrim("value", lit(" \t\r")) != ""
