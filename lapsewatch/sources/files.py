"""Read folders of input files as DataFrames with one row per file or per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    url_decode,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read files with the given extension (case-insensitive) as `file_name` and `file_bytes`."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", _build_case_insensitive_glob(extension)
    )
    return _select_name_and_bytes(reader.load(folder))


def read_lines(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Like `read_files`, but with one row per LF-delimited line. Large files span multiple tasks."""
    return spark.read.text(
        folder, lineSep="\n", pathGlobFilter=_build_case_insensitive_glob(extension)
    )


def extract_file_name(url: Column) -> Column:
    """Extract the decoded file name from a URL, preserving literal plus signs."""
    return url_decode(replace(substring_index(url, "/", -1), lit("+"), lit("%2B")))


def stream_files(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like `read_files`, but stream each file once. Files must be added to the folder atomically."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=_build_case_insensitive_glob(extension),
            maxFilesPerTrigger=files_per_batch,
        )
    )
    return _select_name_and_bytes(reader.load(folder))


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode files as UTF-8 into `file_name` and `file_text`, replacing invalid bytes."""
    text = make_valid_utf8(col("file_bytes").cast("string"))
    return files_df.select("file_name", text.alias("file_text"))


def _build_case_insensitive_glob(extension: str) -> str:
    return "*." + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)


def _select_name_and_bytes(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )
