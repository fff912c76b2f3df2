"""Data quality reports for sales agencies on the files they deliver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2

from lapsewatch.operators.joins import lookup_join
from lapsewatch.sources import feature_csv, workbooks
from lapsewatch.sources.workbooks import LANDED, WorkbookLayout
from lapsewatch.storage.scratch import materialize


def rejected_workbooks(files: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Return workbooks rejected at ingestion, with the same schema as `rejected_records`."""
    file_log = workbooks.build_file_log(workbooks.unpack(files, layout), layout)
    null_record_number = lit(None).cast("int").alias("registro")
    return file_log.filter(col("resultado") != LANDED).select(
        "file_name", null_record_number, col("resultado").alias("motivo"), "detalle"
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Return feature records rejected at ingestion, with the reason and details.

    A null `registro` means the whole file was rejected.
    """
    return feature_csv.rejects(feature_csv.split_records(files)).drop("texto")


def find_duplicate_files(files: DataFrame, content_col: str) -> DataFrame:
    """Return files whose `content_col` duplicates that of an `original`, the first file by name.

    Ingestion doesn't deduplicate files, so a duplicate roster double-counts its holders' members.
    """
    checksums = materialize(
        files.select("file_name", sha2(content_col, 256).alias("digest"))
    )
    duplicate_groups = (
        checksums.groupBy("digest")
        .agg(F.min("file_name").alias("original"), count("*").alias("copias"))
        .filter("copias > 1")
    )
    duplicates = lookup_join(checksums, duplicate_groups, ["digest"], "inner").filter(
        "file_name != original"
    )
    return duplicates.drop("digest")
