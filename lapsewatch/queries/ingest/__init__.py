"""Queries that ingest delivered files and report rejects and duplicates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.jobs.ingest import land_feature_files, land_workbooks
from lapsewatch.plans.deliveries import (
    rejected_records,
    rejected_workbooks,
    find_duplicate_files,
)
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workbooks import PROGRAM_LAYOUT, ROSTER_LAYOUT
from lapsewatch.storage.scratch import new_scratch_path


def ingest_program_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all valid ODS program exports as typed rows."""
    files = Tables(spark, folder).read("export_workbooks")
    return land_workbooks(
        files, PROGRAM_LAYOUT, new_scratch_path(spark, "programs")
    ).read("rows")


def ingest_roster_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all valid XLSX member rosters as typed rows."""
    files = Tables(spark, folder).read("roster_workbooks")
    return land_workbooks(files, ROSTER_LAYOUT, new_scratch_path(spark, "roster")).read(
        "rows"
    )


def ingest_feature_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all valid feature files as typed rows, regardless of column order."""
    files = Tables(spark, folder).read("feature_files")
    return land_feature_files(files, new_scratch_path(spark, "features")).read("rows")


def delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered file and record that can't be ingested, with its rejection reason."""
    tables = Tables(spark, folder)
    return _union_with_table_name(
        export_workbooks=rejected_workbooks(
            tables.read("export_workbooks"), PROGRAM_LAYOUT
        ),
        roster_workbooks=rejected_workbooks(
            tables.read("roster_workbooks"), ROSTER_LAYOUT
        ),
        feature_files=rejected_records(tables.read("feature_files")),
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate another under a different name and are therefore ingested twice."""
    tables = Tables(spark, folder)
    return _union_with_table_name(
        export_workbooks=find_duplicate_files(
            tables.read("export_workbooks"), "file_bytes"
        ),
        roster_workbooks=find_duplicate_files(
            tables.read("roster_workbooks"), "file_bytes"
        ),
        feature_files=find_duplicate_files(tables.read("feature_files"), "file_text"),
    )


def _union_with_table_name(**dfs_by_table: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select(lit(table_name).alias("tabla"), "*")
        for table_name, df in dfs_by_table.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
