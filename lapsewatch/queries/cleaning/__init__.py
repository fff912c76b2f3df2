"""Queries for the program export's cleaning steps and data quality reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs.estimates import write_fee_estimates
from lapsewatch.jobs.features import quarantine_payloads
from lapsewatch.plans import programs, quality, sketches
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.scratch import new_scratch_path


def business_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated programs in the corporate and family business lines."""
    return programs.business_lines(Tables(spark, folder).read("program_export"))


def dedup_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest application and the export row count per program and full status."""
    export = Tables(spark, folder).read("program_export")
    return programs.earliest_applications(
        export, ["valor_ultima_cuota"], count_as="copias"
    )


def clean_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed, deduplicated export, excluding malformed and corporate rows."""
    return programs.clean_export(Tables(spark, folder).read("program_export"))


def impute_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each program's fees, imputing missing values with the mean for its household size."""
    return programs.imputed_fees(Tables(spark, folder).read("program_export"))


def predict_missing_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean row's first and last fees, with estimates based on its other columns."""
    export = Tables(spark, folder).read("program_export")
    return write_fee_estimates(export, new_scratch_path(spark, "fees")).read("fees")


def program_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each program's days until cancellation or the snapshot, imputed where not positive."""
    return programs.tenures(Tables(spark, folder).read("program_export"))


def household_size_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean fees, mean tenure and imputed row counts per household size."""
    return programs.imputation_summary(Tables(spark, folder).read("program_export"))


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the last fee per household size."""
    return sketches.fee_quantiles(Tables(spark, folder).read("program_export"))


def export_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cardinality of each export and roster column."""
    tables = Tables(spark, folder)
    export_profile = quality.profile_columns(
        tables.read("program_export").drop("fila"), "program_export"
    )
    return export_profile.union(
        quality.profile_columns(tables.read("member_roster"), "member_roster")
    )


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, empty, missing and malformed invoice and collection attempt payloads."""
    export = Tables(spark, folder).read_spread("program_export")
    return quarantine_payloads(export, new_scratch_path(spark, "payloads")).read(
        "counts"
    )


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw locality, plan, profession and kinship label to its normalized form."""
    tables = Tables(spark, folder)
    export = tables.read("program_export")
    roster = tables.read("member_roster")
    return quality.label_spellings(export, roster, tables.stop_words())
