"""Queries for the feature table and its individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from lapsewatch.jobs import features as jobs
from lapsewatch.operators.categories import pool_rare_values
from lapsewatch.plans import features, households, invoices, point_in_time, status_log
from lapsewatch.plans.attempts import COMMENT_COLUMNS
from lapsewatch.plans.households import (
    KINSHIP,
    PROFESSION,
    CategoryFamily,
    MemberCounts,
)
from lapsewatch.plans.programs import CODE
from lapsewatch.schemas import CATEGORICAL_FEATURES
from lapsewatch.settings import FeatureSettings
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.scratch import new_scratch_path


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide feature table for model training from the raw export and roster."""
    inputs = Tables(spark, folder).raw_inputs()
    feature_table = jobs.write_feature_table(
        *inputs, new_scratch_path(spark, "features")
    )
    return feature_table.select("fila", *features.FIXED_COLUMNS)


def program_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export row excluded from the feature table, with the first rule it failed."""
    inputs = Tables(spark, folder).raw_inputs()
    excluded = jobs.quarantine_excluded_rows(
        *inputs, new_scratch_path(spark, "excluded")
    )
    return excluded.read("rows").select("fila", CODE, "motivo")


def rare_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which comments, professions and kinships are frequent enough to become columns."""
    return features.category_support(*Tables(spark, folder).raw_inputs())


def invoice_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute invoice, discount and fee change features for each invoiced program."""
    return invoices.features(Tables(spark, folder).read_spread("program_export"))


def attempt_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count collection attempts per invoiced program and frequent outcome."""
    export = Tables(spark, folder).read_spread("program_export")
    return jobs.write_attempt_features(
        export, new_scratch_path(spark, "attempts")
    ).read("long")


def attempt_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored wide-format attempt counts, with extra columns in the `otras` array."""
    export = Tables(spark, folder).read_spread("program_export")
    output = jobs.write_attempt_features(export, new_scratch_path(spark, "attempts"))
    extra_columns = sorted(
        output.read("columns").select("columna", "categoria").collect()
    )
    element_type = "struct<columna: string, comentario: string, gestiones: bigint>"
    extra_structs = [
        struct(lit(name), lit(comment), name).cast(element_type)
        for name, comment in extra_columns
    ]
    extra_counts = array(*extra_structs).cast(f"array<{element_type}>")
    return output.read("wide").select(
        CODE, *COMMENT_COLUMNS.values(), extra_counts.alias("otras")
    )


def past_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reversed cancellations in each program's status log, by reason."""
    tables = Tables(spark, folder)
    exports = tables.read("program_export"), tables.read("program_updates")
    return status_log.past_cancellations(*exports, tables.stop_words())


def holder_features(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each clean program with its holder's plans, profession and mean member age."""
    tables = Tables(spark, folder)
    export = tables.read("program_export")
    roster = tables.read("member_roster")
    return households.holder_features(export, roster, tables.stop_words())


def profession_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count members per holder and frequent profession."""
    return _count_members_by_frequent_category(Tables(spark, folder), PROFESSION)


def kinship_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count relatives per holder and frequent kinship."""
    return _count_members_by_frequent_category(Tables(spark, folder), KINSHIP)


def household_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each holder's 16 household counts and mean member age, with a plausibility flag."""
    tables = Tables(spark, folder)
    member_counts = MemberCounts(tables.read("member_roster"), tables.stop_words())
    return households.summary(member_counts).drop(households.EXTRA_MEMBER_COUNTS)


def bucket_rare_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Group the rare values of each prepared categorical feature into a single bucket."""
    categories = (
        Tables(spark, folder)
        .read("prepared_features")
        .select("fila", *CATEGORICAL_FEATURES)
    )
    return pool_rare_values(
        categories, CATEGORICAL_FEATURES, FeatureSettings().category_share
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return active programs' billing features as of six months ago, and whether they later cancelled."""
    return point_in_time.billing_features(
        Tables(spark, folder).read_spread("program_export")
    )


def _count_members_by_frequent_category(
    tables: Tables, family: CategoryFamily
) -> DataFrame:
    member_counts = MemberCounts(
        tables.read("member_roster"), tables.stop_words(), families=[family]
    )
    return (
        member_counts.frequent()
        .drop("familia")
        .withColumnRenamed("categoria", family.name)
    )
