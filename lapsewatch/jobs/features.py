"""Jobs that write the feature table and quarantine excluded rows and malformed payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lapsewatch.operators.categories import expand_count_map
from lapsewatch.operators.joins import LookupTable
from lapsewatch.plans import attempts, features, quality
from lapsewatch.plans.programs import EXPORT_POSITION
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize


def write_feature_table(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
    position: Sequence[str] = EXPORT_POSITION,
) -> DataFrame:
    """Write the `features` table to `output_dir`, overwriting any existing one, and read it back.

    The accompanying `columns` table describes what each extra count column counts.
    """
    table = features.build(export, roster, stop_words, settings, position)
    return (
        Output(export.sparkSession, output_dir).write(table._asdict()).read("features")
    )


def write_attempt_features(
    export: DataFrame, output_dir: str, settings: FeatureSettings = FeatureSettings()
) -> Output:
    """Write attempt counts per frequent outcome for invoiced programs, in `long` and `wide` format.

    The `columns` table maps each extra column of `wide` to its exact comment.
    """
    counts = features.invoiced_comment_counts(export)
    frequent_comments = attempts.frequent_comments(counts, settings.comment_share)
    pivoted_df = attempts.pivot_comment_counts(counts, frequent_comments)
    extra_columns = attempts.further_columns(frequent_comments)
    tables = {
        "long": attempts.frequent_comment_counts(counts, frequent_comments),
        "wide": expand_count_map(
            pivoted_df, attempts.EXTRA_COMMENT_COUNTS, extra_columns
        ),
        "columns": extra_columns,
    }
    return Output(export.sparkSession, output_dir).write(tables)


def quarantine_excluded_rows(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> Output:
    """Write raw `rows` excluded from the feature table, with reasons, and `counts` per reason."""
    excluded_df = features.exclusion_reasons(export, roster, stop_words, settings)
    reason_lookup = LookupTable(excluded_df, EXPORT_POSITION)
    tables = {
        "rows": reason_lookup.join_to(export, "inner"),
        "counts": reason_lookup.rows.groupBy("motivo").agg(count("*").alias("filas")),
    }
    return Output(export.sparkSession, output_dir).write(tables)


def quarantine_payloads(export: DataFrame, output_dir: str) -> Output:
    """Write malformed payloads as `rejects`, and `counts` per column and validation result."""
    checks = materialize(quality.validate_payloads(export))
    rejects = checks.filter(col("resultado") == "rejected").select(
        "fila", "columna", "texto"
    )
    tables = {"rejects": rejects, "counts": quality.summarize_payload_checks(checks)}
    return Output(export.sparkSession, output_dir).write(tables)
