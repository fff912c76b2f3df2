"""Data quality checks for the raw tables: column profiles, payload validity and label variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from lapsewatch.functions.payloads import parse_json_array
from lapsewatch.functions.text import clean_text
from lapsewatch.functions.values import nan_as_null
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.storage.scratch import materialize

PAYLOAD_COLUMNS = ("cuotas", "gestiones_recaudo")
ROSTER_LABEL_COLUMNS = (
    "plan_exequial",
    "profesion_tomador",
    "profesion_inscrito",
    "parentesco",
)

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the max string length per column.

    All columns are profiled in a single scan. Long strings are compared by SHA-256 digest, so
    payloads are never shuffled.
    """
    cells = df.select(
        inline(array(*[_cell_profile_struct(field) for field in df.schema]))
    )
    value_counts = cells.groupBy("columna", "valor", "largo", "vacio").count()
    # Zero-count placeholders keep every column in the profile even if the table is empty.
    placeholders = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "columna string, count bigint",
    )
    count = col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("tabla"), "columna")
        .agg(
            F.sum(count).alias("filas"),
            F.sum(when(isnull("valor"), count).otherwise(0)).alias("nulos"),
            F.sum(when(col("vacio"), count).otherwise(0)).alias("vacios"),
            F.count("valor").alias("distintos"),
            F.max("largo").cast("bigint").alias("largo_max"),
        )
    )


def _cell_profile_struct(field: StructField) -> Column:
    value = col(field.name)
    length = lit(None).cast("int")
    is_blank = lit(False)
    if field.dataType == StringType():
        length = F.length(value)
        is_blank = trim(value) == ""
        value = when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
            sha2(value, 256)
        )
    elif field.dataType == DoubleType():
        # Add zero to normalize -0.0 to 0.0, since they cast to different strings.
        value = nan_as_null(value) + 0.0
    return struct(
        lit(field.name).alias("columna"),
        value.cast("string").alias("valor"),
        length.alias("largo"),
        is_blank.alias("vacio"),
    )


def validate_payloads(export: DataFrame) -> DataFrame:
    """Return the validation status, element count and any rejected text per row and payload column."""
    payloads = export.unpivot("fila", list(PAYLOAD_COLUMNS), "columna", "texto")
    # Validity doesn't depend on a payload's keys, so use a dummy key to skip decoding real fields.
    with_size = payloads.withColumn(
        "size", array_size(parse_json_array("texto", ["unused"]))
    )
    is_rejected = isnotnull("texto") & isnull("size")
    validation_status = (
        when(isnull("texto"), "missing")
        .when(is_rejected, "rejected")
        .when(col("size") == 0, "empty")
        .otherwise("ok")
    )
    return with_size.select(
        "fila",
        "columna",
        validation_status.alias("resultado"),
        zeroifnull("size").alias("elementos"),
        when(is_rejected, col("texto")).alias("texto"),
    )


def summarize_payload_checks(checks: DataFrame) -> DataFrame:
    """Count rows and elements per payload column and status in the `validate_payloads` output."""
    return checks.groupBy("columna", "resultado").agg(
        F.count("*").alias("filas"), F.sum("elementos").alias("elementos")
    )


def label_spellings(
    export: DataFrame, roster: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Return each raw label with its row count, normalized form and that form's variant count."""
    labels = export.unpivot([], "localidad_venta", "columna", "valor").union(
        roster.unpivot([], list(ROSTER_LABEL_COLUMNS), "columna", "valor")
    )
    label_counts = materialize(
        labels.filter(isnotnull("valor"))
        .groupBy("columna", "valor")
        .agg(F.count("*").alias("filas"))
        .withColumn("limpio", clean_text("valor", stop_words))
    )
    variant_counts = label_counts.groupBy("columna", "limpio").agg(
        F.count("*").alias("variantes")
    )
    joined = lookup_join(label_counts, variant_counts, ["columna", "limpio"])
    return joined.select("columna", "valor", "limpio", "filas", "variantes")
