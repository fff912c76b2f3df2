"""Clean the program export: deduplicate, drop malformed rows, and impute fees and tenure.

Step order affects the result. Deduplication runs first, on raw rows, so a malformed row can be kept
over a valid duplicate. The snapshot time is computed next, before any rows are filtered out. Each
mean is computed over the valid rows before any values are imputed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import elapsed_days, parse_time
from lapsewatch.functions.status import state
from lapsewatch.functions.text import clean_text
from lapsewatch.functions.values import (
    fill_missing_category,
    nan_as_null,
    nullify_matching,
    parse_number,
)
from lapsewatch.operators.dedup import first_per_key, nulls_last_keys
from lapsewatch.operators.means import (
    mean_column_name,
    mean_aggregates,
    with_group_means,
)
from lapsewatch.operators.memo import map_labels
from lapsewatch.schemas import OVERFLOW_COLUMN
from lapsewatch.storage.scratch import materialize

CODE = "codigo_programa"
# A program that changed status is exported once per status, so the code alone is not a unique key.
PROGRAM_KEY = (CODE, "estado_actual")
# Columns that identify a row's position in the source export.
EXPORT_POSITION = ("fila",)
WORKBOOK_POSITION = ("file_name", "sheet_row")

HOUSEHOLD_SIZE_COLUMNS = ("q_personas", "q_mascotas")
FEE_COLUMNS = ("valor_cuota_1", "valor_ultima_cuota")
CORPORATE, FAMILY = "Empresarial", "Familiar"

CLEAN_COLUMNS = (
    "fila",
    CODE,
    "estado",
    "tomador",
    "id_tomador",
    "edad",
    *HOUSEHOLD_SIZE_COLUMNS,
    "fecha_solicitud",
    "fecha_rescindido",
    *FEE_COLUMNS,
    "dia_pago_cuota",
)


def holder_id(document: Column) -> Column:
    """Return the holder's document ID, or null if empty or marked unreliable by a capital C or M."""
    return nullify_matching(document, "[CM]")


def sales_locality(stop_words: frozenset[str]) -> Column:
    """Return the normalized sales locality, aliased as `localidad`."""
    return _clean_locality(stop_words, col("localidad_venta")).alias("localidad")


def with_sales_locality(
    rows: DataFrame, stop_words: frozenset[str], source: DataFrame
) -> DataFrame:
    """Add `sales_locality` to rows from a stored `source`, normalizing each frequent label once."""
    raw_df = rows.withColumn("localidad", col("localidad_venta"))
    source_labels = source.select("localidad_venta")
    return map_labels(
        raw_df, "localidad", partial(_clean_locality, stop_words), source_labels
    )


def _clean_locality(stop_words: frozenset[str], raw: Column) -> Column:
    return fill_missing_category(clean_text(raw, stop_words))


def parse_export(export: DataFrame) -> DataFrame:
    """Parse the export's mixed-type columns and record any rejection reason in `defecto`."""
    raw_cancelled_at = col("fecha_rescindido")
    cancelled_at = parse_time(raw_cancelled_at)
    program_type = col("tipo_programa")
    rejection_reason = (
        when(col(OVERFLOW_COLUMN).isNotNull(), "overflow")
        .when(program_type.isNull(), "no_type")
        .when(raw_cancelled_at.isNotNull() & cancelled_at.isNull(), "shifted")
        .when(program_type == CORPORATE, "corporate")
    )
    return export.withColumns(
        {
            "defecto": rejection_reason,
            "estado": state("estado_actual"),
            "id_tomador": holder_id(col("documento_cliente")),
            "edad": nan_as_null("edad"),
            "q_personas": col("inscritos_activos"),
            "q_mascotas": col("mascotas_activas"),
            "fecha_rescindido": cancelled_at,
            "valor_cuota_1": parse_number(col("valor_cuota_1")),
            "valor_ultima_cuota": nan_as_null("valor_ultima_cuota"),
            "dia_pago_cuota": dayofmonth("fecha_ideal_pago"),
        }
    )


def application_order(position: Sequence[str]) -> list[Column | str]:
    """Return sort keys for ascending application time, nulls last, with ties broken by position."""
    return [*nulls_last_keys("fecha_solicitud"), *position]


def earliest_applications(
    rows: DataFrame,
    columns: Sequence[str],
    position: Sequence[str] = EXPORT_POSITION,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by program and full status, keeping the first row in `application_order`.

    Only `columns`, the key, the position and the application time are shuffled.
    """
    projected = rows.select(
        *dict.fromkeys([*PROGRAM_KEY, *position, "fecha_solicitud", *columns])
    )
    return first_per_key(projected, PROGRAM_KEY, application_order(position), count_as)


def first_row_per_program(export: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the code and `columns` of each program's first export row, excluding null codes.

    The columns are computed before the shuffle, so only parsed payloads are shuffled.
    """
    keyed_rows = export.filter(col(CODE).isNotNull()).select(CODE, "fila", *columns)
    return first_per_key(keyed_rows, [CODE], ["fila"]).drop("fila")


def sound(programs: DataFrame) -> DataFrame:
    """Filter out malformed and corporate rows from the parsed export."""
    return programs.filter(col("defecto").isNull()).drop("defecto")


def has_household_size() -> Column:
    """Check that the person and pet counts are non-null, as fee and tenure imputation require."""
    return isnotnull("q_personas") & isnotnull("q_mascotas")


def clean_export(
    export: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Parse and deduplicate the export, then select `columns` from the valid rows."""
    return sound(
        earliest_applications(parse_export(export), [*columns, "defecto"])
    ).select(*columns)


def business_lines(export: DataFrame) -> DataFrame:
    """Count deduplicated rows in the corporate and family lines, including malformed rows."""
    return (
        earliest_applications(export, ["tipo_programa"])
        .filter(col("tipo_programa").isin(CORPORATE, FAMILY))
        .groupBy("tipo_programa")
        .agg(count("*").alias("filas"))
    )


def with_days_held(programs: DataFrame) -> DataFrame:
    """Add the end time (`fecha_fin`) and the whole days from application to end (`dias`).

    Without a cancellation, the end defaults to the snapshot: the latest application in `programs`.
    """
    snapshot_time = programs.agg(F.max("fecha_solicitud")).scalar()
    with_end_time = programs.withColumn(
        "fecha_fin", coalesce("fecha_rescindido", snapshot_time)
    )
    return with_end_time.withColumn(
        "dias", elapsed_days(col("fecha_solicitud"), col("fecha_fin"))
    )


def filter_repairable(programs: DataFrame) -> DataFrame:
    """Add days held to deduplicated `programs` and keep valid rows with a known household size."""
    return sound(with_days_held(programs)).filter(has_household_size())


def with_fees_imputed(with_means: DataFrame) -> DataFrame:
    """Impute both fees with their group means where the first fee is null, and set `imputado`.

    A valid last fee is overwritten too, so the fee change never mixes imputed and observed values.
    """
    is_missing = col("valor_cuota_1").isNull()
    fees = {
        fee: when(is_missing, col(mean_column_name(fee))).otherwise(col(fee))
        for fee in FEE_COLUMNS
    }
    return with_means.withColumns({**fees, "imputado": is_missing})


def with_tenure_imputed(with_means: DataFrame) -> DataFrame:
    """Add `duracion`: the days held if positive, otherwise the group mean."""
    days = col("dias")
    return with_means.withColumn(
        "duracion", when(days > 0, days).otherwise(col(mean_column_name("dias")))
    )


def imputed_fees(export: DataFrame) -> DataFrame:
    """Return each clean row's fees, imputed by household size.

    Rows missing both the first fee and the household size are dropped.
    """
    programs = materialize(
        clean_export(export, ["fila", CODE, *HOUSEHOLD_SIZE_COLUMNS, *FEE_COLUMNS])
    )
    imputable = programs.filter(isnotnull("valor_cuota_1") | has_household_size())
    imputed = with_fees_imputed(
        with_group_means(imputable, HOUSEHOLD_SIZE_COLUMNS, FEE_COLUMNS)
    )
    return imputed.select("fila", CODE, *FEE_COLUMNS, "imputado")


def tenures(export: DataFrame) -> DataFrame:
    """Return each clean row's end time, days held and imputed tenure."""
    programs = _repairable_rows(export, [])
    imputed = with_tenure_imputed(
        with_group_means(programs, HOUSEHOLD_SIZE_COLUMNS, ["dias"])
    )
    return imputed.select("fila", CODE, "fecha_fin", "dias", "duracion")


def imputation_summary(export: DataFrame) -> DataFrame:
    """Return the means and the row counts for fee and tenure imputation, per household size."""
    return (
        _repairable_rows(export, FEE_COLUMNS)
        .groupBy(*HOUSEHOLD_SIZE_COLUMNS)
        .agg(
            count("*").alias("filas"),
            *mean_aggregates([*FEE_COLUMNS, "dias"]),
            count_if(isnull("valor_cuota_1")).alias("sin_cuota"),
            count_if(zeroifnull("dias") <= 0).alias("sin_duracion"),
        )
    )


def _repairable_rows(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    required_columns = [
        *HOUSEHOLD_SIZE_COLUMNS,
        "fecha_rescindido",
        "defecto",
        *columns,
    ]
    return filter_repairable(
        materialize(earliest_applications(parse_export(export), required_columns))
    )
