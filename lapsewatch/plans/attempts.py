"""Collection attempt records, counts by outcome and collection performance metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_size,
    col,
    count_distinct,
    count_if,
    datediff,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from lapsewatch.functions.payloads import attempts, invoices
from lapsewatch.functions.shares import share_of
from lapsewatch.functions.values import recode
from lapsewatch.operators.categories import (
    CATCH_ALL,
    safe_column_name,
    count_map,
    with_support_threshold,
)
from lapsewatch.operators.joins import LookupTable
from lapsewatch.operators.ordered import quantiles, ranked_values
from lapsewatch.operators.reshape import conditional_sums
from lapsewatch.plans.programs import CODE, first_row_per_program, sales_locality

# Comments the billing system records when closing an attempt, and their feature names.
SUCCESS_COMMENT = "Gestión de recaudo exitosa"
NOT_EXECUTED_COMMENT = "Gestión no ejecutada para el día planeado"
COMMENT_COLUMNS = {
    SUCCESS_COMMENT: "gestion_exitosa",
    "Gestión de recaudo no exitosa": "gestion_no_exitoso",
    NOT_EXECUTED_COMMENT: "gestion_no_ejecutada",
    "Gestión de recaudo cambio en cuotas de carpeta de pagos del cliente": "gestion_cambio_cuotas",
}
# Map column holding the counts of all other frequent comments.
EXTRA_COMMENT_COUNTS = "otros_comentarios"


def _attempt_lag_days() -> Column:
    return datediff("fecha_envio", "fecha_ideal").alias("dias_gestion")


def lines(export: DataFrame) -> DataFrame:
    """Explode the export into one typed row per valid attempt, with days since the due date."""
    exploded = export.select("fila", CODE, inline(attempts("gestiones_recaudo")))
    outcome_cols = ["estado", "comentario", "fecha_envio", "fecha_ideal"]
    return exploded.select(
        "fila", "posicion", CODE, *outcome_cols, _attempt_lag_days(), "mensaje"
    )


def extract_comments(payload: Column | str) -> Column:
    """Return an array of the non-null comments of valid attempts."""
    return array_compact(attempts(payload, ["comentario"])["comentario"])


def comment_counts(df: DataFrame) -> DataFrame:
    """Count attempts (`gestiones`) per program code and comment in the `comentarios` arrays.

    A code with no comments keeps one row, with a null comment and a count of 0.
    """
    exploded = df.select(CODE, explode_outer("comentarios").alias("comentario"))
    return exploded.groupBy(CODE, "comentario").agg(
        F.count("comentario").alias("gestiones")
    )


def comment_support(counts: DataFrame, min_share: float) -> DataFrame:
    """Sum `comment_counts` per comment and flag those with at least `min_share` of all attempts."""
    total = counts.agg(F.sum("gestiones")).scalar()
    support = (
        counts.filter(isnotnull("comentario"))
        .groupBy(
            lit("comentario").alias("familia"), col("comentario").alias("categoria")
        )
        .agg(F.sum("gestiones").alias("filas"), F.sum("gestiones").alias("soporte"))
    )
    return with_support_threshold(support, share_of(total, min_share))


def frequent_comments(counts: DataFrame, min_share: float) -> LookupTable:
    """Map each frequent `comentario` to its feature `columna`, in at most 1 / `min_share` rows."""
    comment = col("categoria")
    feature_name = when(
        comment.isin(*COMMENT_COLUMNS), recode(comment, COMMENT_COLUMNS)
    ).otherwise(safe_column_name(col("familia"), comment))
    frequent = comment_support(counts, min_share).filter(
        col("frecuente") & (comment != CATCH_ALL)
    )
    mapping = frequent.select(
        comment.alias("comentario"), feature_name.alias("columna")
    )
    return LookupTable(mapping, ["comentario"], likely_few=True)


def further_columns(frequent_lookup: LookupTable) -> DataFrame:
    """Return `columna`, `familia` and `categoria` of frequent comments not in `COMMENT_COLUMNS`."""
    extra_comments = frequent_lookup.rows.filter(
        ~col("comentario").isin(*COMMENT_COLUMNS)
    )
    return extra_comments.selectExpr(
        "columna", "'comentario' AS familia", "comentario AS categoria"
    )


def frequent_comment_counts(
    counts: DataFrame, frequent_lookup: LookupTable
) -> DataFrame:
    """Filter `comment_counts` to frequent comments and add their feature names."""
    feature_name = recode(col("comentario"), COMMENT_COLUMNS).alias("feature")
    return frequent_lookup.join_to(counts, "semi").select(
        CODE, "comentario", feature_name, "gestiones"
    )


def pivot_comment_counts(counts: DataFrame, frequent_lookup: LookupTable) -> DataFrame:
    """Pivot `comment_counts` to one row per code: four fixed columns and `EXTRA_COMMENT_COUNTS`.

    The fixed columns always exist and are 0 for rare comments. Other columns of `counts` are
    preserved and must be functionally dependent on the code.
    """
    feature_name = col("columna")
    attempt_count = col("gestiones")
    fixed_cols = COMMENT_COLUMNS.values()
    fixed_counts = conditional_sums(
        attempt_count, {name: feature_name == name for name in fixed_cols}
    )
    extra_counts = count_map(
        feature_name, attempt_count, further_columns(frequent_lookup)
    ).alias(EXTRA_COMMENT_COUNTS)
    group_cols = counts.drop("comentario", "gestiones").columns
    return (
        frequent_lookup.join_to(counts)
        .groupBy(group_cols)
        .agg(*fixed_counts, extra_counts)
    )


def lag_distribution(export: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the days from due date to attempt, per comment."""
    attempts_df = _program_attempts(
        export, ["comentario", "fecha_envio", "fecha_ideal"]
    )
    ranked = ranked_values(
        attempts_df.select("comentario", _attempt_lag_days()),
        ["comentario"],
        "dias_gestion",
    )
    lag, count = col("dias_gestion"), col("count")
    return ranked.groupBy("comentario").agg(
        F.sum(count).alias("gestiones"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("anticipadas"),
        (F.sum(lag * count) / F.sum(count)).alias("media"),
        F.min(lag).alias("minimo"),
        *quantiles("dias_gestion", {"mediana": Fraction(1, 2), "p90": Fraction(9, 10)}),
        F.max(lag).alias("maximo"),
    )


def success_by_locality(export: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Aggregate attempts and their outcomes by cleaned sales locality and due month."""
    return (
        _program_attempts(
            export, ["comentario", "fecha_ideal"], sales_locality(stop_words)
        )
        .groupBy("localidad", trunc("fecha_ideal", "month").alias("mes"))
        .agg(
            F.count("*").alias("gestiones"),
            count_distinct(CODE).alias("programas"),
            count_if(col("comentario") == SUCCESS_COMMENT).alias("exitosas"),
            count_if(col("comentario") == NOT_EXECUTED_COMMENT).alias("no_ejecutadas"),
        )
        .withColumn("tasa_exito", col("exitosas") / col("gestiones"))
    )


def failure_streaks(export: DataFrame) -> DataFrame:
    """Compute each program's longest and current streak of unsuccessful attempts by due date.

    Streaks are aggregated within each row, so only four values per row are shuffled.
    """

    def update_streaks(acc: Column, attempt: Column) -> Column:
        succeeded = attempt["comentario"] == SUCCESS_COMMENT
        current_streak = when(succeeded, 0).otherwise(acc["racha_actual"] + 1)
        last_success = when(succeeded, attempt["fecha_ideal"]).otherwise(
            acc["ultimo_exito"]
        )
        return struct(
            (acc["gestiones"] + 1).alias("gestiones"),
            greatest(acc["racha_maxima"], current_streak).alias("racha_maxima"),
            current_streak.alias("racha_actual"),
            last_success.alias("ultimo_exito"),
        )

    def to_sort_key(attempt: Column) -> Column:
        sort_fields = ("fecha_ideal", "posicion", "comentario")
        return struct(*[attempt[name].alias(name) for name in sort_fields])

    parsed_attempts = attempts("gestiones_recaudo", ["comentario", "fecha_ideal"])
    initial_state = expr(
        "struct(0L gestiones, 0L racha_maxima, 0L racha_actual, date(NULL) ultimo_exito)"
    )
    streaks = aggregate(
        sort_array(transform(parsed_attempts, to_sort_key)),
        initial_state,
        update_streaks,
    )
    programs_df = first_row_per_program(export, streaks.alias("rachas"))
    return programs_df.select(CODE, "rachas.*").filter("gestiones > 0")


def invoice_outcomes(export: DataFrame) -> DataFrame:
    """Return each invoice's outcome, count of attempts due in its period and first collection date.

    Invoices and attempts are arrays in the same export row, so no range join is needed.
    """
    invoice_fields = ["cuota_con_descuento", "periodo_inicial", "periodo_final"]
    attempt_dates = transform(
        attempts("gestiones_recaudo", ["comentario", "fecha_envio", "fecha_ideal"]),
        lambda attempt: struct(
            attempt["fecha_ideal"].alias("due"),
            when(
                attempt["comentario"] == SUCCESS_COMMENT, attempt["fecha_envio"]
            ).alias("collected"),
        ),
    )
    programs_df = first_row_per_program(
        export,
        invoices("cuotas", invoice_fields).alias("facturas"),
        attempt_dates.alias("intentos"),
    )
    period = col("periodo_inicial"), col("periodo_final")
    matched = programs_df.select(CODE, "intentos", inline("facturas")).withColumn(
        "intentos",
        F.filter("intentos", lambda attempt: attempt["due"].between(*period)),
    )
    outcome = (
        when(isnotnull("fecha_cobro"), "collected")
        .when(col("gestiones") > 0, "failed")
        .otherwise("not_attempted")
    )
    return matched.select(
        CODE,
        "posicion",
        "cuota_con_descuento",
        zeroifnull(array_size("intentos")).cast("bigint").alias("gestiones"),
        array_min("intentos.collected").alias("fecha_cobro"),
    ).withColumn("resultado", outcome)


def _program_attempts(
    export: DataFrame, fields: list[str], *columns: Column | str
) -> DataFrame:
    """Explode the valid attempts in each program's first export row, keeping its `columns`."""
    parsed_attempts = attempts("gestiones_recaudo", fields).alias("intentos")
    programs_df = first_row_per_program(export, parsed_attempts, *columns)
    return programs_df.select("*", inline("intentos")).drop("intentos")
