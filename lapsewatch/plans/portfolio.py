"""Historical churn reports by reason, cohort, month, segment and tenure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from lapsewatch.functions.dates import calendar_months_between
from lapsewatch.functions.status import INACTIVE, churn_label, detail
from lapsewatch.functions.values import (
    fill_missing_category,
    in_open_range,
    nan_as_null,
)
from lapsewatch.operators.ordered import OrderedGroups, product_before, sum_after
from lapsewatch.plans import programs
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.scratch import materialize

SEGMENT_COLUMNS = ("localidad", "nombre_plan", "q_mascotas")


def cancellations_by_reason(
    export: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count cancellations by year and reason, with their yearly share and total valid fees lost."""
    columns = ["estado", "estado_actual", "fecha_rescindido", "valor_ultima_cuota"]
    fee = col("valor_ultima_cuota")
    valid_fee = when(in_open_range(fee, 0, settings.fee_limit), fee).otherwise(0)
    reason_totals = materialize(
        programs.clean_export(export, columns)
        .filter(col("estado") == INACTIVE)
        .groupBy(
            year("fecha_rescindido").alias("anio"),
            detail("estado_actual").alias("motivo"),
        )
        .agg(count("*").alias("filas"), F.sum(valid_fee).alias("cuota_perdida"))
    )
    # Years have four digits, which bounds the size of the broadcast table.
    year_totals = reason_totals.groupBy(col("anio").alias("year")).agg(
        F.sum("filas").alias("total")
    )
    share = (col("filas") / col("total")).alias("participacion")
    with_total = reason_totals.join(
        broadcast(year_totals), col("anio").eqNullSafe(col("year"))
    )
    return with_total.select("anio", "motivo", "filas", share, "cuota_perdida")


def cohort_retention(export: DataFrame) -> DataFrame:
    """Compute cohort size, retained programs and retention rate by start month and months elapsed."""
    retention = (col("retenidos") / col("programas")).alias("retencion")
    return _cohort_months(export).select(
        "cohorte", "meses", "programas", "retenidos", retention
    )


def monthly_movements(export: DataFrame) -> DataFrame:
    """Count new, cancelled and active programs per calendar month, with the churn rate."""
    cancelled = col("bajas")
    active = col("vigentes")
    return (
        _cohort_months(export)
        .groupBy(add_months("cohorte", "meses").alias("mes"))
        .agg(
            F.sum(when(col("meses") == 0, col("programas")).otherwise(0)).alias(
                "altas"
            ),
            F.sum("bajas").alias("bajas"),
            F.sum("retenidos").alias("vigentes"),
        )
        .withColumn("tasa_bajas", try_divide(cancelled, active + cancelled))
    )


def _cohort_months(export: DataFrame) -> DataFrame:
    """Count cancelled and retained programs per cohort and month, up to the latest start month.

    A program's lifetime runs from its earliest application to its latest cancellation, clamped to
    at least zero months. After the first count, table sizes depend on the date range rather than
    the input row count.
    """
    start = F.min("fecha_solicitud")
    end = F.max("fecha_rescindido")
    lifetime = when(
        end.isNotNull(), greatest(calendar_months_between(start, end), lit(0))
    )
    lifetime_counts = materialize(
        programs.clean_export(export, [CODE, "fecha_solicitud", "fecha_rescindido"])
        .dropna(subset=[CODE, "fecha_solicitud"])
        .groupBy(CODE)
        .agg(trunc(start, "month").alias("cohorte"), lifetime.alias("meses"))
        .groupBy("cohorte", "meses")
        .agg(count("*").alias("bajas"))
    )
    cohort_age = calendar_months_between(col("cohorte"), col("last_month"))
    month_spine = (
        lifetime_counts.groupBy("cohorte")
        .agg(F.sum("bajas").alias("programas"))
        .withColumn("last_month", lifetime_counts.agg(F.max("cohorte")).scalar())
        .withColumn("meses", explode(sequence(lit(0), cohort_age)))
    )
    cumulative_cancellations = F.sum("bajas").over(
        Window.partitionBy("cohorte").orderBy("meses")
    )
    return (
        month_spine.join(lifetime_counts, ["cohorte", "meses"], "left")
        .fillna(0, ["bajas"])
        .withColumn("retenidos", col("programas") - cumulative_cancellations)
    )


def churn_by_segment(features: DataFrame) -> DataFrame:
    """Compute churn rate and lift for every combination of `SEGMENT_COLUMNS`, including subtotals.

    Rolled-up dimensions are null. The cube runs on pre-aggregated counts rather than feature rows.
    """
    segment_counts = materialize(
        features.withColumn("label", churn_label("estado"))
        .filter(isnotnull("label"))
        .groupBy(*[fill_missing_category(name).alias(name) for name in SEGMENT_COLUMNS])
        .agg(count("*").alias("filas"), F.sum("label").alias("inactivos"))
    )
    churn_rate = F.sum("inactivos") / F.sum("filas")
    return (
        segment_counts.cube(*SEGMENT_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in ("filas", "inactivos")],
            churn_rate.alias("tasa")
        )
        .withColumn("lift", try_divide("tasa", segment_counts.agg(churn_rate).scalar()))
    )


def survival_by_plan(features: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per plan; active programs are right-censored."""
    tenure_counts = (
        features.withColumn("label", churn_label("estado"))
        .filter(isnotnull("label") & (nan_as_null("duracion") > 0))
        .groupBy(fill_missing_category("nombre_plan").alias("nombre_plan"), "duracion")
        .agg(count("*").alias("filas"), F.sum("label").alias("bajas"))
    )
    at_risk = col("filas") + col("outlasting")
    conditional_survival = 1 - col("bajas") / at_risk
    steps = (
        OrderedGroups.of(tenure_counts, ["nombre_plan"], ["duracion"])
        .with_running(outlasting=sum_after("filas"))
        .with_running(survived=product_before(conditional_survival))
        .rows()
    )
    return steps.filter(col("bajas") > 0).select(
        "nombre_plan",
        "duracion",
        "bajas",
        at_risk.alias("en_riesgo"),
        (col("survived") * conditional_survival).alias("supervivencia"),
    )
