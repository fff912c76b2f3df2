"""Aggregate risk per active program and compare it across runs and against actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.status import INACTIVE, state
from lapsewatch.operators.dedup import nulls_last_keys
from lapsewatch.plans.households import PLAN_KEY
from lapsewatch.plans.programs import CODE, EXPORT_POSITION


def risk_by_program(scored: DataFrame) -> DataFrame:
    """Return the row count, maximum probability and whether any row is flagged, per program code."""
    return (
        scored.filter(isnotnull(CODE))
        .groupBy(CODE)
        .agg(
            count("*").alias("registros"),
            F.max("probability").alias("probability"),
            (F.max("prediction") == 1).alias("flagged"),
        )
    )


def combined_risks(partial_risks: DataFrame) -> DataFrame:
    """Merge partial `risk_by_program` results, equivalent to aggregating all their rows at once."""
    return partial_risks.groupBy(CODE).agg(
        F.sum("registros").alias("registros"),
        F.max("probability").alias("probability"),
        bool_or("flagged").alias("flagged"),
    )


def fees_at_risk(
    active_rows: DataFrame, position: Sequence[str] = EXPORT_POSITION
) -> DataFrame:
    """Count a run's programs and sum their last fees per locality and plan, overall and flagged.

    Each program is counted once, using its first active row, and is flagged if any of its rows is.
    """
    group_keys = ["localidad", "nombre_plan"]
    sort_key = struct(
        *position, *[key for name in PLAN_KEY for key in nulls_last_keys(name)]
    )
    by_program = (
        active_rows.filter(isnotnull(CODE))
        .groupBy(CODE)
        .agg(
            min_by(struct(*group_keys, "valor_ultima_cuota"), sort_key).alias("first"),
            (F.max("results") == 1).alias("flagged"),
        )
    )
    fee = col("valor_ultima_cuota")
    total_fees = F.sum(fee)
    flagged_fees = F.sum(when(col("flagged"), fee).otherwise(0))
    return (
        by_program.select("first.*", "flagged")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("programas"),
            total_fees.alias("cuota_total"),
            count_if("flagged").alias("marcados"),
            flagged_fees.alias("cuota_en_riesgo"),
            try_divide(flagged_fees, total_fees).alias("participacion"),
        )
    )


def compare_watchlists(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Classify the flag of each program on either watchlist as new, dropped, kept or never set."""
    was_flagged = col("flagged_antes")
    is_flagged = col("flagged_ahora")
    joined = previous.select(CODE, col("flagged").alias("flagged_antes")).join(
        current.select(CODE, col("flagged").alias("flagged_ahora")), CODE, "full"
    )
    active_columns = was_flagged.isNotNull().alias(
        "activo_antes"
    ), is_flagged.isNotNull().alias("activo_ahora")
    change = (
        when(was_flagged & is_flagged, "kept")
        .when(is_flagged, "new")
        .when(was_flagged, "dropped")
        .otherwise("never")
    )
    return (
        joined.select(CODE, *active_columns, was_flagged, is_flagged)
        .fillna(False)
        .withColumn("cambio", change)
    )


def with_outcomes(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `cancelado`, which is true if any row in `updates` shows the program as inactive."""
    cancellations = updates.groupBy(CODE).agg(
        bool_or(state("estado_actual") == INACTIVE).alias("cancelado")
    )
    outcomes = watchlist.select(CODE, "probability", "flagged").join(
        cancellations, CODE, "left"
    )
    return outcomes.fillna(False, ["cancelado"])


def compute_flag_metrics(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the flags' precision, recall and lift over a random baseline."""
    flagged_count = count_if("flagged")
    cancelled_count = count_if("cancelado")
    true_positives = count_if(col("flagged") & col("cancelado"))
    precision = try_divide(true_positives, flagged_count)
    return outcomes.agg(
        count("*").alias("programas"),
        flagged_count.alias("flagged"),
        cancelled_count.alias("cancelados"),
        precision.alias("precision"),
        try_divide(true_positives, cancelled_count).alias("recall"),
        try_divide(precision * count("*"), cancelled_count).alias("lift"),
    )
