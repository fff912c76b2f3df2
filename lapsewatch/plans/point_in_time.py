"""Point-in-time features as of a cutoff date, labelled by subsequent churn.

The main feature table leaks the target: cancellation has already truncated a cancelled program's
tenure, invoices and collection attempts. This training set includes only programs active at the
cutoff and only the data available then, matching what the model sees at inference time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    date_sub,
    datediff,
    greatest,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from lapsewatch.functions.payloads import (
    DISCOUNT_FIELDS,
    attempts,
    discount_totals,
    invoices,
)
from lapsewatch.functions.status import INACTIVE
from lapsewatch.plans import programs
from lapsewatch.plans.attempts import COMMENT_COLUMNS
from lapsewatch.plans.invoices import discount_features
from lapsewatch.plans.programs import CODE

BILLING_FEATURES = (
    "duracion",
    "q_facturas",
    "prom_perc_desc",
    "q_desc_otorgado",
    *COMMENT_COLUMNS.values(),
)


def compute_cutoff_date(export: DataFrame, days: int) -> date | None:
    """Return the latest valid application date minus `days`, or None if there is no such date."""
    latest_date = F.max("fecha_solicitud").cast("date")
    return _valid_dated_rows(export).agg(date_sub(latest_date, days)).first()[0]


def billing_features(
    export: DataFrame, horizon_days: int = 180, cutoff_date: date | None = None
) -> DataFrame:
    """Compute billing features as of `fecha_corte` and a churn label for each program active then.

    Only valid rows are used. The cutoff defaults to `horizon_days` before their latest application,
    so every program is observed for the full horizon. Billing data comes from the program's row
    with the earliest application. An invoice is included from the start of its period, and a
    collection attempt once it is both sent and due. A program's end date is the latest cancellation
    across its rows. Inactive programs with no cancellation date are excluded because their end
    date is unknown.
    """
    rows = _valid_dated_rows(export)
    cutoff = lit(cutoff_date or compute_cutoff_date(export, horizon_days)).cast("date")

    past_invoices = F.filter(
        invoices("cuotas", [*DISCOUNT_FIELDS, "periodo_inicial"]),
        lambda invoice: invoice["periodo_inicial"] <= cutoff,
    )
    past_attempts = F.filter(
        attempts("gestiones_recaudo", ["comentario", "fecha_envio", "fecha_ideal"]),
        lambda attempt: greatest(attempt["fecha_envio"], attempt["fecha_ideal"])
        <= cutoff,
    )
    billing = struct(
        discount_totals(past_invoices).alias("facturas"),
        past_attempts["comentario"].alias("comentarios"),
    )
    histories = rows.groupBy(CODE).agg(
        datediff(cutoff, F.min("fecha_solicitud")).alias("duracion"),
        datediff(F.max("fecha_rescindido"), cutoff).alias("days_left"),
        bool_or(col("estado").eqNullSafe(INACTIVE)).alias("inactive"),
        min_by(billing, struct("fecha_solicitud", "fila")).alias("billing"),
    )

    def count_attempts(comment: str) -> Column:
        matching = F.filter("billing.comentarios", lambda x: x == comment)
        return zeroifnull(array_size(matching)).cast("bigint")

    return histories.filter(
        "duracion >= 0 AND coalesce(days_left > 0, NOT inactive)"
    ).select(
        CODE,
        cutoff.alias("fecha_corte"),
        "duracion",
        *discount_features(col("billing.facturas")),
        *[
            count_attempts(comment).alias(name)
            for comment, name in COMMENT_COLUMNS.items()
        ],
        when(col("days_left") <= horizon_days, 1).otherwise(0).alias("label"),
    )


def _valid_dated_rows(export: DataFrame) -> DataFrame:
    return programs.sound(programs.parse_export(export)).dropna(
        subset=[CODE, "fecha_solicitud"]
    )
