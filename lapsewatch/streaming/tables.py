"""Streaming aggregations over export and roster rows.

Rows can arrive months late and must still be included, so none of these jobs sets a watermark.
State holds one narrow row per key and never a payload; `create_session_builder` configures RocksDB
to store it off-heap. Results are independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, trunc

from lapsewatch.functions.dates import parse_time
from lapsewatch.functions.payloads import invoice_totals
from lapsewatch.functions.status import INACTIVE, detail, state
from lapsewatch.operators.dedup import last_per_key
from lapsewatch.plans import households
from lapsewatch.plans.invoices import discount_features
from lapsewatch.plans.programs import CODE, PROGRAM_KEY, earliest_applications
from lapsewatch.plans.updates import CUTOFF
from lapsewatch.streaming.sinks import StreamJob, count_distinct_into, upsert_into


def deduplicate_programs(export: DataFrame, output_dir: str) -> StreamJob:
    """Keep the earliest application per program and status, with the row count in `copias`."""
    earliest_df = earliest_applications(export, ["tipo_programa"], count_as="copias")
    return upsert_into(earliest_df, PROGRAM_KEY, output_dir)


def summarize_invoices(updates: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each program's discount features, computed from its latest row only."""
    invoices_df = updates.filter(isnotnull(CODE)).select(
        CODE, CUTOFF, "fila", invoice_totals("cuotas").alias("facturas")
    )
    latest_df = last_per_key(invoices_df, [CODE], [CUTOFF, "fila"])
    summary_df = latest_df.select(
        CODE, CUTOFF, "fila", *discount_features(col("facturas"))
    )
    return upsert_into(summary_df, [CODE], output_dir)


def count_cancellations(updates: DataFrame, output_dir: str) -> StreamJob:
    """Maintain a count of distinct cancelled programs by week (starting Monday) and reason."""
    week = trunc(parse_time(col("fecha_rescindido")), "week")
    cancellations_df = (
        updates.filter(state("estado_actual") == INACTIVE)
        .select(week.alias("semana"), detail("estado_actual").alias("motivo"), CODE)
        .dropna(subset=["semana", CODE])
    )
    return count_distinct_into(
        cancellations_df, ["semana", "motivo"], "programas", output_dir
    )


def validate_households(
    roster: DataFrame, stop_words: frozenset[str], output_dir: str
) -> StreamJob:
    """Maintain the member count, mean age and validity flag of each holder's household."""
    return upsert_into(
        households.running_totals(roster, stop_words), [households.HOLDER], output_dir
    )
