"""Parse program status logs and count the cancellations reversed by a later reactivation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import parse_leading_date
from lapsewatch.functions.status import ACTIVE, INACTIVE, detail, state
from lapsewatch.functions.text import clean_text
from lapsewatch.functions.values import evaluate_once, recode
from lapsewatch.operators.dedup import last_per_key
from lapsewatch.operators.joins import lookup_join
from lapsewatch.plans.programs import CODE
from lapsewatch.plans.updates import CUTOFF, initial_export_as_update

# Default reason for cancellations that don't specify one.
NO_REASON = "inactivo"
# Cancellation reasons that get their own count column, identified by their first word.
REASON_WORDS = (
    "admin",
    "costo",
    "fallecimiento",
    NO_REASON,
    "incumplimiento",
    "influencia",
    "mala",
    "recuperado",
    "ubicacion",
    "voluntario",
)
REASON_COUNT_COLUMNS = {f"inactivo{word}": word for word in REASON_WORDS}

_DATE_LENGTH = len("yyyy-MM-dd")


def parse_status_log(log: Column | str) -> Column:
    """The statuses of a log such as "2020-01-31 Activo; 2021-02-01 Inactivo - Costo", oldest first.

    Pieces that don't start with a real date and a space are skipped.
    """

    def parse_entry(entry: Column, position: Column) -> Column:
        has_separator = substring(entry, _DATE_LENGTH + 1, 1) == " "
        return struct(
            when(has_separator, parse_leading_date(entry)).alias("date"),
            position.alias("position"),
            substr(entry, lit(_DATE_LENGTH + 2)).alias("status"),
        )

    entries = transform(split(coalesce(log, lit("")), ";"), lambda entry: trim(entry))
    valid_entries = F.filter(
        transform(entries, parse_entry), lambda entry: entry["date"].isNotNull()
    )
    return sort_array(valid_entries)["status"]


def count_reversed_cancellations(
    log: Column | str, stop_words: frozenset[str]
) -> Column:
    """Count a log's entries and its reversed cancellations, in total and by reason.

    Returns a struct of `entradas`, `previas` and `REASON_COUNT_COLUMNS`, respectively.
    """

    def extract_reason(status: Column) -> Column:
        cleaned = clean_text(coalesce(detail(status), lit("")), stop_words)
        return recode(substring_index(cleaned, " ", 1), {"": NO_REASON})

    def summarize(statuses: Column) -> Column:
        active_indices = transform(
            statuses, lambda status, i: when(state(status) == ACTIVE, i)
        )
        before_last_active = F.slice(statuses, 1, zeroifnull(array_max(active_indices)))
        cancellations = F.filter(
            before_last_active, lambda status: state(status) == INACTIVE
        )
        return evaluate_once(
            transform(cancellations, extract_reason),
            lambda reasons: _counts(statuses, reasons),
        )

    return evaluate_once(parse_status_log(log), summarize)


def past_cancellations(
    export: DataFrame, updates: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Count the log entries and reversed cancellations in each program code's latest row.

    `previas` holds the total reversed cancellations, with one additional count column per reason.
    Cancellations still in effect are excluded, so unlike the status these features don't leak the
    label. Each log is reduced to its counts before deduplicating to the latest row.
    """
    rows = initial_export_as_update(export).unionByName(updates).filter(isnotnull(CODE))
    counts = count_reversed_cancellations("estados", stop_words).alias("counts")
    latest = last_per_key(
        rows.select(CODE, CUTOFF, "fila", counts), [CODE], [CUTOFF, "fila"]
    )
    return latest.select(CODE, "counts.*")


def with_past_cancellations(
    features: DataFrame, export: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Add `REASON_COUNT_COLUMNS` to each feature row, using the log of its source export row.

    A newer row's log could leak the label by counting the cancellation being predicted.
    """
    counts = inline(array(count_reversed_cancellations("estados", stop_words)))
    return lookup_join(
        features,
        export.select("fila", counts).select("fila", *REASON_COUNT_COLUMNS),
        ["fila"],
    )


def _counts(statuses: Column, reasons: Column) -> Column:
    arrays = {"entradas": statuses, "previas": reasons}
    arrays |= {
        name: F.filter(reasons, lit(reason).eqNullSafe)
        for name, reason in REASON_COUNT_COLUMNS.items()
    }
    return struct(
        *[size(items).cast("bigint").alias(name) for name, items in arrays.items()]
    )
