"""Text cleaning, sentiment and term frequencies for service notes.

A note can be delivered more than once; rows with the same `nota_id` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    split,
)

from lapsewatch.functions.status import INACTIVE, state
from lapsewatch.functions.text import clean_text, sentiment_label
from lapsewatch.functions.values import nan_as_null
from lapsewatch.operators.joins import LookupTable
from lapsewatch.operators.means import mean_aggregates
from lapsewatch.plans.programs import CODE

_SCORE_COLUMNS = ("neg", "pos")


def clean_notes(notes: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Deduplicate notes and return their full text, cleaned and without stop words, as `limpio`."""
    return notes.select(
        "nota_id", clean_text("texto", stop_words).alias("limpio")
    ).distinct()


def sentiment_by_program(notes: DataFrame, window_days: int = 300) -> DataFrame:
    """Compute mean sentiment scores and a sentiment label per program.

    Only notes within `window_days` of the latest note in the table are included.
    """
    window_start = notes.agg(F.max("fecha")).scalar() - make_dt_interval(
        lit(window_days)
    )
    return (
        notes.filter(isnotnull(CODE) & (col("fecha") >= window_start))
        .select(
            "nota_id",
            CODE,
            *[nan_as_null(score).alias(score) for score in _SCORE_COLUMNS]
        )
        .distinct()
        .groupBy(CODE)
        .agg(count("*").alias("notas"), *mean_aggregates(_SCORE_COLUMNS))
        .withColumn("sentimiento", sentiment_label(col("mean_neg"), col("mean_pos")))
    )


def terms_by_status(
    notes: DataFrame, export: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Compute note, program and cancellation counts and churn rate per term, for exported programs."""
    is_cancelled = bool_or(state("estado_actual").eqNullSafe(INACTIVE)).alias(
        "cancelled"
    )
    status_lookup = LookupTable(export.groupBy(CODE).agg(is_cancelled), [CODE])
    matched_notes = status_lookup.join_to(
        notes.select("nota_id", CODE, "texto").distinct(), "inner", notes
    )
    terms = array_remove(
        array_distinct(split(clean_text("texto", stop_words), " ")), ""
    )
    return (
        matched_notes.select(explode(terms).alias("termino"), CODE, "cancelled")
        .groupBy("termino", CODE, "cancelled")
        .count()
        .groupBy("termino")
        .agg(
            F.sum("count").alias("notas"),
            count("*").alias("programas"),
            count_if("cancelled").alias("inactivos"),
        )
        .withColumn("tasa", col("inactivos") / col("programas"))
    )
