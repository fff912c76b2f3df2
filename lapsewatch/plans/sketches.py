"""Approximate statistics for checking fixed limits and thresholds, using bounded, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from lapsewatch.functions.shares import share_of
from lapsewatch.functions.text import clean_text
from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.operators.memo import map_labels
from lapsewatch.plans.households import CATEGORY_FAMILIES, HOLDER

PERCENTILES = (1, 25, 50, 75, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2 ** 14, with a standard error of 0.8% above that.
_DISTINCT_SKETCH_BITS = 14


def fee_quantiles(export: DataFrame) -> DataFrame:
    """Compute approximate `PERCENTILES` of the raw last fee per household size (people and pets)."""
    group_keys = ["inscritos_activos", "mascotas_activas"]
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = (
        export.filter(nan_as_null("valor_ultima_cuota").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("filas"),
            lit(list(PERCENTILES)).alias("percentil"),
            percentile_approx(
                "valor_ultima_cuota", fractions, _QUANTILE_ACCURACY
            ).alias("valor"),
        )
    )
    exploded = quantiles.select(
        *group_keys, "filas", inline(arrays_zip("percentil", "valor"))
    )
    return exploded.select(*group_keys, "percentil", "filas", "valor")


def approx_holders_per_category(
    roster: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Count rows and estimate distinct holders per normalized profession and kinship.

    A theta sketch retains the smallest hashes, so duplicates and row order don't affect the estimate.
    """
    columns = [family.source for family in CATEGORY_FAMILIES]
    cleaned = roster
    for column in columns:
        cleaned = map_labels(
            cleaned,
            column,
            lambda raw: fill_missing_category(clean_text(raw, stop_words)),
        )
    # Hash names first because the sketch ignores empty strings.
    name_hash = when(isnotnull("nombre_tomador"), xxhash64("nombre_tomador"))
    holder_count = theta_sketch_estimate(
        theta_sketch_agg(name_hash, _DISTINCT_SKETCH_BITS)
    )
    return (
        cleaned.unpivot("nombre_tomador", columns, "columna", "categoria")
        .groupBy("columna", "categoria")
        .agg(count("*").alias("filas"), holder_count.alias("tomadores"))
    )


def heavy_hitter_holders(roster: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return row counts for holders with at least `min_share` of the roster's non-null names.

    A Misra-Gries sketch yields at most 2 / `min_share` candidates, with no false negatives. A
    second scan counts only the candidates, which avoids shuffling all names.
    """
    names = roster.select(col("nombre_tomador").alias(HOLDER)).dropna()
    candidates = names.stat.freqItems([HOLDER], min_share / 2).first()[0]
    return (
        names.filter(col(HOLDER).isin(candidates))
        .groupBy(HOLDER)
        .agg(count("*").alias("inscritos"))
        .filter(col("inscritos") >= share_of(names.agg(count("*")).scalar(), min_share))
    )
