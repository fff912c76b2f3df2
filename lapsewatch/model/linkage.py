"""Unsupervised record linkage to tell repeat customers from people sharing a name or document.

Uses the Fellegi-Sunter model (JASA 1969): each field agrees with probability *m* if two records
belong to the same holder, and with probability *u* otherwise. Both are fitted by EM on agreement
pattern counts, so the pairs are scanned once regardless of the number of iterations.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapsewatch.functions.text import clean_text, fold_name
from lapsewatch.functions.values import nan_as_null
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.reshape import unpivot_columns, create_small_dataframe
from lapsewatch.storage.scratch import materialize

MATCH_FIELDS = ("nombre", "documento", "edad", "localidad")
AGREEMENT_COLUMNS = tuple(f"igual_{field}" for field in MATCH_FIELDS)
# To limit skew, a common name or document is joined in tiles of about this many profiles per side.
PROFILES_PER_TILE = 1_000

_MAX_ITERATIONS = 1_000


def profiles(export: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Normalize `MATCH_FIELDS` and deduplicate on them, keeping each profile's lowest `fila`."""
    grouped = export.groupBy("tomador", "documento_cliente", "edad", "localidad_venta")
    text_exprs = {
        "nombre": fold_name("tomador"),
        "documento": regexp_replace("documento_cliente", "[^0-9]", ""),
        "localidad": clean_text("localidad_venta", stop_words),
    }
    values = {name: nullif(expr, lit("")) for name, expr in text_exprs.items()}
    deduplicated = grouped.agg(F.min("fila").alias("fila"))
    normalized = deduplicated.withColumns({**values, "edad": nan_as_null("edad")})
    return normalized.groupBy(*MATCH_FIELDS).agg(F.min("fila").alias("fila"))


def candidate_pairs(profiles_df: DataFrame) -> DataFrame:
    """Return all pairs of materialized `profiles` that share a name or a document.

    Each pair has `fila_a` < `fila_b` and the `AGREEMENT_COLUMNS`, which are null where either
    profile is missing the field.
    """
    by_document = _self_join_on_field(profiles_df, "documento").filter(
        "igual_nombre IS NOT TRUE"
    )
    return _self_join_on_field(profiles_df, "nombre").unionByName(by_document)


class MatchWeights(NamedTuple):
    """The prior `odds` that two profiles match, and each field's `m` and `u` probabilities."""

    odds: float
    m: np.ndarray
    u: np.ndarray

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, pattern_counts: Iterable[Sequence]
    ) -> "MatchWeights":
        """Fit the weights on materialized `profiles` and the counts of their `candidate_pairs`.

        Each item of `pattern_counts` holds the `AGREEMENT_COLUMNS` values followed by a pair count.

        Candidates are selected because they agree, so fitting on them alone would make agreement
        look uninformative. All other pairs are therefore included as non-matches, with agreement
        rates derived from value frequencies. Missing fields contribute no evidence, and `m` is
        constrained to be at least `u` so that agreement never lowers the match probability.
        """
        num_profiles, (comparable, agreeing) = (
            profiles_df.count(),
            _count_field_agreements(profiles_df),
        )
        patterns = np.array(sorted(map(tuple, pattern_counts), key=str), float)
        patterns = patterns.reshape(-1, len(MATCH_FIELDS) + 1)
        agrees = patterns[:, :-1] == 1
        differs = patterns[:, :-1] == 0
        counts = patterns[:, -1]

        matches = counts * (agrees.sum(axis=1) > differs.sum(axis=1) + 1)
        for _ in range(_MAX_ITERATIONS):
            # Laplace smoothing keeps every probability strictly between 0 and 1.
            agreeing_matches = matches @ agrees
            comparable_matches = matches @ (agrees | differs)
            u = (agreeing - agreeing_matches + 1) / (
                comparable - comparable_matches + 2
            )
            m = np.maximum((agreeing_matches + 1) / (comparable_matches + 2), u)
            prior = (matches.sum() + 1) / (
                num_profiles * (num_profiles - 1) / 2 - matches.sum() + 1
            )
            odds = prior * np.prod(
                (m / u) ** agrees * ((1 - m) / (1 - u)) ** differs, axis=1
            )
            previous_matches = matches
            matches = counts * odds / (1 + odds)
            if np.allclose(matches, previous_matches, rtol=1e-10):
                break
        return cls(float(prior), m, u)

    def probability(self) -> Column:
        """Return a pair's match probability given its `AGREEMENT_COLUMNS`."""
        odds = lit(self.odds)
        for name, m, u in zip(AGREEMENT_COLUMNS, self.m.tolist(), self.u.tolist()):
            odds *= (
                when(col(name), m / u)
                .when(~col(name), (1 - m) / (1 - u))
                .otherwise(1.0)
            )
        return 1 / (1 + 1 / odds)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the `m` and `u` probabilities as a DataFrame with one row per `field`."""
        return create_small_dataframe(
            spark, zip(MATCH_FIELDS, self.m, self.u), "field string, m double, u double"
        )


def link_holders(
    export: DataFrame, stop_words: frozenset[str]
) -> tuple[DataFrame, MatchWeights]:
    """Return the export's `candidate_pairs` with their match `probability`, and the weights."""
    profiles_df = materialize(profiles(export, stop_words))
    pairs = materialize(candidate_pairs(profiles_df))
    weights = MatchWeights.fit(
        profiles_df, pairs.groupBy(*AGREEMENT_COLUMNS).count().collect()
    )
    return pairs.withColumn("probability", weights.probability()), weights


def _self_join_on_field(profiles_df: DataFrame, field: str) -> DataFrame:
    """Return each pair sharing `field` once, salting the join to spread hot keys across tasks."""
    sizes = profiles_df.groupBy(field).count().filter("count > 1")
    salt_counts = sizes.select(
        field, ceil(col("count") / PROFILES_PER_TILE).alias("bands")
    )
    salt = pmod(xxhash64("fila"), "bands")
    profile = struct("fila", *MATCH_FIELDS)
    df = lookup_join(profiles_df, salt_counts, [field], "inner")
    high_salts = sequence(salt, col("bands") - 1)
    low_salts = sequence(lit(0), salt)
    left = df.select(
        field, salt.alias("low"), explode(high_salts).alias("high"), profile.alias("a")
    )
    right = df.select(
        field, explode(low_salts).alias("low"), salt.alias("high"), profile.alias("b")
    )
    pairs = left.join(right.hint("merge"), [field, "low", "high"])
    return pairs.filter("low < high OR a.fila < b.fila").selectExpr(
        "least(a.fila, b.fila) AS fila_a",
        "greatest(a.fila, b.fila) AS fila_b",
        *[
            f"a.{name} = b.{name} AS {agreement}"
            for name, agreement in zip(MATCH_FIELDS, AGREEMENT_COLUMNS)
        ],
    )


def _count_field_agreements(profiles_df: DataFrame) -> np.ndarray:
    """For each field, count the profile pairs where both are non-null and the pairs that agree."""
    strings_df = profiles_df.select(
        [col(field).cast("string") for field in MATCH_FIELDS]
    )
    counts = (
        unpivot_columns(strings_df, MATCH_FIELDS)
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    size = col("count").cast("double")
    num_non_null = F.sum(size)
    pair_counts = counts.groupBy("feature").agg(
        num_non_null * (num_non_null - 1) / 2, F.sum(size * (size - 1.0) / 2)
    )
    by_field = {field: totals for field, *totals in pair_counts.collect()}
    return np.array([by_field.get(field, (0, 0)) for field in MATCH_FIELDS], float).T
