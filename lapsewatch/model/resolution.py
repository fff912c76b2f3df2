"""Entity resolution: assign one customer ID to matching profiles without enumerating all pairs.

Thresholding the pairs from `linkage` is quadratic in the frequency of the most common name.
However, a pair's match probability depends only on which fields are non-null in both profiles and
which of those agree. Each profile is therefore assigned to one *block* per subset of fields it
could share, at most twelve. Block sizes give the pair count for each agreement pattern. Within a
block, profiles are grouped by their non-null fields, and one edge to a group's first profile
replaces the edges to all of its members. Field sets are represented as bitmasks.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from lapsewatch.model.linkage import (
    AGREEMENT_COLUMNS,
    MATCH_FIELDS,
    MatchWeights,
    profiles,
)
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.storage.scratch import materialize

_FIELD_BITS = {field: 1 << index for index, field in enumerate(MATCH_FIELDS)}
_NAME_OR_DOCUMENT_MASK = _FIELD_BITS["nombre"] | _FIELD_BITS["documento"]
_BLOCKING_MASKS = [
    mask for mask in range(1 << len(MATCH_FIELDS)) if mask & _NAME_OR_DOCUMENT_MASK
]


class ResolutionResult(NamedTuple):
    """The resolved `customers` and the match `weights` used to resolve them.

    `customers` has each profile's `fila` and `MATCH_FIELDS`, its customer ID (`cliente`, the
    customer's lowest `fila`), and that customer's profile count (`perfiles`).
    """

    customers: DataFrame
    weights: MatchWeights


def resolve_holders(
    export: DataFrame, stop_words: frozenset[str], threshold: float = 0.9
) -> ResolutionResult:
    """Cluster profiles that are transitively linked by matches with probability >= `threshold`.

    Equivalent to the connected components of the thresholded pairs from `linkage.link_holders`. A
    profile with neither a name nor a document is a singleton, and an empty export returns no rows.
    """
    profiles_df = materialize(profiles(export, stop_words))
    entries = _build_block_entries(profiles_df)
    blocks = LookupTable(_blocks(entries), ["block"])
    weights = MatchWeights.fit(profiles_df, _count_agreement_patterns(blocks.rows))

    # Agreement beyond the blocking fields never lowers the probability, so this is a lower bound.
    candidates = blocks.join_to(entries, "inner").withColumn("other", explode("kinds"))
    compared = col("known").bitwiseAND(col("other.known"))
    shared = col("block.shared")
    agreements = [
        when(_has_field(compared, field), _has_field(shared, field))
        for field in MATCH_FIELDS
    ]
    comparisons = candidates.withColumns(dict(zip(AGREEMENT_COLUMNS, agreements)))
    edges = comparisons.filter(weights.probability() >= threshold).selectExpr(
        "fila a", "other.first b"
    )

    linked = lookup_join(
        profiles_df, connected_components(edges).toDF("fila", "cliente"), ["fila"]
    )
    resolved = materialize(linked.withColumn("cliente", coalesce("cliente", "fila")))
    sizes = resolved.groupBy("cliente").agg(count("*").alias("perfiles"))
    customers = lookup_join(resolved, sizes, ["cliente"]).select(
        "fila", *MATCH_FIELDS, "cliente", "perfiles"
    )
    return ResolutionResult(customers, weights)


def _build_block_entries(profiles_df: DataFrame) -> DataFrame:
    """Return one row per profile and blocking key, with the profile's non-null mask (`known`).

    The blocking key (`block`) consists of a `shared` field mask and the values of those fields.
    """
    non_null_mask = sum(
        isnotnull(field).cast("int") * bit for field, bit in _FIELD_BITS.items()
    )
    exploded = profiles_df.withColumn("known", non_null_mask).withColumn(
        "shared", explode(lit(_BLOCKING_MASKS))
    )
    values = [
        when(_has_field(col("shared"), field), col(field)).alias(field)
        for field in MATCH_FIELDS
    ]
    valid_entries = exploded.filter("(shared & known) = shared")
    return valid_entries.select(
        "fila", "known", struct("shared", *values).alias("block")
    )


def _blocks(entries: DataFrame) -> DataFrame:
    """Return the blocks that contain more than one profile.

    For each `known` mask, `kinds` lists the profile count (`size`) and lowest `fila` (`first`).
    """
    groups = entries.groupBy("block", "known").agg(
        count("*").alias("size"), F.min("fila").alias("first")
    )
    group_list = collect_list(struct("known", "size", "first")).alias("kinds")
    blocks = groups.groupBy("block").agg(group_list, F.sum("size").alias("total"))
    return blocks.filter("total > 1").drop("total")


def _count_agreement_patterns(blocks: DataFrame) -> list[tuple]:
    """Count the pairs for each pattern of `AGREEMENT_COLUMNS` using inclusion-exclusion."""
    group_pairs = blocks.withColumn("a", explode("kinds")).withColumn(
        "b", explode("kinds")
    )
    ordered_pairs = (
        "sum(cast(a.size AS decimal(17, 0)) * (b.size - int(a.known = b.known)))"
    )
    sums = group_pairs.groupBy(expr("a.known & b.known"), "block.shared").agg(
        expr(ordered_pairs)
    )
    inclusive_counts = {
        (compared, shared): int(num_pairs) // 2
        for compared, shared, num_pairs in sums.collect()
    }

    exact_counts = dict.fromkeys(inclusive_counts, 0)
    for (compared, shared), mask in product(inclusive_counts, _BLOCKING_MASKS):
        if mask & shared == shared:
            sign = (-1) ** (mask ^ shared).bit_count()
            exact_counts[compared, shared] += sign * inclusive_counts.get(
                (compared, mask), 0
            )
    return [
        (
            *[
                bool(shared & bit) if compared & bit else None
                for bit in _FIELD_BITS.values()
            ],
            num_pairs,
        )
        for (compared, shared), num_pairs in exact_counts.items()
        if num_pairs
    ]


def _has_field(mask: Column, field: str) -> Column:
    return mask.bitwiseAND(_FIELD_BITS[field]) > 0
