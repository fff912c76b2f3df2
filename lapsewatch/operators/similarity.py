"""Fuzzy join on strings with a Levenshtein distance of at most 1."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    transform,
    xxhash64,
)

from lapsewatch.operators.joins import lookup_join
from lapsewatch.storage.scratch import materialize

_NUM_SEGMENTS = 4


def one_edit_pairs(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all `probe` and `text` pairs with an edit `distance` of 0 or 1.

    Matching strings become equal after deleting at most one code point from each, so an
    equi-join on deletion variants finds every pair. Unlike a shared prefix or token, a shared
    variant implies near equality, which avoids a join explosion on common first names.

    Args:
        probes: Distinct rows with a `probe` column; the smaller side of the join.
        texts: Distinct rows with a `text` column. Empty strings never match on either side.

    Returns:
        The columns of both inputs, plus `distance`.
    """
    text, probe = col("text"), col("probe")
    probes = materialize(probes.filter(probe != ""))
    texts = materialize(_prefilter_candidates(probes, texts.filter(text != "")))
    candidates = lookup_join(
        texts.select("*", _deletion_variant_hashes(text)),
        probes.select("*", _deletion_variant_hashes(probe)),
        ["key"],
        "inner",
    )
    pairs = candidates.drop("key").distinct()
    return pairs.withColumn("distance", levenshtein(probe, text)).filter(
        "distance <= 1"
    )


def _deletion_variant_hashes(text: Column) -> Column:
    """Hash each single-code-point deletion of `text`. The extra position hashes `text` itself."""
    positions = sequence(lit(1), F.length(text) + 1)
    hashes = transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))
    return explode(array_distinct(hashes)).alias("key")


def _prefilter_candidates(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep texts that differ from some probe in at most one of four segments, as all matches do.

    This needs four keys per text instead of one per code point, and the semi join avoids fan-out.
    """
    text, probe = col("text"), col("probe")
    probe_keys = concat(
        *[_blocking_keys(probe, F.length(probe) + delta) for delta in (-1, 0, 1)]
    )
    matched = lookup_join(
        texts.select("*", explode(_blocking_keys(text, F.length(text))).alias("key")),
        probes.select(explode(probe_keys).alias("key")).distinct(),
        ["key"],
        "semi",
    )
    return matched.drop("key").distinct()


def _blocking_keys(text: Column, length: Column) -> Column:
    """Hash the prefix and suffix of `text` around each segment, sizing segments from `length`."""
    boundaries = [
        (length * segment / _NUM_SEGMENTS).cast("int")
        for segment in range(_NUM_SEGMENTS + 1)
    ]
    return array(
        *[
            xxhash64(length, start, left(text, start), right(text, length - end))
            for start, end in pairwise(boundaries)
        ]
    )
