"""Deterministic sampling by row key hash, independent of row order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftright, shiftrightunsigned, xxhash64

from lapsewatch.functions.shares import to_exact_fraction

# Each radix selection pass buckets the hashes into 2 ** 12 prefixes.
_BITS_PER_PASS = 12
_MAX_DRAWS_TO_SORT = 20_000


def random_draw(key_cols: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of `seed` and `key_cols`."""
    # Spark's hash skips nulls, so without the flags (null, "a") would collide with ("a", null).
    return xxhash64(lit(seed), *[isnull(name) for name in key_cols], *key_cols)


def random_fraction(key_cols: Sequence[str], seed: int) -> Column:
    """Map `random_draw` to the interval [0, 1)."""
    return shiftrightunsigned(random_draw(key_cols, seed), 11) / 2.0**53


def exact_fraction_filter(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate sampling `fraction` of `df`, rounded up. `key_cols` must be unique."""
    total_rows = df.count()
    sample_size = math.ceil(total_rows * to_exact_fraction(fraction))
    return exact_sample_filter(df, random_draw(key_cols, seed), sample_size, total_rows)


def exact_sample_filter(
    df: DataFrame, row_hash: Column, sample_size: int, total_rows: int
) -> Column:
    """Return a predicate that selects exactly `sample_size` of the `total_rows` rows in `df`.

    It selects the smallest hashes, which must be distinct. Radix selection finds the threshold
    without a full sort: each pass counts hashes by their leading bits and keeps the prefix that
    contains the threshold, leaving about 1/4096 of the candidates.
    """
    if not 0 <= sample_size <= total_rows:
        raise ValueError(f"can't choose {sample_size} of {total_rows} rows")
    if sample_size in (0, total_rows):
        return lit(sample_size > 0)

    candidates = df.select(row_hash.alias("draw"))
    rank = sample_size
    remaining = total_rows
    shift = 64
    while remaining > _MAX_DRAWS_TO_SORT and shift > 0:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = shiftright("draw", shift)
        for bucket, count in sorted(candidates.groupBy(prefix).count().collect()):
            if rank <= count:
                candidates = candidates.filter(prefix == bucket)
                remaining = count
                break
            rank -= count

    smallest = candidates.orderBy("draw").limit(min(rank, _MAX_DRAWS_TO_SORT))
    return row_hash <= smallest.agg(F.max("draw")).first()[0]
