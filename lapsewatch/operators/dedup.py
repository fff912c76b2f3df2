"""Deduplication by key.

Both operators use aggregations instead of windows: with partial aggregation, each task shuffles
one row per key regardless of the number of duplicates. They also support streaming DataFrames.
Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, max_by, min_by, struct


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order`, with the key's row count if `count_as` is set.

    Nulls sort first; see `nulls_last_keys`. `order` must break ties for a deterministic result.
    """
    return _deduplicate_by_key(rows, keys, order, min_by, count_as)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order`."""
    return _deduplicate_by_key(rows, keys, order, max_by, None)


def nulls_last_keys(column: str) -> list[Column]:
    """Return sort keys that order a column with nulls last."""
    return [isnull(column), col(column)]


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    values = struct(*[name for name in rows.columns if name not in keys])
    count_cols = [count_as] if count_as else []
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(values, struct(*order)).alias("_chosen"),
        *[count("*").alias(name) for name in count_cols],
    )
    return deduplicated.select(*keys, "_chosen.*", *count_cols)
