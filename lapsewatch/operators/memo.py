"""Memoization of expensive label transformations, run per distinct value instead of per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, octet_length

# Labels making up at least 1 / _MAX_ENTRIES of the short labels are memoized, capping their count.
# With the length limit, this bounds the broadcast at about 10 MB. Neither limit affects results.
_MAX_ENTRIES = 20_000
_MAX_LABEL_BYTES = 200


def map_labels(
    rows: DataFrame,
    column: str,
    transform_fn: Callable[[Column], Column],
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace a string column with the result of applying `transform_fn` to it.

    Results for frequent values, including null, are computed once and broadcast. All other values,
    and all streaming input, are computed per row. Finding the frequent values takes an extra pass
    over the column. If `rows` is expensive to compute, pass the stored column its labels come from
    as `source`, a single-column DataFrame.
    """
    label = col(column)
    transformed = transform_fn(label)
    if rows.isStreaming:
        return rows.withColumn(column, transformed)
    labels = rows if source is None else source.toDF(column)
    is_short = label.isNull() | (octet_length(label) <= _MAX_LABEL_BYTES)
    counts = labels.filter(is_short).groupBy(column).count()
    frequent_labels = counts.filter(
        col("count") * _MAX_ENTRIES >= counts.agg(F.sum("count")).scalar()
    )
    lookup_df = frequent_labels.select(
        label.alias("_label"), transformed.alias("_known")
    )
    return (
        rows.join(broadcast(lookup_df), label.eqNullSafe(col("_label")), "left")
        .withColumn(column, coalesce("_known", transformed))
        .select(rows.columns)
    )
