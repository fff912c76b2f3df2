"""Window operations over groups of rows: skew-aware aggregation and interval merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lag, lead, lit, struct

from lapsewatch.storage.scratch import materialize

# A key is hot if it has about a tenth of a shuffle partition's rows. That allows for at most about
# ten hot keys per shuffle partition, regardless of data size.
_SAMPLES_PER_PARTITION = 200
_HOT_KEY_MIN_SAMPLES = 20


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add `aggregates`, grouped by the non-null column `key`, to each row of a materialized table.

    Regular keys use one shuffle and a window. Hot keys are pre-aggregated within each task, and
    their rows aren't shuffled at all. Which keys are classified as hot doesn't affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(_SAMPLES_PER_PARTITION * num_partitions / max(df.count(), 1), 1.0)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = broadcast(
        materialize(
            sample_counts.filter(col("count") >= _HOT_KEY_MIN_SAMPLES).select(key)
        )
    )

    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    regular_rows = df.join(hot_keys, key, "anti").withColumns(window_exprs)
    hot_rows = df.join(hot_keys, key, "semi")
    hot_aggregates = hot_rows.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return regular_rows.unionByName(hot_rows.join(broadcast(hot_aggregates), key))


def covered(intervals: DataFrame, keys: Sequence[str], min_depth: int = 1) -> DataFrame:
    """Merge each group's intervals into the maximal ranges covered by at least `min_depth` of them.

    Args:
        intervals: Rows with `keys` and the integers `first` (inclusive) and `end` (exclusive).
        keys: The grouping columns. Each group is sorted in a single task.
        min_depth: The minimum number of intervals that must cover a position.

    Returns:
        `keys`, `first` and `end`.
    """
    endpoints = [
        struct(col(col_name).alias("place"), lit(delta).alias("step"))
        for col_name, delta in (("first", 1), ("end", -1))
    ]
    window = Window.partitionBy(*keys).orderBy("place")
    events = intervals.select(*keys, inline(array(*endpoints)))
    states = events.select(
        *keys, "place", (F.sum("step").over(window) >= min_depth).alias("inside")
    )
    with_previous = states.withColumn(
        "was_inside", lag("inside", 1, False).over(window)
    )
    segments = with_previous.filter("inside != was_inside").withColumn(
        "end", lead("place").over(window)
    )
    return segments.filter("inside").select(*keys, col("place").alias("first"), "end")
