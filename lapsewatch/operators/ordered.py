"""Running aggregates and exact quantiles over ordered groups of any size.

A standard window sorts an entire group in one task. Here the rows are range-partitioned into
blocks of similar size, so a large group spans many blocks. Windows run within each block, and
their results are combined with an offset aggregated from the group's other blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    least,
    lit,
    product,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lapsewatch.storage.scratch import materialize

_GROUP_COLUMN = "_group"
_BLOCK_COLUMN = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the preceding or following rows in a group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: Column | str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression for this aggregate.

        The frame always grows, since Spark recomputes a shrinking frame for every row.
        """
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the sum over following rows, or 0 if there are none."""
    return sum_before(value)._replace(after=True)


def product_before(value: Column | str) -> RunningAggregate:
    """Return the product over preceding rows, or 1 if there are none."""
    one = lit(1.0)
    return RunningAggregate(
        value, product, lambda a, b: coalesce(a, one) * coalesce(b, one)
    )


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value over following rows, or null if there is none."""
    return RunningAggregate(value, F.min, least, after=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key, ordered within each group and range-partitioned into blocks."""

    blocks: DataFrame
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Partition `df` into blocks. Keys may be null; `order` must be unique within a group."""
        partitioned = df.repartitionByRange(*keys, *order)
        # Range bounds are sampled, so materialize the blocks to keep them stable across reads.
        blocks = materialize(
            partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())
        )
        return cls(blocks.withColumn(_GROUP_COLUMN, struct(*keys)), order)

    def with_running(self, **measures: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate. Later calls can reference these columns."""
        offset_names = {name: f"_carried_{name}" for name in measures}
        block_totals = self.blocks.groupBy(_GROUP_COLUMN, _BLOCK_COLUMN).agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        offset_exprs = [
            measure.over(name, [_GROUP_COLUMN], [_BLOCK_COLUMN]).alias(
                offset_names[name]
            )
            for name, measure in measures.items()
        ]
        # Only a block's first and last groups can span other blocks, so the broadcast holds at
        # most two rows per shuffle partition.
        offsets = block_totals.select(
            _GROUP_COLUMN, _BLOCK_COLUMN, *offset_exprs
        ).dropna(how="all", subset=list(offset_names.values()))
        columns = {
            name: measure.combine(
                measure.over(measure.value, [_GROUP_COLUMN, _BLOCK_COLUMN], self.order),
                col(offset_names[name]),
            )
            for name, measure in measures.items()
        }
        joined = self.blocks.join(
            broadcast(offsets), [_GROUP_COLUMN, _BLOCK_COLUMN], "left"
        )
        return replace(
            self, blocks=joined.withColumns(columns).drop(*offset_names.values())
        )

    def rows(self) -> DataFrame:
        """Return the input rows with the aggregate columns added so far."""
        return self.blocks.drop(_GROUP_COLUMN, _BLOCK_COLUMN)


def ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the rows equal to (`count`), `below` and `above` each distinct value in each group."""
    counts = df.groupBy(*keys, column).count()
    ordered = OrderedGroups.of(counts, keys, [column])
    return ordered.with_running(
        below=sum_before("count"), above=sum_after("count")
    ).rows()


def quantiles(column: str, probabilities: Mapping[str, Fraction]) -> list[Column]:
    """Build named quantile aggregates over `ranked_values`, using the value at rank ceil(q * n)."""
    cumulative_count = col("below") + col("count")
    total = cumulative_count + col("above")
    return [
        F.min(
            when(cumulative_count * q.denominator >= total * q.numerator, col(column))
        ).alias(name)
        for name, q in probabilities.items()
    ]
