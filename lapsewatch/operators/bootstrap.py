"""Poisson bootstrap that computes column totals for thousands of resamples in one pass.

When sampling n units from n with replacement, the unit counts are approximately independent
Poisson(1) variables. Each task can therefore resample locally, and only the totals are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from lapsewatch.operators.sampling import random_draw

# Resample ID of the original sample, which includes every unit exactly once.
OBSERVED_RESAMPLE_ID = 0


def resampled_totals(units: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Sum each column of `units` per `resample`, numbered from 1, and for `OBSERVED_RESAMPLE_ID`.

    Identical units are sampled as a group, since a sum of Poisson variables is also Poisson. The
    weights depend only on the values and the seed, not on row order or partitioning.
    """
    columns = units.columns

    def compute_partial_totals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(columns), num_resamples + 1))
        for batch in batches:
            values = np.column_stack([batch[name].to_numpy() for name in columns])
            row_seeds = batch["draw"].to_numpy().view(np.uint64)
            for row_values, count, row_seed in zip(
                values, batch["count"].to_numpy(), row_seeds
            ):
                weights = np.random.default_rng(row_seed).poisson(
                    count, num_resamples + 1
                )
                weights[OBSERVED_RESAMPLE_ID] = count
                totals += np.outer(row_values, weights)
        yield pa.record_batch(
            [np.arange(num_resamples + 1), *totals], ["resample", *columns]
        )

    unit_counts = (
        units.groupBy(columns).count().withColumn("draw", random_draw(columns, seed))
    )
    schema = ", ".join(["resample bigint", *[f"{name} double" for name in columns]])
    partial_totals = unit_counts.mapInArrow(compute_partial_totals, schema)
    return partial_totals.groupBy("resample").agg(
        *[F.sum(name).alias(name) for name in columns]
    )


def percentile_intervals(
    estimates: DataFrame, keys: Sequence[str], confidence: float
) -> DataFrame:
    """Return each key's observed `value` as `valor`, with confidence bounds `inferior`, `superior`.

    `estimates` has one row per `resample` and key. Resamples with a null value are ignored.
    """
    is_observed = col("resample") == OBSERVED_RESAMPLE_ID

    def compute_percentile(quantile: float) -> Column:
        return percentile(when(~is_observed, col("value")), quantile)

    return estimates.groupBy(*keys).agg(
        F.max(when(is_observed, col("value"))).alias("valor"),
        compute_percentile((1 - confidence) / 2).alias("inferior"),
        compute_percentile((1 + confidence) / 2).alias("superior"),
    )
