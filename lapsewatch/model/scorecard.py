"""An additive points scorecard trained with AdaBoost (Freund and Schapire, JCSS 1997).

Each feature is binned into *bands*: numeric ranges or category values. A decision stump predicts
churn from the band of a single feature, so the ensemble reduces to points per band that can be
summed by hand. Sample weights are derived from these points instead of being stored, so each
boosting round is a single aggregation over the same table.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    exp,
    explode,
    from_json,
    lit,
    size,
    when,
)

from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.model.encoding import get_categorical_features
from lapsewatch.model.splitting import ClassSizes
from lapsewatch.operators.ordered import quantiles, ranked_values
from lapsewatch.operators.reshape import unpivot_columns, create_small_dataframe
from lapsewatch.storage.scratch import short_lived_table

# Maximum number of equal-frequency bins per numeric feature.
NUMERIC_BINS = 32
# A category value gets its own band if it occurs in at least 1 in N rows, which caps the band count.
MIN_CATEGORY_SUPPORT = 100

# Clip the edge, since a stump with zero error would get an infinite weight.
_MAX_EDGE = 1 - 1e-9
_SCORECARD_SCHEMA = (
    "banda int, feature string, valor string, desde double, hasta double, puntos double"
)


@dataclass(frozen=True)
class Bands:
    """Feature binning: frequent `values` per categorical feature and `cuts` per numeric feature.

    Each feature's first band is a fallback for rare or unseen categories, or missing numeric values.
    """

    values: Mapping[str, list[str]]
    cuts: Mapping[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Bands":
        """Fit the bands from category frequencies and exact quantiles over all of `df`."""
        values = {name: [] for name in get_categorical_features(df, features)}
        cuts = {name: [] for name in features if name not in values}
        if values:
            categorical_df = df.select(
                [fill_missing_category(name).alias(name) for name in values]
            )
            counts_df = (
                unpivot_columns(categorical_df, categorical_df.columns)
                .groupBy("feature", "value")
                .count()
            )
            frequent_df = counts_df.filter(
                col("count") * MIN_CATEGORY_SUPPORT >= df.count()
            )
            for name, value, _ in sorted(frequent_df.collect()):
                values[name].append(value)
        if cuts:
            numeric_df = df.select([_numeric_column(name).alias(name) for name in cuts])
            ranked_df = ranked_values(
                unpivot_columns(numeric_df, list(cuts)).dropna(), ["feature"], "value"
            )
            quantile_exprs = quantiles(
                "value",
                {f"q{i}": Fraction(i, NUMERIC_BINS) for i in range(1, NUMERIC_BINS)},
            )
            for name, *cut_points in (
                ranked_df.groupBy("feature").agg(*quantile_exprs).collect()
            ):
                cuts[name] = sorted(filter(math.isfinite, set(cut_points)))
        return cls(values, cuts)

    def numbering(self) -> dict[str, slice]:
        """Return the slice of global band indices for each feature."""
        band_counts = {name: len(values) + 1 for name, values in self.values.items()}
        band_counts |= {name: len(cuts) + 2 for name, cuts in self.cuts.items()}
        index_ranges = pairwise(accumulate(band_counts.values(), initial=0))
        return {name: slice(*bounds) for name, bounds in zip(band_counts, index_ranges)}

    def of_row(self) -> Column:
        """Return an array column with the row's global band index for each feature."""

        def local_band_index(name: str) -> Column:
            if name in self.values:
                return array_position(
                    _array_literal(self.values[name], "string"),
                    fill_missing_category(name),
                )
            cuts_below = F.filter(
                _array_literal(self.cuts[name], "double"),
                lambda cut: _numeric_column(name) > cut,
            )
            return when(
                _numeric_column(name).isNotNull(), size(cuts_below) + 1
            ).otherwise(0)

        band_indices = [
            local_band_index(name) + band_slice.start
            for name, band_slice in self.numbering().items()
        ]
        return array(*band_indices).cast("array<int>")

    def described(self) -> Iterator[tuple]:
        """Yield each band's feature, category value, lower bound and inclusive upper bound."""
        for name in self.numbering():
            yield name, None, None, None
            if name in self.values:
                yield from ((name, value, None, None) for value in self.values[name])
            else:
                bounds = -math.inf, *self.cuts[name], math.inf
                yield from (
                    (name, None, lower, upper) for lower, upper in pairwise(bounds)
                )


@dataclass(frozen=True)
class Scorecard:
    """A model that assigns `points` to each band. A row's points sum to its log-odds of churn."""

    bands: Bands
    points: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], stumps: int = 50
    ) -> "Scorecard":
        """Run up to `stumps` boosting rounds on a materialized DataFrame with a `label` column.

        Stops early if a stump has zero error or is no better than chance. The result does not
        depend on row order or partitioning.

        Raises:
            ClassBalanceError: A class is absent.
        """
        ClassSizes.of(df).require_both()
        bands = Bands.fit(df, features)
        points = np.zeros(len(list(bands.described())))
        mean_loss = 1.0
        grouped = df.select(bands.of_row().alias("bands"), "label").groupBy(
            "bands", "label"
        )
        with short_lived_table(grouped.count()) as counts_df:
            for _ in range(stumps):
                edge, band_slice, votes = _find_best_stump(
                    bands, _weights(counts_df, points, mean_loss)
                )
                points[band_slice] += 2 * math.atanh(min(edge, _MAX_EDGE)) * votes
                if not 0 < edge < _MAX_EDGE:
                    break
                mean_loss *= math.sqrt(1 - edge**2)
        return cls(bands, points)

    def score(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `puntos` (total points), `probability` and `prediction` (1 above `threshold`)."""
        return (
            df.withColumn("puntos", _total_points(self.bands.of_row(), self.points))
            .withColumn("probability", 1 / (1 + exp(-col("puntos"))))
            .withColumn("prediction", (col("probability") > threshold).cast("int"))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `banda`: its `feature`, `valor` or `desde`-`hasta` range, and `puntos`."""
        entries = enumerate(
            zip(self.bands.described(), self.points.tolist(), strict=True)
        )
        return create_small_dataframe(
            spark,
            [(i, *band, points) for i, (band, points) in entries],
            _SCORECARD_SCHEMA,
        )

    @classmethod
    def from_table(cls, scorecard_df: DataFrame) -> "Scorecard":
        """Rebuild a scorecard from the output of `table`, including any adjusted points."""
        rows = sorted(scorecard_df.collect(), key=lambda row: row.banda)
        cuts = {row.feature: [] for row in rows if row.hasta is not None}
        values = {row.feature: [] for row in rows if row.feature not in cuts}
        for row in rows:
            if row.valor is not None:
                values[row.feature].append(row.valor)
            elif row.hasta not in (None, math.inf):
                cuts[row.feature].append(row.hasta)
        return cls(Bands(values, cuts), np.array([row.puntos for row in rows]))


def _weights(counts_df: DataFrame, points: np.ndarray, mean_loss: float) -> np.ndarray:
    """Sum the sample weights (current normalized exponential loss) by label and band."""
    loss = exp((0.5 - col("label")) * _total_points(col("bands"), points))
    # Cast to decimal so that the sum does not depend on row order.
    weight = (col("count") * loss / mean_loss).cast("decimal(28, 12)")
    exploded_df = counts_df.withColumn("weight", weight).withColumn(
        "band", explode("bands")
    )
    weights = np.zeros((2, len(points)))
    for label, band, total in (
        exploded_df.groupBy("label", "band").sum("weight").collect()
    ):
        weights[label, band] = total
    return weights


def _find_best_stump(
    bands: Bands, weights: np.ndarray
) -> tuple[float, slice, np.ndarray]:
    """Return the best stump's edge (weighted accuracy minus error), band slice and votes."""

    def fit_stump(name: str, band_slice: slice) -> tuple[float, slice, np.ndarray]:
        active_weights, cancelled_weights = weights[:, band_slice]
        weight_diff = cancelled_weights - active_weights
        votes = np.sign(weight_diff)
        if name in bands.cuts:
            # Numeric features split at a single threshold, with opposite votes on either side.
            split_scores = weight_diff[1:].sum() - 2 * weight_diff[1:].cumsum()
            best_split = np.abs(split_scores).argmax()
            votes[1:] = np.where(
                np.arange(len(split_scores)) > best_split, 1, -1
            ) * np.sign(split_scores[best_split])
        return (
            float(weight_diff @ votes / (active_weights + cancelled_weights).sum()),
            band_slice,
            votes,
        )

    return max(
        (fit_stump(*item) for item in bands.numbering().items()),
        key=lambda stump: stump[0],
    )


def _total_points(band_indices: Column, points: np.ndarray) -> Column:
    points_array = _array_literal(points.tolist(), "double")
    return aggregate(band_indices, lit(0.0), lambda acc, band: acc + points_array[band])


def _numeric_column(name: str) -> Column:
    return nan_as_null(col(name).cast("double"))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array from a single literal. One expression per element would slow query planning."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
