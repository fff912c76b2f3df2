"""Feature preprocessing: categorical encoding, standardization and vector assembly."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    when,
)

from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.operators.joins import LookupTable
from lapsewatch.operators.ordered import OrderedGroups, sum_before
from lapsewatch.operators.reshape import unpivot_columns, create_small_dataframe
from lapsewatch.schemas import CATEGORICAL_FEATURES, FEATURES
from lapsewatch.storage.filesystem import exists
from lapsewatch.storage.scratch import materialize

# Up to this cardinality, a column's values are inlined in the tasks; above it, a join is used.
MAX_INLINE_VALUES = 2_000
# Spark map lookups are linear scans, so use MLlib's hash-based indexer above this cardinality.
_MAX_MAPPED_VALUES = 100

_MOMENTS_SCHEMA = (
    "position int, feature string, mean double, deviation double, category boolean"
)


def get_categorical_features(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the string-typed features, which need categorical encoding."""
    return [name for name, dtype in rows.select(*features).dtypes if dtype == "string"]


class OrdinalCodes:
    """Ordinal encoder that assigns zero-based codes in code point order, so "10" precedes "2".

    Args:
        values: The distinct (`feature`, `value`) pairs.
        columns: The categorical columns to encode.
    """

    SCHEMA = "feature string, value string"

    def __init__(self, values: DataFrame, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        inline_rows, high_cardinality_cols = values.take(MAX_INLINE_VALUES + 1), []
        if len(inline_rows) <= MAX_INLINE_VALUES:
            self.values = create_small_dataframe(
                values.sparkSession, inline_rows, self.SCHEMA
            )
        else:
            self.values = materialize(values)
            cardinalities = self.values.groupBy("feature").count().collect()
            high_cardinality_cols = [
                name for name, count in cardinalities if count > MAX_INLINE_VALUES
            ]
            inline_rows = self.values.filter(
                ~col("feature").isin(high_cardinality_cols)
            ).collect()

        self._joined = {name: self._code_table(name) for name in high_cardinality_cols}
        self._inline = {
            name: sorted(row for row in inline_rows if row.feature == name)
            for name in columns
            if name not in high_cardinality_cols
        }

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "OrdinalCodes":
        """Fit the encoder on the distinct values in `rows`, treating null as a category."""
        if not columns:
            return cls(
                create_small_dataframe(rows.sparkSession, [], cls.SCHEMA), columns
            )
        categories_df = rows.select(
            *[fill_missing_category(name).alias(name) for name in columns]
        )
        return cls(unpivot_columns(categories_df, columns).distinct(), columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace categorical values with their codes. Values unseen during `fit` become null."""
        encoded_df = rows
        for name, lookup in self._joined.items():
            encoded_df = lookup.join_to(
                encoded_df.withColumn("_value", fill_missing_category(name)).drop(name)
            )
        return (self._encode_inline(encoded_df) if self._inline else encoded_df).select(
            rows.columns
        )

    def save(self, directory: str) -> None:
        """Save the category values, which determine the codes, to `directory`."""
        self.values.write.parquet(f"{directory}/categories")

    def _code_table(self, name: str) -> LookupTable:
        values_df = self.values.filter(col("feature") == name)
        ordered = OrderedGroups.of(values_df, ["feature"], ["value"])
        indexed_df = ordered.with_running(code=sum_before(lit(1))).rows()
        codes_df = indexed_df.select("value", col("code").cast("int"))
        return LookupTable(codes_df.toDF("_value", name), ["_value"])

    def _encode_inline(self, rows: DataFrame) -> DataFrame:
        labels = {
            name: [row.value for row in inline_rows]
            for name, inline_rows in self._inline.items()
        }
        indexer_labels = {
            name: values
            for name, values in labels.items()
            if len(values) > _MAX_MAPPED_VALUES
        }
        codes = {
            name: _category_index(name, labels[name])
            for name in labels
            if name not in indexer_labels
        }
        return (
            _index_categories(rows, indexer_labels) if indexer_labels else rows
        ).withColumns(codes)


def _category_index(column: str, values: list[str]) -> Column:
    """Return the zero-based index of the column's value in `values`, or null if not found."""
    indexes = lit(list(range(len(values)))).cast("array<int>")
    index_by_value = map_from_arrays(lit(values).cast("array<string>"), indexes)
    return try_element_at(index_by_value, fill_missing_category(column))


def _index_categories(rows: DataFrame, labels: Mapping[str, list[str]]) -> DataFrame:
    """Encode each column in `labels` as `_category_index` does, but with a hash lookup."""
    index_cols = {name: f"_index_{name}" for name in labels}
    indexer = StringIndexerModel.from_arrays_of_labels(
        list(labels.values()), list(index_cols), list(index_cols.values()), "keep"
    )
    indexed_df = indexer.transform(
        rows.withColumns({name: fill_missing_category(name) for name in index_cols})
    )
    # The indexer assigns unseen values an index after the known labels; convert that to null.
    codes = {
        name: expr(f"if(`{index_col}` < {len(labels[name])}, int(`{index_col}`), NULL)")
        for name, index_col in index_cols.items()
    }
    return indexed_df.withColumns(codes)


class TargetRateEncoder(OrdinalCodes):
    """Target encoder that maps known `values` to their `rate` and unseen values to the `prior`."""

    SCHEMA = f"{OrdinalCodes.SCHEMA}, rate double"

    def __init__(self, values: DataFrame, columns: Sequence[str], prior: float) -> None:
        super().__init__(values, columns)
        self.prior = prior

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace categorical values with their target rates.

        Rows are shuffled only if a rate table is too large to broadcast.
        """
        rates = {
            name: get(lit([row.rate for row in inline_rows]), col(name))
            for name, inline_rows in self._inline.items()
        }
        return super().encode(rows).withColumns(rates).fillna(self.prior, self.columns)

    def save(self, directory: str) -> None:
        """Save the rates and the prior to `directory`."""
        super().save(directory)
        prior_df = create_small_dataframe(
            self.values.sparkSession, [(self.prior,)], "prior double"
        )
        prior_df.write.parquet(f"{directory}/prior")

    def _code_table(self, name: str) -> LookupTable:
        rates_df = self.values.filter(col("feature") == name).select("value", "rate")
        return LookupTable(rates_df.toDF("_value", name), ["_value"], stored=True)


class PassthroughEncoder(NamedTuple):
    """No-op encoder for categorical `columns` that are already encoded."""

    columns: Sequence[str]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Return `rows` unchanged."""
        return rows


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation per column; both are None if it has no values."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the moments, ignoring missing values. Constant columns get a stddev of 1."""
        value = nan_as_null(col("value").cast("double"))
        # Floating-point error can give a constant column a tiny stddev, inflating its z-scores.
        is_constant = F.min(value) == F.max(value)
        stats_df = (
            unpivot_columns(rows, columns)
            .groupBy("feature")
            .agg(
                when(is_constant, F.min(value)).otherwise(avg(value)),
                when(is_constant, 1.0).otherwise(stddev_pop(value)),
            )
        )
        moments = {
            feature: (mean, stddev) for feature, mean, stddev in stats_df.collect()
        }
        return cls({name: moments.get(name, (None, None)) for name in columns})

    def rounded(self, significant_digits: int = 9) -> "Scaling":
        """Round both moments to the precision that leaves `significant_digits` in the stddev.

        This removes the dependence on summation order. Split thresholds are midpoints between
        training values and often equal another row's value exactly, so floating-point noise in a
        z-score would otherwise decide which branch that row takes.
        """
        moments = dict(self.moments)
        for name, (mean, stddev) in self.moments.items():
            if stddev and math.isfinite(stddev):
                decimals = significant_digits - 1 - math.floor(math.log10(stddev))
                moments[name] = round(mean, decimals), round(stddev, decimals)
        return Scaling(moments)

    def scale(self, rows: DataFrame) -> DataFrame:
        """Replace each column with its z-score, preserving missing values."""
        return rows.withColumns({name: self.z_score(name) for name in self.moments})

    def z_score(self, name: str) -> Column:
        """Return a column's z-score, or null where the value is missing."""
        mean, stddev = self.moments[name]
        return nan_as_null((col(name).cast("double") - mean) / stddev)


@dataclass(frozen=True)
class FeatureEncoder:
    """Combines categorical encoding and scaling so training and scoring preprocess identically.

    MLlib estimators don't accept missing values. Missing numeric values and categories without a
    code are imputed with the training mean, and a missing-value indicator is appended to the vector
    for each numeric feature.
    """

    codes: OrdinalCodes | PassthroughEncoder
    scaling: Scaling

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        codes: OrdinalCodes | None = None,
    ) -> "FeatureEncoder":
        """Fit the scaling on `train_df`, and the ordinal encoder too unless `codes` is provided."""
        codes = codes or OrdinalCodes.fit(
            train_df, get_categorical_features(train_df, features)
        )
        return cls(codes, Scaling.fit(codes.encode(train_df), features).rounded())

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return list(self.scaling.moments)

    @property
    def slots(self) -> list[str]:
        """The source feature name for each position in the vector."""
        return self.features + self._numbers

    @property
    def _numbers(self) -> list[str]:
        return [name for name in self.features if name not in self.codes.columns]

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the encoded features as an MLlib `vector` column, leaving other columns unchanged."""
        return self.with_array(rows).withColumn("vector", array_to_vector("vector"))

    def with_array(self, rows: DataFrame) -> DataFrame:
        """Add the same `vector` column as `with_vector`, but as an array."""
        input_df = rows.select(struct("*").alias("_row"), *self.features)
        z_scores = {name: self.scaling.z_score(name) for name in self.features}
        imputed = array(*[coalesce(score, lit(0.0)) for score in z_scores.values()])
        # The lambda stops whole-stage codegen from fusing the encoding and the scan into one
        # method, which would be too large to JIT-compile and would run several times slower.
        numeric_scores = array(*[z_scores[name] for name in self._numbers])
        missing_flags = transform(
            numeric_scores, lambda score: score.isNull().cast("double")
        )
        return self.codes.encode(input_df).select(
            "_row.*", concat(imputed, missing_flags).alias("vector")
        )

    def save(self, directory: str) -> None:
        """Save the categorical encoder and scaling parameters to `directory`."""
        moments = [
            (position, name, *stats, name in self.codes.columns)
            for position, (name, stats) in enumerate(self.scaling.moments.items())
        ]
        self.codes.save(directory)
        spark = self.codes.values.sparkSession
        create_small_dataframe(spark, moments, _MOMENTS_SCHEMA).write.parquet(
            f"{directory}/scaling"
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "FeatureEncoder":
        """Load an encoder written to `directory` by `save`."""
        scaling_rows = sorted(
            spark.read.schema(_MOMENTS_SCHEMA).parquet(f"{directory}/scaling").collect()
        )
        moments = {row.feature: (row.mean, row.deviation) for row in scaling_rows}
        values_df = spark.read.parquet(f"{directory}/categories")
        categorical_cols = [row.feature for row in scaling_rows if row.category]
        if exists(spark, f"{directory}/prior"):
            (prior,) = spark.read.parquet(f"{directory}/prior").first()
            return cls(
                TargetRateEncoder(values_df, categorical_cols, prior), Scaling(moments)
            )
        return cls(OrdinalCodes(values_df, categorical_cols), Scaling(moments))
