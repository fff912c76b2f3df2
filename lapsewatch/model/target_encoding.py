"""Target encoding of categories as churn rates, which avoids the false ordering of ordinal codes.

Each rate is smoothed towards the overall rate, the *prior*, by adding `smoothing` pseudo-counts at
that rate. This regularizes rare values, and unseen values get the prior. Values are matched
exactly, null is its own category, and the prior defaults to 0.5 when no rows are labelled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
)

from lapsewatch.functions.status import churn_label
from lapsewatch.functions.values import fill_missing_category
from lapsewatch.model.encoding import TargetRateEncoder
from lapsewatch.operators.joins import LookupTable
from lapsewatch.operators.reshape import unpivot_columns, create_small_dataframe
from lapsewatch.plans.programs import CODE
from lapsewatch.schemas import CATEGORICAL_FEATURES, require_columns
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize

FOLDS, STRENGTH = 5, 20

_CATEGORY_KEY = ["feature", "value"]


@dataclass(frozen=True)
class TargetRates:
    """The prior and the `rate` per `feature` and `value`, fitted on all labelled rows for scoring."""

    rates: DataFrame
    prior: float
    columns: Sequence[str]

    def as_codes(self) -> TargetRateEncoder:
        """Return the rates as an encoder that a model can apply."""
        return TargetRateEncoder(self.rates, self.columns, self.prior)

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and the target-encoded categorical columns."""
        return self.as_codes().encode(df.select(*keep, *self.columns))

    def save(self, output: Output) -> None:
        """Write the rates and prior to `output` as its current version."""
        prior_rows = [(self.prior, list(self.columns))]
        prior_df = create_small_dataframe(
            output.spark, prior_rows, "prior double, columns array<string>"
        )
        output.write({"rates": self.rates, "prior": prior_df})

    @classmethod
    def load(cls, output: Output) -> "TargetRates":
        """Load the most recently saved rates from `output`."""
        return cls(output.read("rates"), *output.read("prior").first())


def encode_out_of_fold(
    features: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    keep: Sequence[str] = (),
    num_folds: int = FOLDS,
    smoothing: float = STRENGTH,
) -> tuple[DataFrame, TargetRates]:
    """Target-encode the training rows out of fold to prevent label leakage.

    A row's `fold` is its program code (or `fila` if null) modulo `num_folds`, so each program stays
    in one fold. Its rates and prior are computed from the labelled rows of the other folds.

    Returns:
        A DataFrame of `fila`, `label`, `fold`, the `keep` columns and the encoded columns, and the
        rates for scoring new rows.
    """
    require_columns(features, ["fila", CODE, "estado", *columns], "the feature table")
    labelled_df = features.withColumn("label", churn_label("estado"))
    group_key = coalesce(CODE, "fila")
    keep_columns = ["fila", "label", "fold", *keep]
    return target_encode_out_of_fold(
        labelled_df,
        group_key,
        col("label"),
        columns,
        keep_columns,
        num_folds,
        smoothing,
    )


def target_encode_out_of_fold(
    df: DataFrame,
    group_key: Column,
    target: Column,
    columns: Sequence[str],
    keep: Sequence[str],
    num_folds: int = FOLDS,
    smoothing: float = STRENGTH,
) -> tuple[DataFrame, TargetRates]:
    """Apply out-of-fold target encoding to any DataFrame. See `encode_out_of_fold`.

    Args:
        df: A materialized DataFrame.
        group_key: An integer column whose value modulo `num_folds` is the row's `fold`.
        target: 0 or 1, or null for a row that is encoded but does not contribute to the rates.
        columns: The categorical columns to encode.
        keep: The columns to return before the encoded ones. They must uniquely identify a row.
        num_folds: The number of folds to divide the groups into.
        smoothing: The weight of the prior, as a pseudo-count of rows.
    """
    df = df.withColumns(
        {"fold": pmod(group_key, lit(num_folds)).cast("int"), "_outcome": target}
    )

    # Element i of each array excludes fold i; the last element covers all folds.
    out_of_fold_labels = [
        when(col("fold") != fold, col("_outcome")) for fold in range(num_folds + 1)
    ]
    count_exprs = [
        array(*[count(label) for label in out_of_fold_labels]).alias("seen"),
        array(*[count_if(label == 1) for label in out_of_fold_labels]).alias(
            "cancelled"
        ),
    ]
    priors = [
        positives / total if total else 0.5
        for total, positives in zip(*df.agg(*count_exprs).first())
    ]
    smoothed_rates = [
        (col("cancelled")[i] + smoothing * prior) / (col("seen")[i] + smoothing)
        for i, prior in enumerate(priors)
    ]
    counts_df = (
        _values(df, ["_outcome", "fold"], columns)
        .groupBy(_CATEGORY_KEY)
        .agg(*count_exprs)
    )
    rates_df = materialize(
        counts_df.select(*_CATEGORY_KEY, array(*smoothed_rates).alias("rates"))
    )

    # A single join covers all categorical columns. With a broadcast join, partial aggregation
    # reassembles each row before the shuffle.
    unpivoted_df = _values(df, list(dict.fromkeys([*keep, "fold"])), columns)
    joined_df = LookupTable(rates_df, _CATEGORY_KEY, stored=True).join_to(unpivoted_df)
    rate = expr("rates[fold]")
    pivot_exprs = [
        F.max(when(col("feature") == name, rate)).alias(name) for name in columns
    ]
    overall_rates_df = rates_df.select(
        *_CATEGORY_KEY, col("rates")[num_folds].alias("rate")
    )
    return joined_df.groupBy(*keep).agg(*pivot_exprs), TargetRates(
        overall_rates_df, priors[num_folds], columns
    )


def _values(df: DataFrame, keep: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, columns, keep).withColumn(
        "value", fill_missing_category("value")
    )
