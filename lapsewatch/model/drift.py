"""Measure feature drift between newly delivered data and the model's training data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, size, when

from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.operators.ordered import quantiles, ranked_values
from lapsewatch.operators.reshape import unpivot_columns
from lapsewatch.schemas import FEATURES, NUMERIC_FEATURES

# Added to every bin count in both datasets, so the PSI stays finite when a bin is empty in one.
_SMOOTHING = 0.5
_DECILES = {f"decile_{k}": Fraction(k, 10) for k in range(1, 10)}


def population_stability_index(
    baseline_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return each feature's number of bins and population stability index (`psi`, 0 for no drift).

    Categorical features get one bin per value; numeric features are binned at the exact deciles of
    `baseline_df`. Missing values get their own bin. By convention, a PSI above 0.25 calls for
    retraining.
    """
    bin_edges = _compute_deciles(baseline_df)
    combined_df = baseline_df.select(*FEATURES, lit(False).alias("is_new")).union(
        current_df.select(*FEATURES, lit(True).alias("is_new"))
    )
    binned_df = combined_df.withColumns(
        {name: _assign_bin(name, bin_edges.get(name, [])) for name in NUMERIC_FEATURES}
    )
    counts_df = (
        unpivot_columns(binned_df, FEATURES, keep=["is_new"])
        .groupBy("feature", fill_missing_category("value"))
        .agg(
            (count_if(~col("is_new")) + _SMOOTHING).alias("old"),
            (count_if("is_new") + _SMOOTHING).alias("new"),
        )
    )

    # Each dataset's proportions sum to 1, so the totals cancel and the log can use raw counts.
    def mean_log_ratio(count_col: str) -> Column:
        return F.sum(col(count_col) * log(col("new") / col("old"))) / F.sum(count_col)

    psi = mean_log_ratio("new") - mean_log_ratio("old")
    return counts_df.groupBy("feature").agg(count("*").alias("bins"), psi.alias("psi"))


def _compute_deciles(df: DataFrame) -> dict[str, list[float]]:
    values_df = unpivot_columns(df, NUMERIC_FEATURES).filter(
        nan_as_null("value").isNotNull()
    )
    ranked_df = ranked_values(values_df, ["feature"], "value")
    deciles_df = ranked_df.groupBy("feature").agg(*quantiles("value", _DECILES))
    return {feature: bin_edges for feature, *bin_edges in deciles_df.collect()}


def _assign_bin(name: str, bin_edges: list[float]) -> Column:
    value = nan_as_null(name)
    edges_below = F.filter(
        lit(bin_edges).cast("array<double>"), lambda edge: edge < value
    )
    return when(value.isNotNull(), size(edges_below)).cast("string")
