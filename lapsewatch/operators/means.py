"""Helpers to compute group means and join them back to the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from lapsewatch.operators.joins import LookupTable


def mean_column_name(column: str) -> str:
    """Return the output column name for a column's mean."""
    return f"mean_{column}"


def mean_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return an aliased mean aggregate for each column."""
    return [avg(column).alias(mean_column_name(column)) for column in columns]


def with_group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's group mean, or null for rows with a null key.

    A window would shuffle a whole group to one task, so the means are aggregated and joined back.
    """
    means = df.dropna(subset=list(keys)).groupBy(*keys).agg(*mean_aggregates(columns))
    return LookupTable(means, keys, likely_few=True).join_to(df)
