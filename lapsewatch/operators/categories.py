"""Frequency thresholds, rare-value pooling and count columns for categorical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    lit,
    lower,
    map_concat,
    map_from_entries,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from lapsewatch.functions.shares import share_of
from lapsewatch.functions.values import fill_missing_category
from lapsewatch.operators.reshape import unpivot_columns

# The category that replaces a column's rare values.
POOLED_CATEGORY = "Otros"
# The normalized catch-all label, which never becomes a count column.
CATCH_ALL = "otros"
# Up to this many names, `count_map` uses a separate sum aggregate for each.
MAX_SUMMED_COUNTS = 50


def with_support_threshold(support: DataFrame, threshold: Column) -> DataFrame:
    """Add the threshold as `umbral` and a `frecuente` flag for rows whose `soporte` meets it."""
    return support.withColumn("umbral", threshold).withColumn(
        "frecuente", col("soporte") >= col("umbral")
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float
) -> dict[str, list[str]]:
    """Return the values in at least `share` of the rows, at most 1 / `share` per string column."""
    threshold = share_of(rows.agg(count("*")).scalar(), share)
    counts = unpivot_columns(rows, columns).groupBy("feature", "value").count()
    values_by_column = {name: [] for name in columns}
    for row in counts.filter(col("count") >= threshold).collect():
        values_by_column[row.feature].append(row.value)
    return values_by_column


def pool_rare_values(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Cast the columns to string and pool values that occur in less than `share` of the rows."""
    string_df = rows.withColumns(
        {name: fill_missing_category(col(name).cast("string")) for name in columns}
    )
    return string_df.withColumns(
        {
            name: when(col(name).isin(sorted(values)), col(name)).otherwise(
                POOLED_CATEGORY
            )
            for name, values in frequent_values(string_df, columns, share).items()
        }
    )


def safe_column_name(prefix: Column, value: Column) -> Column:
    """Build a deterministic count column name from free text, valid in any file format.

    A hash suffix distinguishes values that differ only in case, accents or symbols.
    """
    normalized = translate(lower(value), "áéíóúüñ", "aeiouun")
    words = regexp_extract_all(normalized, lit("[a-z0-9]+"), 0)
    return concat_ws("_", prefix, words, substring(sha2(value, 256), 1, 8))


def count_map(name: Column, amount: Column, names_df: DataFrame) -> Column:
    """Aggregate the counts for every `columna` in `names_df` into a single map column.

    Each group must have at most one row per name. Spark uses hash aggregation for sums but sorts
    all rows to collect lists for many groups, so lists are used only above `MAX_SUMMED_COUNTS`.
    """
    column_names = _collect_column_names(names_df)
    if len(column_names) > MAX_SUMMED_COUNTS:
        return map_from_entries(
            collect_list(when(name.isin(column_names), struct(name, amount)))
        )
    empty_map = create_map().cast("map<string, bigint>")

    def build_entry(key: str) -> Column:
        total = F.sum(when(name == key, amount))
        return when(total.isNotNull(), create_map(lit(key), total)).otherwise(empty_map)

    return map_concat(empty_map, *map(build_entry, column_names))


def expand_count_map(rows: DataFrame, counts: str, names_df: DataFrame) -> DataFrame:
    """Replace the `count_map` column named by `counts` with a column per `columna` in `names_df`."""
    count_exprs = [
        f"coalesce({counts}['{name}'], 0L) AS {name}"
        for name in _collect_column_names(names_df)
    ]
    return rows.selectExpr("*", *count_exprs).drop(counts)


def _collect_column_names(names_df: DataFrame) -> list[str]:
    return sorted(name for (name,) in names_df.select("columna").collect())
