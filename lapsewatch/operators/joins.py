"""Equi-joins that handle skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lapsewatch.storage.scratch import materialize

# Session config key for the maximum uncompressed size of a broadcast table, in bytes.
BROADCAST_LIMIT_KEY = "spark.lapsewatch.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Tables with up to this many rows can be sized on the driver without being written to storage.
_SMALL_TABLE_ROWS = 10_000

# Keys above this fraction of the rows are salted, so there are at most 1,000 hot keys.
_HOT_KEY_SHARE = 0.001
_MAX_SALTS = 1024
_SALT_COLUMN = "_salt"
_VARIABLE_WIDTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


class LookupTable:
    """The right side of a join, materialized once and sized to choose a join strategy.

    A table within the broadcast limit is broadcast, which avoids shuffling the left side. Larger
    tables use `salted_join`.

    Args:
        rows: The lookup data.
        keys: The join key columns.
        stored: Whether `rows` is a plain scan of a stored table and needs no materialization.
        likely_few: Whether to try collecting the table first, to avoid writing a small one.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        stored: bool = False,
        likely_few: bool = False,
    ) -> None:
        spark = rows.sparkSession
        if (
            likely_few
            and len(collected := rows.limit(_SMALL_TABLE_ROWS + 1).toArrow())
            <= _SMALL_TABLE_ROWS
        ):
            self.rows = spark.createDataFrame(collected, rows.schema)
            size_bytes = collected.nbytes
        else:
            self.rows = rows if stored else materialize(rows)
            size_bytes = (
                self.rows.agg(F.sum(_estimate_row_bytes(rows.schema))).first()[0] or 0
            )
        self.keys = list(keys)
        self.is_small = size_bytes <= int(
            spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
        )

    def join_to(
        self, rows: DataFrame, how: str = "left", source: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` with this table: "left", "inner", "semi" or "anti". Null matches nothing.

        If `rows` is costly to compute, name as `source` the stored table that its keys come from.
        A stream's hot keys can't be known ahead, so join each of its micro-batches instead.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how, source)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` with a `lookup_df` of unknown size; see `LookupTable`."""
    return LookupTable(lookup_df, keys).join_to(rows, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of `rows`, including null, across many tasks.

    Hot keys are detected in one pass over the key columns of `source`, which defaults to `rows`.
    Only their rows in `lookup_df` are replicated for every salt. The salt comes from the input
    partition ID, which is stable across task retries and also spreads out identical rows.
    """
    key_hash = xxhash64(*keys)
    hashes = (rows if source is None else source).select(key_hash.alias("key"))
    hot_keys = hashes.stat.freqItems(["key"], _HOT_KEY_SHARE).first()[0]
    is_hot = key_hash.isin(hot_keys)
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    left_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    replicated = lookup_df.withColumn(_SALT_COLUMN, right_salts).hint("merge")
    return (
        rows.withColumn(_SALT_COLUMN, left_salt)
        .join(replicated, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: header, 8 bytes per field and variable-width data."""
    size_exprs = [f"{24 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return expr(" + ".join(size_exprs))
