"""Helpers for reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SEQUENCE_CHUNK_SIZE = 1 << 16


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `feature` and `value` pairs, retaining the `keep` columns.

    The long format lets a single aggregation cover any number of columns.
    """
    return df.unpivot(list(keep), list(columns), "feature", "value")


def conditional_sums(value: Column, conditions: Mapping[str, Column]) -> list[Column]:
    """Build a fixed-column pivot: the sum of `value` per named condition, or 0 if none match."""
    return [
        F.sum(when(condition, value).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def explode_range(
    df: DataFrame, output_col: str, start: Column, count: Column
) -> DataFrame:
    """Repeat each row `count` times, numbered from `start` in `output_col`.

    A null count produces no rows. Long ranges are exploded in chunks to limit array size.
    """
    end = start + count - 1
    chunks = df.withColumn(
        output_col, explode(sequence(start, end, lit(_SEQUENCE_CHUNK_SIZE)))
    )
    chunk_end = least(col(output_col) + _SEQUENCE_CHUNK_SIZE - 1, end)
    return chunks.withColumn(output_col, explode(sequence(output_col, chunk_end)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive per-row processing.

    A scan that already uses most cores is returned unchanged, so large inputs are never
    shuffled. Streams keep their source's partitioning. The plan of `df` should contain no
    shuffle, because counting the partitions would execute it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism / 2:
        return df
    return df.repartition(parallelism)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
