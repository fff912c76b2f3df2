"""Materialize corpus-sized intermediate tables, with prompt cleanup to limit disk usage.

Like all intermediate tables, they are written to shared storage and survive executor loss.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.storage.scratch import (
    new_scratch_path,
    scratch_scope,
    short_lived_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session to its active write count and the config value to restore after the last write.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as zstd-compressed Parquet and clean up its shuffle files."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"))


def store_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` like `store`, then delete its intermediate tables."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def store_sequentially(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    """Like `store_result`, but write a generator's DataFrames one at a time and return their union.

    Only one DataFrame's shuffle files are on disk at any time.
    """
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        stored_dfs = [
            _write_and_reload(df, f"{path}/{index}") for index, df in enumerate(dfs)
        ]
    return reduce(DataFrame.union, stored_dfs)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` like `store`, but only for the duration of the `with` block."""
    with short_lived_folder(df.sparkSession) as path:
        yield _write_and_reload(df, path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _active_writes_lock:
        write_count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = write_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_value = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
