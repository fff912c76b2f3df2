"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of executors, cuts the plan's lineage, and lets later steps
read only the columns they need.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.storage.filesystem import create_temporary_folder, resolve_hadoop_path

_session_folders: dict[tuple[str, str | None], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lapsewatch-")
    return folder


def _get_session_folder(spark: SparkSession) -> str:
    # Cache by application ID: each micro-batch gets a new session object but must reuse the folder.
    cache_key = spark.sparkContext.applicationId, spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if cache_key not in _session_folders:
        folder = f"{get_shared_folder(spark)}/lapsewatch-{uuid4().hex}"
        create_temporary_folder(spark, folder)
        _session_folders.setdefault(cache_key, folder)
    return _session_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, deleted when the session or `scratch_scope` ends."""
    return f"{_scope_folder.get() or _get_session_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder when the block exits."""
    folder = new_scratch_path(spark, "stage")
    fs, path = resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders and tables the current thread created in the block."""
    with short_lived_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so downstream steps don't recompute it."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "stage"))


@contextmanager
def short_lived_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    with short_lived_folder(df.sparkSession) as folder:
        yield _write_and_read_back(df, folder)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the session's checkpoint folder if it isn't already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_session_folder(spark))
