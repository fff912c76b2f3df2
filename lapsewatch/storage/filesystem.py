"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def iter_file_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the file names matching a glob in descending order, fetching each name lazily."""
    fs, path = resolve_hadoop_path(spark, pattern)
    for file_status in reversed(fs.globStatus(path) or []):
        yield file_status.getPath().getName()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"can't move {source} to {target}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
