"""Batch and streaming readers for the landed Parquet tables."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.reshape import ensure_parallelism
from lapsewatch.schemas import TABLE_SCHEMAS, require_columns


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored at `<folder>/<name>.parquet`, each a file or a folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising an error if a column is missing."""
        path = f"{self.folder}/{name}.parquet"
        require_columns(self.spark.read.parquet(path), TABLE_SCHEMAS[name].names, name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def files(self, name: str) -> DataFrame:
        """List the table's files (`path`, `modificationTime`, `length`) without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self.folder}/{name}.parquet").drop("content")

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to decode rows on all cores, even if it is small."""
        return ensure_parallelism(self.read(name))

    def raw_inputs(self) -> tuple[DataFrame, DataFrame, frozenset[str]]:
        """Return the feature table's inputs: the program export, member roster and stop words."""
        return (
            self.read_spread("program_export"),
            self.read("member_roster"),
            self.stop_words(),
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # A streaming source path must be a folder or a glob; a glob can also match a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def stop_words(self) -> frozenset[str]:
        """Collect the `stop_words` table into a set."""
        return _collect_word_set(self.read("stop_words"))


def read_stop_words(spark: SparkSession, path: str | None = None) -> frozenset[str]:
    """Read stop words from a text file, one per line, defaulting to Spark's Spanish list."""
    if path is None:
        return frozenset(StopWordsRemover.loadDefaultStopWords("spanish"))
    return _collect_word_set(spark.read.text(path))


def _collect_word_set(words_df: DataFrame) -> frozenset[str]:
    return frozenset(word for (word,) in words_df.dropna().collect())
