"""A merge-on-read table whose upsert cost scales with the batch size, not the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from lapsewatch.operators.joins import LookupTable
from lapsewatch.storage.outputs import Output

_COMPACTED = "compacted"
_KEY_HASH_COLUMN = "_key_hash"


class UpsertTable:
    """A base table and subsequent batches of changes, merged on read.

    Args:
        spark: The Spark session used for reads.
        folder: The table's storage location.
        keys: The key columns that identify which rows a change replaces.
        merge_fn: Reduces rows from multiple batches to the current rows for each key. It must
            leave the rows of a single batch unchanged.
        max_batches: How many batches may accumulate before they are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        max_batches: int = 24,
    ) -> None:
        self._spark = spark
        self._output = Output(spark, folder)
        self._keys = keys
        self._merge = merge_fn
        self._max_batches = max_batches

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self._output.has(label)

    def last_batch(self) -> str:
        """Return the label of the latest batch, or an empty string if none exists."""
        return self._output.last_label(skipping=_COMPACTED)

    def upsert(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch atomically and idempotently, skipping it if its label is already committed."""
        if not self.has(label):
            self.append(batch_df, label)

    def append(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch that is known to be new, without checking for a duplicate label."""
        with self._output.commit(label) as folder:
            batch_df.write.parquet(folder)
        if len(self._output.folders(since=_COMPACTED)) > self._max_batches:
            self.compact()

    def compact(self) -> None:
        """Write the merged table as the new base, so that reading it is a plain scan."""
        with self._output.commit(_COMPACTED) as folder:
            self.read().write.parquet(folder)

    def read(self) -> DataFrame:
        """Return the current rows. If few keys have changed, unchanged rows are not shuffled."""
        base_folder, *change_folders = self._output.folders(since=_COMPACTED)
        base_df = self._spark.read.parquet(base_folder)
        if not change_folders:
            return base_df
        changes_df = self._spark.read.schema(base_df.schema).parquet(*change_folders)
        # Joining on a hash is null-safe; a collision only sends an extra key through the merge.
        key_hash = xxhash64(*self._keys).alias(_KEY_HASH_COLUMN)
        changed_keys = LookupTable(
            changes_df.select(key_hash).distinct(), [_KEY_HASH_COLUMN], likely_few=True
        )
        if not changed_keys.is_small:
            return self._merge(base_df.unionByName(changes_df)).select(base_df.columns)
        hashed_df = base_df.select("*", key_hash)
        matched_df = changed_keys.join_to(hashed_df, "semi").drop(_KEY_HASH_COLUMN)
        unmatched_df = changed_keys.join_to(hashed_df, "anti").drop(_KEY_HASH_COLUMN)
        return unmatched_df.unionByName(self._merge(matched_df.unionByName(changes_df)))
