"""Exactly-once sinks for writing streams to tables.

After a restart, Spark replays the last micro-batch with the same batch ID. Commits are keyed by
batch ID, so a replay either skips a committed batch or writes it from scratch. The checkpoint is
stored alongside the table, so that the two are retained and moved together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.operators.dedup import last_per_key
from lapsewatch.storage.filesystem import exists, move
from lapsewatch.storage.upserts import UpsertTable

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a `read` callable that returns its current stored result."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that checks for new input at the given trigger interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def create_batch_writer(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each batch's new or updated rows and ID to `process_batch`."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint")


def format_batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"batch{batch_id}"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add partition `batch=<batch_id>` to a Parquet table with one rename, unless it exists."""
    partition_path = f"{table}/batch={batch_id}"
    staging_path = f"{table}/_draft-{uuid4().hex}"
    if not exists(rows.sparkSession, partition_path):
        rows.write.parquet(staging_path)
        move(rows.sparkSession, staging_path, partition_path)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows that `write_batch` has written to a table."""
    return spark.read.parquet(table).drop("batch")


def upsert_into(totals: DataFrame, keys: Sequence[str], output_dir: str) -> StreamJob:
    """Upsert a streaming aggregation into `output_dir` by key, writing only changed rows."""
    latest_per_key = partial(last_per_key, keys=keys, order=[_BATCH_COLUMN])
    table = UpsertTable(
        totals.sparkSession, f"{output_dir}/table", keys, latest_per_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == format_batch_label(batch_id):
            # The aggregation only commits its state once its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            versioned_df = batch_df.withColumn(
                _BATCH_COLUMN, lit(batch_id).cast("long")
            )
            table.append(versioned_df, format_batch_label(batch_id))

    return StreamJob(
        create_batch_writer(totals, output_dir, process_batch),
        lambda: table.read().drop(_BATCH_COLUMN),
    )


def count_distinct_into(
    rows: DataFrame, keys: Sequence[str], name: str, output_dir: str
) -> StreamJob:
    """Store distinct `rows` in `output_dir`. The result is their count per key, in column `name`.

    A streaming `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side first.
    """
    distinct_job = upsert_into(
        rows.groupBy(*rows.columns).count(), rows.columns, output_dir
    )
    count_col = count("*").alias(name)
    return StreamJob(
        distinct_job.writer, lambda: distinct_job.read().groupBy(*keys).agg(count_col)
    )
