"""Look up which keys in each corpus chunk also occur in other documents.

Each chunk deduplicates its keys and sends one row per key partition, so even a key found in every
document is shuffled only once per chunk. The result is one byte per key. Documents are never
compared pairwise.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.llm.arrays import to_binary_column, flat_bytes, run_start_mask

# Duplicate status of a key: in no other document, only in higher ids, or in a lower id.
NOBODY, LATER, EARLIER = range(3)

_KEYS_PER_PARTITION = 1_000_000
_KEY_REPORT_SCHEMA = (
    "part int, chunk bigint, keys binary, first_ids binary, several binary"
)
_LOOKUP_RESULT_SCHEMA = "part int, chunk bigint, holders binary"

KeyLookup = Callable[[np.ndarray, np.ndarray], np.ndarray]


def map_with_key_lookup(
    chunks_df: DataFrame,
    expected_keys: int,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    process_chunk: Callable[[pa.RecordBatch, KeyLookup], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `process_chunk` to each chunk, with a corpus-wide duplicate lookup for its keys.

    Args:
        chunks_df: A materialized table with a unique `chunk` column.
        expected_keys: Estimated key count across all chunks, used to set the partition count.
        extract_keys: Returns a row's 64-bit keys and the document id for each key.
        process_chunk: Receives the row and a function that maps the output of `extract_keys` to
            each key's duplicate status.
        schema: The output schema of `process_chunk`.
    """
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(expected_keys // _KEYS_PER_PARTITION, parallelism)

    def emit_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            key_stats = _Tally.of(*extract_keys(row))
            order, partition_ids = key_stats.by_part(num_partitions)
            bounds = np.append(
                np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
            )
            payload_cols = [
                to_binary_column(column[order], bounds) for column in key_stats[:3]
            ]
            routing_cols = partition_ids[bounds[:-1]].astype(np.int32), pa.repeat(
                row["chunk"][0], len(payload_cols[0])
            )
            yield pa.record_batch(
                [*routing_cols, *payload_cols], ["part", "chunk", *_Tally._fields[:3]]
            )

    def resolve_keys(reports: pa.Table) -> pa.Table:
        (keys, _), (doc_ids, _), (known_shared, bounds) = map(
            flat_bytes, reports.columns[2:]
        )
        doc_ids = doc_ids.view(np.int64)
        key_stats = _Tally.of(keys.view(np.uint64), doc_ids, known_shared.view(bool))
        statuses = to_binary_column(
            key_stats.holders(doc_ids, key_stats.several), bounds
        )
        return reports.select(["part", "chunk"]).append_column("holders", statuses)

    def apply_lookup_results(row: pa.Table, results: pa.Table) -> pa.Table:
        def look_up(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
            key_stats = _Tally.of(keys, doc_ids)
            global_statuses = np.empty(len(key_stats.keys), np.uint8)
            global_statuses[key_stats.by_part(num_partitions)[0]], _ = flat_bytes(
                results.sort_by("part")["holders"]
            )
            return key_stats.holders(doc_ids, global_statuses)

        return pa.Table.from_batches([process_chunk(row.to_batches()[0], look_up)])

    results_df = (
        chunks_df.mapInArrow(emit_keys, _KEY_REPORT_SCHEMA)
        .groupBy("part")
        .applyInArrow(resolve_keys, _LOOKUP_RESULT_SCHEMA)
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(results_df.groupBy("chunk"))
        .applyInArrow(apply_lookup_results, schema)
    )


class _Tally(NamedTuple):
    """Per-key aggregates over (key, document id) pairs.

    Attributes:
        keys: The distinct keys.
        first_ids: The lowest document id for each key.
        several: Whether each key occurs in more than one document.
        inverse: The index in `keys` of each input key.
    """

    keys: np.ndarray
    first_ids: np.ndarray
    several: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        doc_ids: np.ndarray,
        known_shared: np.ndarray | bool = False,
    ) -> "_Tally":
        inverse, distinct_keys = pd.factorize(keys)
        first_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, inverse, doc_ids)
        is_shared = np.zeros(len(distinct_keys), bool)
        is_shared[inverse[known_shared | (doc_ids != first_ids[inverse])]] = True
        return cls(distinct_keys, first_ids, is_shared, inverse)

    def by_part(self, num_partitions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the keys by partition, and the sorted partition ids."""
        partition_ids = (self.keys % num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        return order, partition_ids[order]

    def holders(
        self, doc_ids: np.ndarray, first_doc_statuses: np.ndarray
    ) -> np.ndarray:
        """Return each input key's duplicate status, given the statuses for `first_ids`."""
        is_later = doc_ids > self.first_ids[self.inverse]
        return np.where(is_later, np.uint8(EARLIER), first_doc_statuses[self.inverse])
