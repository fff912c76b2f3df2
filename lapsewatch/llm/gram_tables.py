"""Partitioned n-gram tables, shuffled in blocks.

A corpus has about as many n-grams as words, and one Spark row per n-gram would be several times the
size of the text. Each task therefore pre-aggregates its n-grams, which also reduces skew from
frequent ones, and then emits one row per partition: a *block* of variable-length integers.

N-grams are stored as a matrix of unsigned 64-bit word ids, with one row per position, and are
identified by a 64-bit hash. All words but the last form the *context*. N-grams with the same
context share a partition, unless the context is *hot*, in which case they are spread over all
partitions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from lapsewatch.llm.arrays import sizes_to_bounds, combine, mix64, run_start_mask
from lapsewatch.llm.blocks import block_bounds, decode_blocks, encode_blocks
from lapsewatch.llm.stages import store_sequentially

BLOCK_SCHEMA = "part int, block binary"
# Default weight for a context that is missing from a table.
NEUTRAL_WEIGHT = np.float64(1).view(np.uint64)

# A task decodes about this many bytes of blocks at a time.
_AT_ONCE = 2 * 1024 * 1024
# A task merges its buffered counts above this many rows, and again whenever they have doubled.
_MERGE_THRESHOLD = 1 << 20
# Small enough for a batch of n-grams to stay in the CPU cache across several passes.
_NGRAM_BATCH_SIZE = 32_000
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]
NgramQuery = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def hash_contexts(contexts: np.ndarray) -> np.ndarray:
    """Hash each context. The empty context hashes to 0."""
    return (
        combine(contexts) if len(contexts) else np.zeros(contexts.shape[1], np.uint64)
    )


class Trie(NamedTuple):
    """One partition of a table. Context `i` has a total, a weight and the next `sizes[i]` words."""

    contexts: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_counts(cls, rows: np.ndarray) -> "Trie":
        """Build from one `(*word_ids, count)` row per distinct n-gram. Totals and weights are 0."""
        # Pack first word, context and row index into one integer so that a single sort suffices.
        # Contexts compress better when ordered by their first word.
        bits = len(rows).bit_length()
        sort_keys = (
            np.minimum(rows.T[:-2][:1].sum(axis=0), (1 << 64 - 2 * bits) - 1)
            << 2 * bits
        )
        sort_keys |= (
            find_last_occurrences(hash_contexts(rows.T[:-2])).astype(np.uint64) << bits
        )
        sort_keys |= np.arange(len(rows), dtype=np.uint32)
        sort_keys.sort()
        rows = rows.take((sort_keys & (1 << bits) - 1).view(np.int64), axis=0)
        starts = np.flatnonzero(run_start_mask(sort_keys >> bits))
        sizes = np.diff(starts, append=len(rows))
        zeros = np.zeros(len(starts), np.uint64)
        return cls(rows.take(starts, axis=0).T[:-2], sizes, zeros, zeros, *rows.T[-2:])

    @classmethod
    def unpack(cls, values: np.ndarray) -> "Trie":
        """Deserialize a trie from the decoded integers of a block written by `pack`."""
        context_length, num_contexts = values[:2].tolist()
        context_data, word_data = np.split(
            values[2:], [(context_length + 3) * num_contexts]
        )
        contexts, (sizes, *context_stats) = np.split(
            context_data.reshape(-1, num_contexts), [context_length]
        )
        return cls(
            contexts, sizes.view(np.int64), *context_stats, *word_data.reshape(2, -1)
        )

    def pack(self) -> pa.Array:
        """Serialize the trie as a single block."""
        columns = np.array(self.contexts.shape), *self.contexts, *self[1:]
        values = np.concatenate([column.view(np.uint64) for column in columns])
        return encode_blocks(values, np.array([0, len(values)]))

    def grams(self, skipped: int = 0) -> np.ndarray:
        """Return all n-grams without their first `skipped` words."""
        return np.vstack(
            [self.contexts[skipped:].repeat(self.sizes, axis=1), self.words]
        )


@dataclass(frozen=True)
class PartitionLayout:
    """The partitioning scheme for n-grams of one length.

    Attributes:
        n: The n-gram length.
        parts: The number of partitions.
        hot: The hashes of the hot contexts.
        waves: The number of sequential waves to process the partitions in, to limit how many
            shuffle files exist at once.
    """

    n: int
    parts: int
    hot: np.ndarray
    waves: int

    def hot_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each context hash in `hot`, or -1 if it is not hot."""
        shift, is_occupied, index = self._hot_index
        candidates = np.flatnonzero(is_occupied.take((hashes >> shift).view(np.int64)))
        hot_indices = np.full(len(hashes), -1, np.int32)
        hot_indices[candidates] = index.get_indexer(hashes.take(candidates))
        return hot_indices

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and partition id of each n-gram."""
        size = ngrams.shape[1]
        hashes = np.empty(size, np.uint64)
        partition_ids = np.empty(size, np.min_scalar_type(self.parts))
        for start in range(0, size, _NGRAM_BATCH_SIZE):
            chunk = slice(start, start + _NGRAM_BATCH_SIZE)
            partition_keys = hash_contexts(ngrams[:-1, chunk])
            hashes[chunk] = _extend_hashes(partition_keys, ngrams[-1, chunk])
            # All unigrams share the empty context, which is always hot.
            hot_positions = (
                np.flatnonzero(self.hot_numbers(partition_keys) >= 0)
                if self.n > 1
                else slice(None)
            )
            partition_keys[hot_positions] = hashes[chunk][hot_positions]
            partition_ids[chunk] = (partition_keys >> 32) * self.parts >> 32
        return hashes, partition_ids

    @cached_property
    def _hot_index(self) -> tuple[int, np.ndarray, pd.Index]:
        """The hot context index, with a prefilter on leading hash bits that skips most lookups."""
        bits = len(self.hot).bit_length() + 6
        is_occupied = np.zeros(1 << bits, bool)
        is_occupied[self.hot >> 64 - bits] = True
        return 64 - bits, is_occupied, pd.Index(self.hot)


@dataclass(frozen=True)
class NgramTable:
    """A materialized table with one packed `Trie` per partition.

    `blocks` also has each partition's `wave`, so that a scan can skip the files of other waves.
    Hot contexts span partitions, so their totals and weights are kept in `hot_values`.
    """

    blocks: DataFrame
    layout: PartitionLayout
    hot_values: np.ndarray

    def answers(self, requesters: DataFrame, query: NgramQuery) -> DataFrame:
        """Look up the distinct n-grams queried per requester and partition; see `lookup_ngrams`."""
        layout = self.layout
        hot_values = self.hot_values
        schema = f"{BLOCK_SCHEMA}, asker bigint"

        def process_requests(batches: Batches) -> Batches:
            partition = _NgramPartition(None, layout, hot_values)
            for batch in batches:
                # The table's own block has a null `asker`, so it sorts first.
                if batch["asker"].null_count:
                    partition = _NgramPartition(
                        Trie.unpack(decode_blocks(batch["block"][:1])),
                        layout,
                        hot_values,
                    )
                    batch = batch[1:]
                yield batch.set_column(1, "block", partition.look_up(batch["block"]))

        def lookup_wave(wave: int) -> DataFrame:
            def build_requests(batches: Iterable[pa.RecordBatch]) -> Batches:
                for row, values in _iter_decoded_rows(batches):
                    requests = _Distinct.of(query(row, values), layout, wave).blocks()
                    yield requests.append_column(
                        "asker", pa.repeat(row["asker"][0], len(requests))
                    )

            trie_blocks = self.blocks.where(col("wave") == wave).select("part", "block")
            combined = trie_blocks.unionByName(
                requesters.mapInArrow(build_requests, schema), allowMissingColumns=True
            )
            return _map_sorted_groups(
                combined, ["part", "asker"], process_requests, schema
            )

        return store_sequentially(
            requesters.sparkSession, map(lookup_wave, range(layout.waves))
        )


def count_ngrams(
    df: DataFrame,
    extract_ngrams: NgramQuery,
    layout: PartitionLayout,
    summarize: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Count the n-grams in `df` into `BLOCK_SCHEMA` rows, each holding a packed `Trie`.

    `summarize` takes a partition's n-grams and counts, and returns the extra columns in `schema`.
    """

    def count_partial(batches: Iterable[pa.RecordBatch]) -> Batches:
        for row, values in _iter_decoded_rows(batches):
            distinct = _Distinct.of(extract_ngrams(row, values), layout)
            yield distinct.blocks(distinct.counts())

    def aggregate_counts(batches: Batches) -> Batches:
        buffered, threshold = [], _MERGE_THRESHOLD
        for batch in batches:
            buffered.append(decode_blocks(batch["block"]).reshape(-1, layout.n + 1))
            if sum(map(len, buffered)) > threshold:
                buffered = [_merge_counts(buffered)]
                threshold = max(threshold, 2 * len(buffered[0]))
        merged = _merge_counts(buffered)
        ngrams, (counts,) = np.split(merged.T, [layout.n])
        summary = {name: [value] for name, value in summarize(ngrams, counts).items()}
        block = Trie.of_counts(merged).pack()
        yield pa.record_batch({"part": batch["part"][:1], "block": block, **summary})

    return _map_sorted_groups(
        df.mapInArrow(count_partial, BLOCK_SCHEMA),
        ["part"],
        aggregate_counts,
        f"{BLOCK_SCHEMA}, {schema}",
    )


def lookup_ngrams(
    requesters: DataFrame,
    queries: Sequence[tuple[NgramTable, NgramQuery]],
    build_output: Callable[
        [pa.RecordBatch, np.ndarray, list[np.ndarray]], pa.RecordBatch
    ],
    schema: str,
    num_waves: int,
    wave_key: Column,
) -> DataFrame:
    """Look up n-grams for each row of a materialized table, and store the `build_output` results.

    Args:
        requesters: Rows with a unique `asker` id, a `block` and any other columns.
        queries: Tables, each paired with a function from a row and its decoded block to n-grams.
        build_output: Takes the row, its decoded block, and per table two values for each queried
            n-gram: its count and its context's total if found, else 0 and its context's weight.
        schema: The schema that `build_output` returns.
        num_waves: The number of sequential waves in which the requesters receive their results.
        wave_key: An integer derived from `asker`. Its value modulo `num_waves` is added to the
            output as `wave`.
    """
    query_specs = [(table.layout, query) for table, query in queries]

    def process_responses(batches: Batches) -> Batches:
        group = pa.concat_batches(list(batches))
        row = group[:1]
        values = decode_blocks(group["block"][:1])
        results = []
        for table_index, (layout, query) in enumerate(query_specs):
            blocks = group["block"][1:].filter(
                group["table"][1:].to_numpy() == table_index
            )
            distinct = _Distinct.of(query(row, values), layout)
            responses = decode_blocks(blocks)
            results.append(responses.reshape(-1, 2).take(distinct.places(), axis=0).T)
        yield build_output(row, values, results)

    def iter_waves() -> Iterator[DataFrame]:
        combined = requesters
        for table_index, (table, query) in enumerate(queries):
            responses = table.answers(requesters, query).withColumn(
                "table", lit(table_index)
            )
            combined = combined.unionByName(responses, allowMissingColumns=True)
        for wave in range(num_waves):
            wave_rows = combined.where(pmod(wave_key, lit(num_waves)) == wave)
            output = _map_sorted_groups(
                wave_rows, ["asker", "table", "part"], process_responses, schema
            )
            yield output.withColumn("wave", lit(wave))

    return store_sequentially(requesters.sparkSession, iter_waves())


def find_last_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of the last occurrence of each unsigned 64-bit value, in linear time.

    Values are hashed into a table in which each slot keeps the highest index. The few whose slot
    goes to a different value are resolved recursively with another hash.
    """
    bits = len(values).bit_length() + 1
    indices = np.arange(len(values), dtype=np.int32)
    slots = values * _GOLDEN_RATIO
    table = np.zeros(1 << bits, np.int32)
    slots >>= 64 - bits
    np.maximum.at(table, slots.view(np.int64), indices)
    last_indices = table.take(slots.view(np.int64))
    collisions = np.flatnonzero(values.take(last_indices) != values)
    if len(collisions):
        last_indices[collisions] = collisions.take(
            find_last_occurrences(mix64(values.take(collisions)))
        )
    return last_indices


class _Distinct(NamedTuple):
    """A batch of n-grams, deduplicated so that each distinct n-gram is shuffled only once.

    Attributes:
        grams: The n-grams, including duplicates.
        equals: The index of each n-gram's last occurrence.
        examples: The distinct indices in `equals`, sorted by partition and then by index.
        parts: The partition id of each entry in `examples`.
    """

    grams: np.ndarray
    equals: np.ndarray
    examples: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, layout: PartitionLayout, wave: int | None = None
    ) -> "_Distinct":
        hashes, partition_ids = layout.locate(ngrams)
        if wave is not None and layout.waves > 1:
            in_wave = np.flatnonzero(partition_ids % layout.waves == wave)
            ngrams, hashes, partition_ids = (
                array.take(in_wave, axis=-1)
                for array in (ngrams, hashes, partition_ids)
            )
        last_indices = find_last_occurrences(hashes)
        unique_indices = _get_unique_indices(last_indices)
        partition_ids = partition_ids.take(unique_indices)
        order = partition_ids.argsort(kind="stable")
        return cls(
            ngrams, last_indices, unique_indices.take(order), partition_ids.take(order)
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct n-gram."""
        return np.bincount(self.equals).take(self.examples).view(np.uint64)

    def blocks(self, *value_columns: np.ndarray) -> pa.RecordBatch:
        """Encode the distinct n-grams, each followed by its values, as `BLOCK_SCHEMA` rows."""
        rows = np.column_stack(
            [*self.grams.take(self.examples, axis=1), *value_columns]
        )
        starts = np.flatnonzero(run_start_mask(self.parts))
        blocks = encode_blocks(
            rows.ravel(), np.append(starts, len(rows)) * rows.shape[1]
        )
        return pa.record_batch(
            {"part": self.parts[starts].astype(np.int32), "block": blocks}
        )

    def places(self) -> np.ndarray:
        """Return the position of each input n-gram in the output of `blocks`."""
        positions = np.empty(len(self.equals), np.int32)
        positions[self.examples] = np.arange(len(self.examples), dtype=np.int32)
        return positions.take(self.equals)


class _NgramPartition:
    """One partition of a table, indexed for lookups. It has no n-grams if `trie` is None."""

    def __init__(
        self, trie: Trie | None, layout: PartitionLayout, hot_values: np.ndarray
    ) -> None:
        trie = trie or Trie.of_counts(np.zeros((0, layout.n + 1), np.uint64))
        context_hashes = hash_contexts(trie.contexts)
        hot_indices = layout.hot_numbers(context_hashes)
        totals = np.where(
            hot_indices < 0, trie.totals, hot_values[0][hot_indices]
        ).repeat(trie.sizes)
        self._n = layout.n
        self._grams = pd.Index(
            _extend_hashes(context_hashes.repeat(trie.sizes), trie.words)
        )
        self._contexts = pd.Index(
            np.append(layout.hot, context_hashes[hot_indices < 0])
        )
        # The last entry of each array is the default for missing keys (index -1).
        self._values = np.pad(np.column_stack([trie.counts, totals]), ((0, 1), (0, 0)))
        self._weights = np.concatenate(
            [hot_values[1], trie.weights[hot_indices < 0], [NEUTRAL_WEIGHT]]
        )

    def look_up(self, requests: pa.Array) -> pa.Array:
        """Return a block of lookup results for each block of n-grams."""
        ngrams = decode_blocks(requests).reshape(-1, self._n).T
        context_hashes = hash_contexts(ngrams[:-1])
        indices = self._grams.get_indexer(_extend_hashes(context_hashes, ngrams[-1]))
        results = self._values.take(indices, axis=0)
        unseen = np.flatnonzero(indices < 0)
        results[unseen, 1] = self._weights[
            self._contexts.get_indexer(context_hashes[unseen])
        ]
        return encode_blocks(results.ravel(), block_bounds(requests) // self._n * 2)


def _extend_hashes(context_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from their context hashes and last words."""
    return words * _GOLDEN_RATIO + context_hashes


def _get_unique_indices(last_indices: np.ndarray) -> np.ndarray:
    """Return the distinct indices from `find_last_occurrences`, in ascending order."""
    return np.flatnonzero(
        last_indices == np.arange(len(last_indices), dtype=last_indices.dtype)
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum the counts of `(*word_ids, count)` rows by n-gram."""
    rows = np.vstack(partial_counts)
    last_indices = find_last_occurrences(
        _extend_hashes(hash_contexts(rows.T[:-2]), rows[:, -2])
    )
    unique_indices = _get_unique_indices(last_indices)
    counts = np.zeros(len(rows), np.uint64)
    np.add.at(counts, last_indices, rows[:, -1].copy())
    rows = rows.take(unique_indices, axis=0)
    rows[:, -1] = counts.take(unique_indices)
    return rows


def _iter_decoded_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        yield row, decode_blocks(row["block"])


def _map_sorted_groups(
    df: DataFrame,
    order: Sequence[str],
    group_fn: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Group by `order[0]` and stream each group through `group_fn`, sorted by `order`."""
    key = order[0]

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch["block"]).to_numpy()
            is_start = run_start_mask(batch[key].to_numpy()) | run_start_mask(
                sizes_to_bounds(sizes)[:-1] // _AT_ONCE
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
            )

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Batches:
        for _, group in groupby(
            iter_chunks(batches), lambda chunk: chunk[key][0].as_py()
        ):
            yield from group_fn(group)

    return (
        df.repartition(key)
        .sortWithinPartitions(*order)
        .mapInArrow(apply_to_groups, schema)
    )
