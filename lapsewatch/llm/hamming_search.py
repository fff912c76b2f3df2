"""Exact k-nearest-neighbor search over binary codes using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing"
(TPAMI 2014). Codes are split into m segments, each with its own hash table. Step r probes the
buckets that differ in r // m bits from the query's segment r % m. By the pigeonhole principle every
code within r bits has then been seen, so a query stops once its k-th best distance is at most r.

The corpus is partitioned into shards of bounded size. Each task indexes a shard once and streams
blocks of queries through the index. Shards are searched in waves of increasing size, and a query's
current k-th distance is an upper bound for the next wave: no shard searches or reports beyond it.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    isnan,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewatch.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    run_start_mask,
    slice_by_weight,
)
from lapsewatch.llm.columns import array_sum, indices
from lapsewatch.llm.stages import store, store_result

# Target shard size, in 64-bit words of codes.
SHARD_WORDS = 1 << 21

# Target size of a shuffled block of codes, in words, including the results of its queries.
_BLOCK_WORDS = 1 << 18
# The cumulative number of searched shards grows by this factor with each wave.
_GROWTH_FACTOR = 8
_MATCH_SCHEMA = "query_id bigint, neighbor_id bigint, distance bigint"
_AT_ONCE = 1 << 19
_INDEX_BITS = 32
_NOT_FOUND = np.iinfo(np.int64).max


def sign_codes(vector: Column) -> Column:
    """Binarize a vector into a bigint array with a bit set per positive value. Null stays null."""

    def pack_word(word_index: Column) -> Column:
        def encode_bit(value: Column, i: Column) -> Column:
            mask = call_function("shiftleft", lit(1).cast("bigint"), i)
            return when((value > 0) & ~isnan(value), mask).otherwise(0)

        return array_sum(
            transform(F.slice(vector, 64 * word_index + 1, 64), encode_bit),
            lambda bit: bit,
        )

    word_indices = indices(ceil(size(vector) / 64).cast("int"))
    return when(vector.isNotNull(), transform(word_indices, pack_word))


def find_nearest_neighbors(
    queries: DataFrame, corpus: DataFrame, k: int, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the `k` nearest corpus rows for each query, by Hamming distance.

    Both inputs need a bigint `id` and an array<bigint> `code`; other columns are ignored. Missing
    or null words in a code count as zeros. Rows with a null id or code are dropped, and ids are
    deduplicated by keeping the smallest code. A query that is in the corpus matches itself. If
    either input is empty, the result is empty.

    Returns:
        `query_id`, `neighbor_id`, `distance` and a 1-based `rank`. Ties go to the lower id.
    """
    return store_result(
        corpus.sparkSession, lambda: _search(queries, corpus, k, shard_words)
    )


def _search(
    queries: DataFrame, corpus: DataFrame, k: int, shard_words: int
) -> DataFrame:
    # Among duplicate codes, only the k lowest ids can appear in any query's top k.
    corpus = store(_top_k_per_key(_clean_codes(corpus), k, "code", "id").drop("rank"))
    queries = store(_clean_codes(queries))
    size_aggs = count("*"), F.max(size("code"))
    num_codes, corpus_words = corpus.agg(*size_aggs).first()
    num_queries, query_words = queries.agg(*size_aggs).first()
    words = max(corpus_words or 1, query_words or 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_codes * words / shard_words), parallelism)

    def to_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
        padded = transform(indices(lit(words)), lambda i: zeroifnull(get("code", i)))
        bound = coalesce("bound", lit(64 * words)).cast("bigint")
        grouped = rows.groupBy(pmod(xxhash64("id"), lit(num_blocks)).alias("block"))
        row = concat(array("id", bound), padded)
        return grouped.agg(flatten(collect_list(row)).alias("rows"))

    top_k = corpus.selectExpr(
        "id query_id", "id neighbor_id", "id distance", "0 rank"
    ).limit(0)
    start, end = 0, parallelism
    while start < num_shards:
        wave = corpus.filter(
            pmod(xxhash64("id"), lit(num_shards)).between(start, end - 1)
        )
        blocks_per_shard = 1 + num_codes * words // num_shards // _BLOCK_WORDS
        corpus_blocks = to_blocks(
            wave.withColumn("bound", lit(0)), num_shards * blocks_per_shard
        )
        bounds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "distance AS bound"
        )
        bounded_queries = queries.join(bounds, "id", "left")
        query_blocks = to_blocks(
            bounded_queries, 1 + num_queries * (words + k) // _BLOCK_WORDS
        )
        blocks = corpus_blocks.selectExpr(
            f"block % {num_shards} AS shard", "false AS asks", "rows"
        ).union(
            query_blocks.selectExpr(
                f"explode(sequence({start}, {end - 1}))", "true", "rows"
            )
        )
        partitioned = blocks.repartitionById(
            end - start, (col("shard") - start).cast("int")
        )
        matches = partitioned.sortWithinPartitions("shard", "asks").mapInArrow(
            lambda batches: _search_shards(batches, words, k), _MATCH_SCHEMA
        )
        matches = top_k.drop("rank").union(matches)
        top_k = store(_top_k_per_key(matches, k, "query_id", "distance", "neighbor_id"))
        start = end
        end = min(_GROWTH_FACTOR * end, num_shards)
    return top_k


def _search_shards(
    batches: Iterable[pa.RecordBatch], words: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's corpus blocks, then run the query blocks that follow against the index."""
    blocks = (
        (shard.as_py(), is_query.as_py(), rows.values.to_numpy().reshape(-1, 2 + words))
        for batch in batches
        for shard, is_query, rows in zip(*batch.columns)
    )
    indexed_shard = None
    for (shard, is_query), group in groupby(blocks, lambda block: block[:2]):
        if not is_query:
            corpus_rows = np.vstack([rows for *_, rows in group])
            corpus_rows = corpus_rows[corpus_rows[:, 0].argsort()]
            indexed_shard = shard
            index = MultiIndex(corpus_rows[:, 2:].astype(np.uint64))
        elif shard == indexed_shard:
            for *_, rows in group:
                top_k = index.search(rows[:, 2:].astype(np.uint64), k, rows[:, 1])
                query_idx, _ = match_idx = np.nonzero(top_k != _NOT_FOUND)
                distance, neighbor_idx = np.divmod(top_k[match_idx], 1 << _INDEX_BITS)
                columns = [rows[query_idx, 0], corpus_rows[neighbor_idx, 0], distance]
                yield pa.record_batch(columns, ["query_id", "neighbor_id", "distance"])


class MultiIndex:
    """An index of binary codes with one hash table per segment and about one code per bucket."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        segments_per_word = max(round(64 / math.log2(len(codes) + 16)), 3)
        bit_ranges = list(
            pairwise(64 * i // segments_per_word for i in range(segments_per_word + 1))
        )
        self._segments = [
            _Segment(codes, word, low, high)
            for word in range(codes.shape[1])
            for low, high in bit_ranges
        ]

    def search(
        self, queries: np.ndarray, k: int, bounds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each query's sorted top `k`, with distance and code index packed in one integer.

        `bounds` optionally sets a maximum distance per query, which may leave fewer than `k` matches.
        """
        bounds = (
            np.full(len(queries), 64 * queries.shape[1]) if bounds is None else bounds
        )
        # Empty slots hold a sentinel that sorts just after every code within the bound.
        sentinel = (bounds[:, None] + 1 << _INDEX_BITS) - 1
        top_k = sentinel.repeat(min(k, len(self._codes)), axis=1)
        active = np.arange(len(queries) if top_k.size else 0)
        step = 0
        while len(active):
            radius, segment_idx = divmod(step, len(self._segments))
            segment = self._segments[segment_idx]
            flip_masks = segment.flips(radius)
            for chunk in slice_by_weight(
                np.full(len(active), len(flip_masks)), _AT_ONCE
            ):
                self._probe(segment, flip_masks, queries, active[chunk], top_k)
            active = active[top_k[active, -1] >> _INDEX_BITS > step]
            step += 1
        return np.where(top_k == sentinel, _NOT_FOUND, top_k)

    def _probe(
        self,
        segment: "_Segment",
        flip_masks: np.ndarray,
        queries: np.ndarray,
        active: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        buckets = (segment.keys(queries[active])[:, None] ^ flip_masks).ravel()
        starts = segment.bounds[buckets]
        bucket_query_idx = np.repeat(active, len(flip_masks))
        sizes = segment.bounds[buckets + 1] - starts
        for chunk in slice_by_weight(sizes, _AT_ONCE):
            query_idx = np.repeat(bucket_query_idx[chunk], sizes[chunk])
            code_idx = segment.members[concat_ranges(starts[chunk], sizes[chunk])]
            word_distances = np.bitwise_count(
                queries[query_idx] ^ self._codes[code_idx]
            )
            entries = (
                word_distances.sum(axis=1, dtype=np.int64) << _INDEX_BITS | code_idx
            )
            is_better = entries < top_k[query_idx, -1]
            _merge(top_k, query_idx[is_better], entries[is_better])


class _Segment:
    """A hash table that buckets codes by bits [`low`, `high`) of one word."""

    def __init__(self, codes: np.ndarray, word: int, low: int, high: int) -> None:
        self._word = word
        self._low = low
        self._size = 1 << (high - low)
        keys = self.keys(codes)
        self.members = np.argsort(keys)
        self.bounds = sizes_to_bounds(np.bincount(keys, minlength=self._size))

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code."""
        return (codes[:, self._word] >> self._low).astype(np.int64) & (self._size - 1)

    def flips(self, radius: int) -> np.ndarray:
        """Return all bit masks with exactly `radius` bits set."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(self._size, dtype=np.uint32)) == radius
        )


def _merge(top_k: np.ndarray, query_idx: np.ndarray, entries: np.ndarray) -> None:
    """Merge new entries into `top_k` in place, deduplicating those found by multiple segments."""
    affected, k = np.unique(query_idx), top_k.shape[1]
    query_idx = np.r_[query_idx, affected.repeat(k)]
    entries = np.r_[entries, top_k[affected].ravel()]
    order = np.lexsort((entries, query_idx))
    order = order[run_start_mask(query_idx[order]) | run_start_mask(entries[order])]
    query_idx = query_idx[order]
    entries = entries[order]
    rank = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
    top_k[query_idx[rank < k], rank[rank < k]] = entries[rank < k]


def _clean_codes(rows: DataFrame) -> DataFrame:
    return (
        rows.select("id", "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _top_k_per_key(rows: DataFrame, k: int, key: str, *order: str) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Spark applies the limit pre-shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)
