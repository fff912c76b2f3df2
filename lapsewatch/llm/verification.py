"""Verify candidate duplicate passages against their possible sources.

Queries (askers) and candidate sources (holders) with the same `meeting` key are grouped into one
task. Each query is compared with earlier sources in order, in batches, and stops as soon as all its
unresolved words are matched. Groups with many queries are salted, and their sources are replicated
to every salt.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import sizes_to_bounds, combine, concat_ranges
from lapsewatch.llm.resemblance import (
    SLACK,
    PassageSearchConfig,
    find_dense_starts,
    find_similar_spans,
    spans,
)
from lapsewatch.llm.stages import store
from lapsewatch.llm.stretches import WORD_BYTES, Stretches
from lapsewatch.operators.joins import LookupTable

# Target group size: about this many source words, and as many query words.
MEETING_WORDS = 1 << 14

# The fixed overhead per segment costs about as much as comparing this many words.
_OVERHEAD_WORDS = 100
_POSITIONS_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 10_000
_REPEAT_SCHEMA = "doc_id bigint, source_doc_id bigint, first bigint, end bigint"


def piece_weight() -> Column:
    """Return a row's cost against `MEETING_WORDS`: its number of `words` plus a fixed overhead."""
    return octet_length("words") / WORD_BYTES + _OVERHEAD_WORDS


def verified_repeats(
    queries: DataFrame, holders: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Find query passages with unresolved words that duplicate an earlier source in their group.

    Args:
        queries: A materialized DataFrame with `meeting`, `doc_id`, `start`, `words` and `centre`.
            `open` is a byte mask of the unresolved words, where null means all of them. If the
            centre shingle is `tied` with others, exact matches are checked at every alignment.
        holders: The candidate sources, with the same schema minus `open` and `tied`. Queries and
            sources are aligned on `centre`.
        config: The criteria for a duplicate passage.

    Returns:
        A materialized DataFrame with `doc_id`, `source_doc_id` and the word range `[first, end)`.
    """
    combined = queries.unionByName(holders, allowMissingColumns=True)
    weight = piece_weight()
    is_query = col("tied").isNotNull()
    # Size the salted groups so that replicated source data never exceeds the query data.
    capacity = greatest(F.sum(when(~is_query, weight)), lit(MEETING_WORDS))
    salt_counts = combined.groupBy("meeting").agg(
        ceil(F.sum(when(is_query, weight)) / capacity).alias("salts")
    )
    with_salt_counts = (
        LookupTable(salt_counts.filter("salts > 1"), ["meeting"])
        .join_to(combined)
        .fillna({"salts": 1})
    )
    query_salt = array(pmod(xxhash64("doc_id", "start"), "salts"))
    all_salts = sequence(lit(0), col("salts") - 1)
    salted = with_salt_counts.withColumn(
        "salt", explode(when(is_query, query_salt).otherwise(all_salts))
    )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_pieces(batches, config), lambda segment: segment.meeting)
        matches = (
            match
            for _, segments in groups
            for match in _match_queries_to_sources(segments, config)
        )
        while rows := list(islice(matches, _ROWS_PER_BATCH)):
            names = ["doc_id", "source_doc_id", "first", "end"]
            yield pa.record_batch([*np.array(rows, np.int64).T], names)

    sort_keys = (
        "meeting",
        "salt",
        is_query,
        "doc_id",
        "start",
        "centre",
        octet_length("words"),
    )
    partitioned = salted.repartition("meeting", "salt").sortWithinPartitions(*sort_keys)
    return store(partitioned.mapInArrow(verify_partition, _REPEAT_SCHEMA))


class _Piece(NamedTuple):
    meeting: tuple
    doc_id: int
    start: int
    centre: int
    open: bytes | None
    tied: bool | None
    shingles: np.ndarray


def _pieces(
    batches: Iterable[pa.RecordBatch], config: PassageSearchConfig
) -> Iterator[_Piece]:
    for batch in batches:
        for rows, segments in Stretches.in_chunks(batch, config):
            group_keys = zip(rows["meeting"].to_pylist(), rows["salt"].to_pylist())
            fields = [rows[name].to_pylist() for name in _Piece._fields[1:-1]]
            ranges = pairwise(segments.bounds.tolist())
            shingles = (
                segments.shingles[start : end - config.shingle_words + 1]
                for start, end in ranges
            )
            yield from map(_Piece, group_keys, *fields, shingles)


def _match_queries_to_sources(
    segments: Iterable[_Piece], config: PassageSearchConfig
) -> Iterator[tuple[int, int, int, int]]:
    sources = None
    for is_query, group in groupby(segments, lambda segment: segment.tied is not None):
        if not is_query:
            sources = _Holders.of(list(group), config)
        elif sources:
            for query in group:
                for source_id, start, end in sources.repeats(query):
                    yield query.doc_id, source_id, query.start + start, query.start + end


@dataclass(frozen=True)
class _Holders:
    """The candidate sources of one group, sorted by document id, with concatenated shingles."""

    doc_ids: np.ndarray
    centres: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    search: PassageSearchConfig

    @classmethod
    def of(cls, segments: list[_Piece], config: PassageSearchConfig) -> "_Holders":
        doc_ids, centres, sizes = np.array(
            [(s.doc_id, s.centre, len(s.shingles)) for s in segments]
        ).T
        shingles = np.concatenate([segment.shingles for segment in segments])
        return cls(doc_ids, centres, sizes_to_bounds(sizes), shingles, config)

    def repeats(self, asker: _Piece) -> Iterator[tuple[int, int, int]]:
        """Yield (source id, start word, end) for each match that covers an unresolved word."""
        trailing_words = self.search.shingle_words - 1
        is_unresolved = np.ones(len(asker.shingles) + trailing_words, bool)
        if asker.open is not None:
            is_unresolved = np.frombuffer(asker.open, bool).copy()

        def resolve_matches(
            source_id: int, matches: Iterable[tuple[int, int]]
        ) -> Iterator[tuple]:
            for start, end in matches:
                if is_unresolved[start : end + trailing_words].any():
                    is_unresolved[start : end + trailing_words] = False
                    yield source_id, start, end + trailing_words

        if asker.tied:
            for source_id, matches in self._equal_passages(asker):
                yield from resolve_matches(source_id, matches)
        batches = self._aligned(asker)
        width = self.search.width
        while is_unresolved.any() and (batch := next(batches, None)):
            source_ids, source_shingles, is_shared = batch
            dense_starts = find_dense_starts(is_shared, self.search)
            rows = np.arange(len(source_ids))
            while len(
                rows := rows[
                    (dense_starts[rows] & self._reaching(is_unresolved)).any(axis=1)
                ]
            ):
                row, rows = rows[0], rows[1:]
                alignment = asker.shingles, source_shingles[row], is_shared[row]
                for low, high in zip(*spans(dense_starts[row], width)):
                    if is_unresolved[low : high + trailing_words].any():
                        similar_spans = find_similar_spans(
                            *[values[low:high] for values in alignment], self.search
                        )
                        yield from resolve_matches(
                            source_ids[row],
                            ((low + a, low + b) for a, b in similar_spans),
                        )

    def _reaching(self, is_unresolved: np.ndarray) -> np.ndarray:
        """Return a mask of the starts of minimum-length passages containing an unresolved word."""
        prefix_sums = sizes_to_bounds(is_unresolved)
        min_words = self.search.min_words
        return prefix_sums[min_words:] > prefix_sums[:-min_words]

    def _aligned(
        self, asker: _Piece
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield growing batches of earlier sources as (ids, aligned shingles, query match mask)."""
        query_shingles = asker.shingles
        num_earlier = self.doc_ids.searchsorted(asker.doc_id)
        offsets = np.arange(-SLACK, len(query_shingles) + SLACK) - asker.centre
        low, batch_size = 0, 8
        while low < num_earlier:
            high = min(
                low + batch_size,
                low + 1 + _POSITIONS_PER_BATCH // len(offsets),
                num_earlier,
            )
            starts = self.bounds[low:high, None]
            ends = self.bounds[low + 1 : high + 1, None]
            positions = starts + self.centres[low:high, None] + offsets
            # Outside a source's bounds, use the positions as placeholders that match no shingle.
            in_bounds = (positions >= starts) & (positions < ends)
            gathered = self.shingles.take(positions, mode="clip")
            source_shingles = np.where(in_bounds, gathered, positions.view(np.uint64))
            is_shared = source_shingles[:, : len(query_shingles)] == query_shingles
            for shift in range(1, 2 * SLACK + 1):
                is_shared |= (
                    source_shingles[:, shift : shift + len(query_shingles)]
                    == query_shingles
                )
            if len(rows := np.flatnonzero(is_shared.sum(axis=1) >= self.search.core)):
                yield self.doc_ids[low + rows], source_shingles[
                    rows, SLACK:-SLACK
                ], is_shared[rows]
            low, batch_size = high, 8 * batch_size

    def _equal_passages(
        self, asker: _Piece
    ) -> Iterator[tuple[int, Iterable[tuple[int, int]]]]:
        """Yield the query's exact matches, grouped by the first earlier source containing them."""
        source_digests, first_ids = self._passages
        if len(source_digests):
            query_digests = self._digests(asker.shingles)
            idx = source_digests.searchsorted(query_digests) % len(source_digests)
            is_match = (source_digests[idx] == query_digests) & (
                first_ids[idx] < asker.doc_id
            )
            for source_id in np.unique(first_ids[idx[is_match]]):
                yield source_id, zip(
                    *spans(is_match & (first_ids[idx] == source_id), self.search.width)
                )

    @cached_property
    def _passages(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(np.diff(self.bounds) - self.search.width + 1, 0)
        digests = self._digests(self.shingles)[concat_ranges(self.bounds[:-1], counts)]
        unique_digests, first_idx = np.unique(digests, return_index=True)
        return unique_digests, np.repeat(self.doc_ids, counts)[first_idx]

    def _digests(self, shingles: np.ndarray) -> np.ndarray:
        """Hash each minimum-length passage, using enough of its shingles to cover every word."""
        width = self.search.width
        num_passages = max(len(shingles) - width + 1, 0)
        offsets = [*range(0, width - 1, self.search.shingle_words), width - 1]
        return combine(shingles[offset : offset + num_passages] for offset in offsets)
