"""Filter a corpus down to the text segments that may be duplicate passages or their sources.

Compact windows do most of the filtering: a passage is kept only if enough of its MinHash signatures
occur in other documents. The remaining shingles are then counted, since a duplicate shares nearly
all of its shingles with its source. A common line surrounded by unique text passes the first filter
but not the second, so it is never compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, monotonically_increasing_id

from lapsewatch.llm.arrays import (
    CHUNK_BYTES,
    to_binary_column,
    sizes_to_bounds,
    combine,
    flat_bytes,
    to_list_column,
    concat_ranges,
    sizes_to_row_indices,
    slice_by_weight,
    iter_text_chunks,
)
from lapsewatch.llm.census import NOBODY, KeyLookup, map_with_key_lookup
from lapsewatch.llm.compact_windows import CompactWindows, iter_minhash_windows
from lapsewatch.llm.resemblance import (
    PassageSearchConfig,
    count_coverage,
    find_dense_starts_in_texts,
    spans,
)
from lapsewatch.llm.stages import store, store_result
from lapsewatch.llm.words import Words

WORD_BYTES = 4

_CHUNK_SCHEMA = (
    "doc_ids array<bigint>, starts array<bigint>, bounds array<bigint>, words binary"
)
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, words binary, holders binary"


@dataclass(frozen=True)
class Stretches:
    """Concatenated text segments. A *position* indexes a word and the shingle starting at it.

    Attributes:
        doc_ids: The document id of each segment.
        starts: The word offset of each segment within its document.
        bounds: The segment boundaries, as offsets into `words`.
        words: A 32-bit hash of each word.
        shingle_words: The number of words per shingle.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    shingle_words: int

    @classmethod
    def in_chunks(
        cls, batch: pa.RecordBatch, config: PassageSearchConfig
    ) -> Iterator[tuple[pa.RecordBatch, "Stretches"]]:
        """Yield size-limited slices of a `doc_id`, `start`, `words` batch with their segments."""
        for row_slice in slice_by_weight(
            np.diff(flat_bytes(batch["words"])[1]), CHUNK_BYTES
        ):
            rows = batch[row_slice]
            data, bounds = flat_bytes(rows["words"])
            metadata = (
                rows["doc_id"].to_numpy(),
                rows["start"].to_numpy(),
                bounds // WORD_BYTES,
            )
            yield rows, cls(*metadata, data.view(np.uint32), config.shingle_words)

    @classmethod
    def of_chunk(cls, row: pa.RecordBatch, config: PassageSearchConfig) -> "Stretches":
        """Deserialize the single row produced by `as_chunk`."""
        metadata = [
            row[name].flatten().to_numpy() for name in ("doc_ids", "starts", "bounds")
        ]
        return cls(
            *metadata, flat_bytes(row["words"])[0].view(np.uint32), config.shingle_words
        )

    def as_rows(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Return one row per segment with `doc_id`, `start`, `words` and the given columns."""
        words = to_binary_column(self.words, self.bounds)
        return pa.record_batch(
            dict(doc_id=self.doc_ids, start=self.starts, words=words, **columns)
        )

    def as_chunk(self) -> pa.RecordBatch:
        """Serialize all segments into a single row."""
        metadata = {
            "doc_ids": self.doc_ids,
            "starts": self.starts,
            "bounds": self.bounds,
        }
        columns = {
            name: to_list_column(v, np.array([0, len(v)]))
            for name, v in metadata.items()
        }
        return pa.record_batch(
            {**columns, "words": to_binary_column(self.words, self.bounds[[0, -1]])}
        )

    @cached_property
    def stretch(self) -> np.ndarray:
        """The segment index of each position."""
        return sizes_to_row_indices(np.diff(self.bounds))

    @cached_property
    def is_whole(self) -> np.ndarray:
        """A mask of the positions whose shingle fits entirely within its segment."""
        return (
            np.arange(len(self.words)) + self.shingle_words
            <= self.bounds[1:][self.stretch]
        )

    @cached_property
    def shingles(self) -> np.ndarray:
        """The 64-bit shingle hash at each position, valid only where `is_whole` is true."""
        length = self.shingle_words
        padded = np.pad(self.words.astype(np.uint64), (0, length))
        return combine(padded[i : i - length] for i in range(length))

    def windows(self, width: int, num_hashes: int) -> tuple[np.ndarray, CompactWindows]:
        """Return the signatures and compact windows for the first `num_hashes` hash functions."""
        positions = np.flatnonzero(self.is_whole)
        bounds = positions.searchsorted(self.bounds)
        signatures, windows = zip(
            *iter_minhash_windows(self.shingles[positions], bounds, width, num_hashes)
        )
        *edges, tied = map(np.concatenate, zip(*windows))
        shift = positions[edges[0]] - edges[0]
        return np.concatenate(signatures), CompactWindows(
            *[edge + shift for edge in edges], tied
        )

    def cut(
        self, begins: np.ndarray, ends: np.ndarray
    ) -> tuple["Stretches", np.ndarray]:
        """Return segments for the shingle ranges `[begins, ends)` and their original positions."""
        segment_idx = self.stretch[begins]
        sizes = ends - begins + self.shingle_words - 1
        starts = self.starts[segment_idx] + begins - self.bounds[segment_idx]
        positions = concat_ranges(begins, sizes)
        metadata = self.doc_ids[segment_idx], starts, sizes_to_bounds(sizes)
        return (
            Stretches(*metadata, self.words[positions], self.shingle_words),
            positions,
        )


def find_recurring_segments(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Find the segments with a high density of shingles that also occur in other documents.

    Returns:
        A materialized DataFrame with `doc_id`, `start` (the offset of the first word), `words`
        (the word hashes) and `holders` (one byte per word, describing which other documents
        contain the shingle starting at that word; see `census`).
    """
    spark = texts.sparkSession

    def build_segments() -> DataFrame:
        chunks = store_result(
            spark,
            lambda: _filter_by_signatures(_build_hashed_chunks(texts, config), config),
        )
        return _filter_by_shingles(chunks, config)

    return store_result(spark, build_segments)


def decode_shingle_sources(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `holders` byte for each position in a batch from `find_recurring_segments`."""
    return flat_bytes(batch["holders"])[0]


def _build_hashed_chunks(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            metadata = (doc_ids, np.zeros_like(doc_ids), words.bounds)
            hashes = words.hashes()
            yield Stretches(
                *metadata, hashes.astype(np.uint32), config.shingle_words
            ).as_chunk()

    return store(_with_chunk_id(texts.mapInArrow(hash_batches, _CHUNK_SCHEMA)))


def _filter_by_signatures(chunks: DataFrame, config: PassageSearchConfig) -> DataFrame:
    width = config.width

    def extract_keys(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        segments = Stretches.of_chunk(row, config)
        signatures, windows = segments.windows(width, config.hashes)
        return signatures, segments.doc_ids[segments.stretch[windows.centre]]

    def filter_chunk(row: pa.RecordBatch, lookup: KeyLookup) -> pa.RecordBatch:
        segments = Stretches.of_chunk(row, config)
        signatures, windows = segments.windows(width, config.hashes)
        is_shared = (
            lookup(signatures, segments.doc_ids[segments.stretch[windows.centre]])
            != NOBODY
        )
        match_counts = count_coverage(
            windows.first[is_shared], windows.end[is_shared], len(segments.words)
        )
        is_candidate = (
            count_coverage(
                *spans(match_counts >= config.min_agreeing, width), len(segments.words)
            )
            > 0
        )
        # A long duplicate passage may contain a gap of unique text.
        dense_starts = find_dense_starts_in_texts(
            is_candidate, segments.bounds, config, width
        )
        return segments.cut(*spans(dense_starts, width))[0].as_chunk()

    expected_keys = _count_words(chunks) * config.hashes * 2 // width
    return _with_chunk_id(
        map_with_key_lookup(
            chunks, expected_keys, extract_keys, filter_chunk, _CHUNK_SCHEMA
        )
    )


def _filter_by_shingles(chunks: DataFrame, config: PassageSearchConfig) -> DataFrame:
    def get_shingle_keys(segments: Stretches) -> tuple[np.ndarray, np.ndarray]:
        return (
            segments.shingles[segments.is_whole],
            segments.doc_ids[segments.stretch[segments.is_whole]],
        )

    def extract_keys(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return get_shingle_keys(Stretches.of_chunk(row, config))

    def filter_chunk(row: pa.RecordBatch, lookup: KeyLookup) -> pa.RecordBatch:
        segments = Stretches.of_chunk(row, config)
        sources = np.full(len(segments.words), NOBODY, np.uint8)
        sources[segments.is_whole] = lookup(*get_shingle_keys(segments))
        is_shared = sources != NOBODY
        dense_starts = find_dense_starts_in_texts(
            is_shared, segments.bounds, config, config.core, segments.shingles
        )
        candidates, positions = segments.cut(*spans(dense_starts, config.core))
        sources = np.where(candidates.is_whole, sources[positions], np.uint8(NOBODY))
        return candidates.as_rows(holders=to_binary_column(sources, candidates.bounds))

    return map_with_key_lookup(
        chunks, _count_words(chunks), extract_keys, filter_chunk, _SEGMENT_SCHEMA
    )


def _with_chunk_id(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("chunk", monotonically_increasing_id())


def _count_words(chunks: DataFrame) -> int:
    return chunks.agg(F.sum(element_at("bounds", -1))).first()[0] or 0
