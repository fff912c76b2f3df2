"""Compute exact counts of short phrases (n-grams) using a prefix-free parse of the corpus.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). When a sliding window
of words has a *trigger* hash, it ends one chunk and starts the next. Chunk boundaries are
content-defined, so repeated text produces the same chunks regardless of position. The deduplicated
chunks and their frequencies form the *dictionary*, which replaces the corpus for phrase counting.

Texts have A-Z lowercased, and phrases never span a line break or any of `. , ; : ! ?`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from lapsewatch.llm.arrays import (
    to_binary_column,
    sizes_to_bounds,
    combine,
    flat_bytes,
    to_list_column,
    concat_ranges,
    sizes_to_row_indices,
    run_start_mask,
    iter_text_chunks,
)
from lapsewatch.llm.blocks import decode_blocks, encode_blocks
from lapsewatch.llm.words import Words

UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# On average, one in this many windows is a trigger. Affects dictionary size but not phrase counts.
TRIGGER_EVERY = 8

# Bytes of dictionary text over which a task pre-aggregates phrase counts before the shuffle.
_MERGE_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_PARTITION = 6 * 1024 * 1024
_BLOCK_SCHEMA = "lang string, part int, phrases string, counts binary"


def build_chunk_dictionary(
    docs: DataFrame, window: int, trigger_every: int = TRIGGER_EVERY
) -> DataFrame:
    """Return the distinct chunks per `lang`, for counting phrases of up to `window` + 1 words.

    Returns:
        A DataFrame with `lang`, `text` (the single-spaced chunk), `frequency` (its occurrences in
        the parse) and `owns` (its word count, excluding the overlap with the next chunk). Phrases
        that start in the overlap are counted in the next chunk.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            row_indices, chunk_texts, word_counts = _split_into_chunks(
                batch["text"], window, trigger_every
            )
            parsed = pa.table(
                {
                    "lang": batch["lang"].take(row_indices),
                    "text": chunk_texts,
                    "owns": word_counts,
                }
            )
            chunk_groups = parsed.group_by(parsed.column_names, use_threads=False)
            yield from chunk_groups.aggregate([([], "count_all")]).to_batches()

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), col("text").cast("string"))
    chunks = texts.mapInArrow(
        parse_partition, "lang string, text string, owns int, count_all bigint"
    )
    # Tasks have already pre-aggregated frequent chunks; another partial aggregation would only spill.
    grouped = chunks.repartition("text").groupBy("lang", "text", "owns")
    return grouped.agg(F.sum("count_all").alias("frequency"))


def count_words_by_language(dictionary: DataFrame) -> DataFrame:
    """Return the total word count `n` for each `lang`."""
    return dictionary.groupBy("lang").agg(
        F.sum(col("owns") * col("frequency")).alias("n")
    )


def count_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases that occur at least `min_count` times.

    Expects a materialized dictionary. Most phrases are rare, and one row per phrase would be several
    times the size of the corpus. Phrases are therefore shuffled in newline-delimited blocks, and only
    the frequent ones are emitted as rows.
    """
    total_bytes = dictionary.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_PARTITION,
        dictionary.sparkSession.sparkContext.defaultParallelism,
    )

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(iter_text_chunks(batches)):
            for lang in pc.unique(batch["lang"]):
                chunks = batch.filter(pc.equal(batch["lang"], lang))
                for blocks in _count_chunk_phrases(chunks, max_words, num_partitions):
                    yield blocks.add_column(0, "lang", pa.repeat(lang, len(blocks)))

    def merge_partial_counts(blocks: pa.Table) -> pa.Table:
        lines = pc.split_pattern(blocks["phrases"].combine_chunks(), "\n").flatten()
        phrases = lines.dictionary_encode()
        totals = _sums(
            phrases.indices.to_numpy(), decode_blocks(blocks["counts"]).view(np.int64)
        )
        lang = pa.repeat(blocks["lang"][0], len(totals))
        phrase_counts = pa.table(
            {"lang": lang, "phrase": phrases.dictionary, "count": totals}
        )
        return phrase_counts.filter(totals >= min_count)

    grouped_blocks = dictionary.mapInArrow(
        compute_partial_counts, _BLOCK_SCHEMA
    ).groupBy("lang", "part")
    return grouped_blocks.applyInArrow(
        merge_partial_counts, "lang string, phrase string, count bigint"
    )


def _split_into_chunks(
    texts: pa.Array, window: int, trigger_every: int
) -> tuple[np.ndarray | pa.Array, ...]:
    """Split texts and return each chunk's source row index, text and word count excluding overlap."""
    words = Words.of(texts, b" \t" + PHRASE_DELIMITERS)
    raw_bytes, text_bounds = flat_bytes(texts)
    delimiter_offsets = np.flatnonzero(
        np.isin(np.arange(256), list(PHRASE_DELIMITERS))[raw_bytes]
    )
    # Account for the space that `Words` appends to each text.
    delimiter_offsets += text_bounds.searchsorted(delimiter_offsets, "right") - 1
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[words.starts.searchsorted(delimiter_offsets)] = is_segment_start[
        words.bounds
    ] = True

    hashes = np.pad(words.hashes(), (0, window + 1))
    is_trigger = (
        combine(hashes[i : i - window] for i in range(window)) % trigger_every == 0
    )
    for distance in range(1, window):
        is_trigger[:-distance] &= ~is_segment_start[distance:]
    chunk_bounds = np.flatnonzero(is_trigger | is_segment_start)
    starts = chunk_bounds[:-1]
    ends = chunk_bounds[1:] + window * ~is_segment_start[chunk_bounds[1:]]

    data, word_offsets = words.single_spaced()
    sizes = word_offsets[ends] - word_offsets[starts] - 1
    chunk_bytes = np.frombuffer(data, np.uint8)[
        concat_ranges(word_offsets[starts], sizes)
    ]
    chunk_texts = to_binary_column(chunk_bytes, sizes_to_bounds(sizes)).view(
        pa.string()
    )
    return (
        words.bounds.searchsorted(starts, "right") - 1,
        chunk_texts,
        np.diff(chunk_bounds).astype(np.int32),
    )


def _count_chunk_phrases(
    chunks: pa.RecordBatch, max_words: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield partitioned phrase counts for each length, skipping phrases that start in the overlap."""
    word_lists = pc.split_pattern(chunks["text"], " ")
    words = word_lists.flatten().dictionary_encode()
    bounds = word_lists.offsets.to_numpy()
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocabulary = words.dictionary
    hashes = Words.of(vocabulary).hashes()

    word_counts = chunks["owns"].to_numpy()
    starts = concat_ranges(bounds[:-1], word_counts)
    chunk_indices = sizes_to_row_indices(word_counts)
    phrase_ids = np.zeros(len(starts), np.int64)
    frequency = chunks["frequency"].to_numpy()
    for length in range(1, max_words + 1):
        in_bounds = starts + length <= bounds[1:][chunk_indices]
        starts = starts[in_bounds]
        chunk_indices = chunk_indices[in_bounds]
        phrase_ids, unique_keys = pd.factorize(
            phrase_ids[in_bounds] * len(vocabulary) + word_ids[starts + length - 1]
        )
        representative_starts = np.empty(len(unique_keys), np.int64)
        representative_starts[phrase_ids] = starts

        partition_ids = (
            combine(hashes[word_ids[representative_starts + i]] for i in range(length))
            % num_partitions
        )
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
        )
        block_bounds = np.append(
            np.flatnonzero(run_start_mask(partition_ids[order])), len(order)
        )
        word_columns = [
            vocabulary.take(word_ids[representative_starts[order] + i])
            for i in range(length)
        ]
        phrases = to_list_column(
            pc.binary_join_element_wise(*word_columns, " "), block_bounds
        )
        yield pa.record_batch(
            {
                "part": partition_ids[order[block_bounds[:-1]]].astype(np.int32),
                "phrases": pc.binary_join(phrases, "\n"),
                "counts": encode_blocks(
                    _sums(phrase_ids, frequency[chunk_indices])[order].view(np.uint64),
                    block_bounds,
                ),
            }
        )


def _sums(kinds: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(kinds.max(initial=-1) + 1, np.int64)
    np.add.at(totals, kinds, values)
    return totals


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            buffered_bytes := buffered_bytes + batch["text"].nbytes
        ) >= _MERGE_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
