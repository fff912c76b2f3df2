"""Find the source of a passage among earlier documents that share its signatures.

The first source of each signature resolves nearly all words. A word is *unresolved* if no match
covers it yet, but it lies in a passage whose shingles nearly all occur in earlier documents. Only
windows around unresolved words are compared with further sources, in batches of increasing size,
until the words are resolved or the sources are exhausted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    floor,
    inline,
    octet_length,
    struct,
    substring,
    when,
)

from lapsewatch.llm.arrays import (
    to_binary_column,
    sizes_to_bounds,
    sizes_to_row_indices,
)
from lapsewatch.llm.census import EARLIER, NOBODY
from lapsewatch.llm.groups import covered, with_group_aggregates
from lapsewatch.llm.resemblance import (
    PassageSearchConfig,
    count_coverage,
    find_dense_starts,
    find_dense_starts_in_texts,
    spans,
)
from lapsewatch.llm.stages import staged, store
from lapsewatch.llm.stretches import WORD_BYTES, Stretches, decode_shingle_sources
from lapsewatch.llm.verification import MEETING_WORDS, piece_weight, verified_repeats
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ordered import OrderedGroups, sum_before

_GROWTH_FACTOR = 16
# The first tile is smaller because every unresolved passage is compared with it, and its first few
# sources resolve most of them.
_FIRST_TILE_SHARE = 0.25
_SEGMENT_KEYS = ["doc_id", "start"]
_WINDOW_SCHEMA = (
    "signature bigint, doc_id bigint, start bigint, centre int, low int, high int"
)
_QUERY_SCHEMA = (
    "doc_id bigint, start bigint, words binary, signature bigint, centre int, open binary,"
    " tied boolean"
)


def build_segment_windows(
    segments: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return `signature`, segment key, `centre`, `low` and `high` per window whose shingle recurs."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in Stretches.in_chunks(batch, config):
                signatures, windows = text.windows(config.core, config.hashes)
                segment_idx = text.stretch[windows.centre]
                columns = {
                    "signature": signatures.view(np.int64),
                    "doc_id": text.doc_ids[segment_idx],
                    "start": text.starts[segment_idx],
                }
                for name in ("centre", "low", "high"):
                    columns[name] = (
                        getattr(windows, name) - text.bounds[segment_idx]
                    ).astype(np.int32)
                yield pa.record_batch(columns).filter(
                    decode_shingle_sources(rows)[windows.centre] != NOBODY
                )

    return store(segments.mapInArrow(extract_windows, _WINDOW_SCHEMA))


def match_first_sources(
    segments: DataFrame, windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Align each window with its signature's first source, and verify where enough hashes agree.

    A window represents all passages in its subtree, so it covers every passage length. A passage
    shared by a million documents yields a million candidates, not one per pair of documents.
    """
    first_source = F.min(struct(*_SEGMENT_KEYS, "centre"))
    with_source = with_group_aggregates(windows, "signature", source=first_source)
    alignments = with_source.filter("source.doc_id < doc_id").selectExpr(
        *_SEGMENT_KEYS,
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
        "source.centre - centre AS shift",
        "low AS first",
        f"high - {config.width - 1} AS end",
    )
    alignment_keys = [*_SEGMENT_KEYS, "source_doc_id", "source_start", "shift"]
    merged = covered(
        alignments.filter("first < end"), alignment_keys, config.min_agreeing
    )
    candidates = merged.selectExpr(
        *_SEGMENT_KEYS,
        "array(source_doc_id, source_start) AS meeting",
        "-shift AS centre",
        "first AS low",
        f"end + {config.width - 1} AS high",
        "binary(NULL) AS open",
        "false AS tied",
    )
    with staged(_pieces(segments, candidates, config)) as queries:
        keyed = segments.selectExpr(
            "array(doc_id, start) meeting", *_SEGMENT_KEYS, "words", "0 centre"
        )
        sources = lookup_join(
            keyed, queries.select("meeting").distinct(), ["meeting"], "semi"
        )
        return verified_repeats(queries, sources, config)


def match_remaining_sources(
    segments: DataFrame,
    windows: DataFrame,
    matches: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Extend `matches` with matches from any source that cover an unresolved word."""
    queries = _build_queries(segments, matches, config)
    if queries.isEmpty():
        return matches
    sources = _rank_sources(segments, windows, queries, config)
    join_key = array("signature", "tile").alias("meeting")
    start_tile, end_tile = 0, 1
    while True:
        # Tiles deferred to later batches are grouped under a null tile.
        tile = when(col("tile") < end_tile, col("tile")).alias("tile")
        remaining = sources.filter(col("tile") >= start_tile)
        tiles = remaining.groupBy("signature", tile).agg(
            F.min("doc_id").alias("first_id")
        )
        candidates = lookup_join(queries, tiles, ["signature"], "inner").filter(
            "first_id < doc_id"
        )
        with staged(
            candidates.select(join_key, *queries.drop("signature").columns)
        ) as keyed_queries:
            in_batch = col("meeting")[1].isNotNull()
            batch = remaining.filter(tile.isNotNull()).select(
                join_key, *_SEGMENT_KEYS, "words", "centre"
            )
            matches = matches.union(
                verified_repeats(keyed_queries.filter(in_batch), batch, config)
            )
            if (
                deferred_ids := keyed_queries.filter(~in_batch).select("doc_id")
            ).isEmpty():
                return matches
            pending_segments = lookup_join(
                segments, deferred_ids.distinct(), ["doc_id"], "semi"
            )
        if (queries := _build_queries(pending_segments, matches, config)).isEmpty():
            return matches
        start_tile = end_tile
        end_tile = _GROWTH_FACTOR * end_tile


def _pieces(
    segments: DataFrame, ranges: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Slice shingles [`low`, `high`) from their segment, and make `centre` relative to the slice."""
    range_struct = struct(*ranges.drop(*_SEGMENT_KEYS).columns)
    # The size of each collected list is bounded by the length of its segment.
    grouped = ranges.groupBy(_SEGMENT_KEYS).agg(
        collect_list(range_struct).alias("parts")
    )
    exploded = lookup_join(segments, grouped, _SEGMENT_KEYS, "inner").select(
        "*", inline("parts")
    )
    low = col("low")
    size = col("high") - col("low") + config.shingle_words - 1
    sliced_columns = {
        "start": col("start") + low,
        "centre": col("centre") - low,
        "words": substring("words", low * WORD_BYTES + 1, size * WORD_BYTES),
    }
    return exploded.withColumns(sliced_columns).select(
        "words", *ranges.drop("low", "high").columns
    )


def _rank_sources(
    segments: DataFrame,
    windows: DataFrame,
    queries: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Deduplicate source pieces per queried `signature`, and assign them in order to numbered tiles."""
    queried = queries.groupBy("signature").agg(F.max("doc_id").alias("last_id"))
    candidates = lookup_join(windows, queried, ["signature"], "inner").filter(
        "doc_id < last_id"
    )
    pieces = _pieces(segments, candidates.drop("last_id"), config)
    content_cols = ["words", "centre"]
    earliest = pieces.groupBy("signature", *content_cols).agg(
        F.min(struct(*_SEGMENT_KEYS)).alias("first")
    )
    size = piece_weight().alias("size")
    with staged(
        earliest.select("signature", *content_cols, "first.*", size)
    ) as deduplicated:
        ordered = OrderedGroups.of(
            deduplicated, ["signature"], [*_SEGMENT_KEYS, "centre", "size"]
        )
    tile = floor(col("before") / MEETING_WORDS + 1 - _FIRST_TILE_SHARE)
    return store(
        ordered.with_running(before=sum_before("size")).rows().withColumn("tile", tile)
    )


def _build_queries(
    segments: DataFrame, matches: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return each window's candidate duplicate passages where `matches` leaves a word unresolved."""

    def generate_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in Stretches.in_chunks(batch, config):
                seen_earlier = decode_shingle_sources(rows) == EARLIER
                is_unresolved = _unresolved_word_mask(rows, text, seen_earlier, config)
                yield _build_query_batch(text, seen_earlier, is_unresolved, config)

    # The size of each collected set is bounded by the length of its document.
    doc_spans = matches.groupBy("doc_id").agg(
        collect_set(struct("first", "end")).alias("settled")
    )
    start = col("start")
    end = start + octet_length("words") / WORD_BYTES
    segment_spans = F.filter(
        "settled", lambda span: (span["first"] >= start) & (span["end"] <= end)
    )
    is_resolved = exists(
        "settled", lambda span: (span["first"] == start) & (span["end"] == end)
    )
    joined = lookup_join(segments, doc_spans, ["doc_id"])
    joined = joined.withColumn("settled", coalesce(segment_spans, array()))
    return store(
        joined.filter(~is_resolved).mapInArrow(generate_queries, _QUERY_SCHEMA)
    )


def _unresolved_word_mask(
    rows: pa.RecordBatch,
    text: Stretches,
    seen_earlier: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    dense_starts = find_dense_starts_in_texts(
        seen_earlier, text.bounds, config, config.width, text.shingles
    )
    segment_idx = sizes_to_row_indices(rows["settled"].value_lengths().to_numpy())
    offsets = (text.bounds[:-1] - text.starts)[segment_idx]
    resolved_spans = [
        bound.to_numpy() + offsets for bound in rows["settled"].flatten().flatten()
    ]
    num_words = len(text.words)
    is_candidate = count_coverage(*spans(dense_starts, config.min_words), num_words) > 0
    return is_candidate & (count_coverage(*resolved_spans, num_words) == 0)


def _build_query_batch(
    text: Stretches,
    seen_earlier: np.ndarray,
    is_unresolved: np.ndarray,
    config: PassageSearchConfig,
) -> pa.RecordBatch:
    # Passages that agree on `min_agreeing` hash functions must agree on at least one in this subset.
    signatures, windows = text.windows(
        config.width, config.hashes - config.min_agreeing + 1
    )
    cum_unresolved = sizes_to_bounds(is_unresolved)
    overhang = config.shingle_words - 1
    is_candidate = seen_earlier[windows.centre] & (
        cum_unresolved[windows.high + overhang] > cum_unresolved[windows.low]
    )
    queries = []
    for window_idx in np.flatnonzero(is_candidate).tolist():
        centre = windows.centre[window_idx]
        low = windows.low[window_idx]
        high = windows.high[window_idx]
        starts = low + np.flatnonzero(
            find_dense_starts(seen_earlier[low:high], config, centre - low)
        )
        if (
            len(starts)
            and cum_unresolved[starts[-1] + config.min_words]
            > cum_unresolved[starts[0]]
        ):
            start, end = starts[0], starts[-1] + config.width
            occurrences = np.count_nonzero(
                text.shingles[start:end] == text.shingles[centre]
            )
            queries.append((window_idx, start, end, occurrences))
    window_idx, query_starts, query_ends, occurrences = (
        np.array(queries, np.int64).reshape(-1, 4).T
    )
    pieces, word_idx = text.cut(query_starts, query_ends)
    return pieces.as_rows(
        signature=signatures[window_idx].view(np.int64),
        centre=(windows.centre[window_idx] - query_starts).astype(np.int32),
        open=to_binary_column(is_unresolved[word_idx], pieces.bounds),
        tied=occurrences > 1,
    )
