"""Detect and collapse tandem repeats: words or passages repeated back to back.

A *run* is a maximal periodic span of words: neither adjacent word continues its smallest period.
Extending the squares that `squares` finds with a suffix automaton, one word at a time, yields
exactly these runs. The automaton scans every segment that could contain a run, using the fact that
all of a run's bigrams recur within it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from lapsewatch.llm.arrays import (
    combine,
    concat_ranges,
    sizes_to_row_indices,
    iter_text_chunks,
)
from lapsewatch.llm.corpus import select_id_and_text
from lapsewatch.llm.squares import iter_periodic_suffixes
from lapsewatch.llm.words import Words

_CHUNK_BYTES = 512 * 1024
_RUNS_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint,"
    " period: bigint>>, collapsed string"
)


class Run(NamedTuple):
    """A run's zero-based start index, length and smallest period, all in words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """A run is reported if it spans at least `min_words` words and `min_periods` periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("a run has at least two periods")

    def runs_in(self, words: list[bytes], offset: int = 0) -> list[Run]:
        """Return the runs in `words`, indexed from `offset` and sorted by start and period."""
        # Later squares of the same run overwrite earlier ones.
        ends = {
            (start, period): end for start, end, period in iter_periodic_suffixes(words)
        }
        return [
            Run(offset + start, end - start, period)
            for (start, period), end in sorted(ends.items())
            if end - start >= max(self.min_words, self.min_periods * period)
        ]


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Find the periodic runs in each document's full text, without a shuffle.

    Word comparison is exact and case-sensitive. A null text has no words. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows. A task needs about 200 bytes per word of its longest text, and 1 KB
    per repeated word.

    Returns:
        `doc_id`; `n_words`; `runs`, sorted by start and then period; and `collapsed`, the words
        joined by single spaces, with everything after the first period of each run removed.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            segments, rows = (
                _find_candidate_segments(Words.of(chunk["text"]), thresholds),
                [],
            )
            for row_index, text in enumerate(
                chunk["text"].cast(pa.large_binary()).to_pylist()
            ):
                words = (text or b"").split()
                runs = [
                    run
                    for start, end in segments[row_index]
                    for run in thresholds.runs_in(words[start:end], start)
                ]
                rows.append((len(words), runs, b" ".join(_collapse_runs(words, runs))))
            word_counts, runs_per_row, collapsed = zip(*rows)
            columns = pa.array(runs_per_row, run_type), pa.array(
                collapsed, pa.binary()
            ).view(pa.string())
            names = ["doc_id", "n_words", "runs", "collapsed"]
            yield pa.record_batch(
                [chunk["doc_id"], pa.array(word_counts), *columns], names
            )

    return select_id_and_text(docs).mapInArrow(process_batches, _RUNS_SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        exceeds_best = run["length"] * best["period"] > best["length"] * run["period"]
        return when(exceeds_best, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def _find_candidate_segments(
    words: Words, thresholds: RunThresholds
) -> dict[int, list[tuple[int, int]]]:
    """Return word ranges for each text such that every run lies entirely within one range.

    Each bigram of a run occurs at least `min_periods - 1` times in it, so a segment can be split at
    any less frequent bigram. Splitting repeats while it still prunes enough words to be worthwhile.
    """
    hashes = words.hashes()
    starts = words.bounds[:-1]
    sizes = words.counts
    min_size = max(thresholds.min_words, thresholds.min_periods)
    previous_total = np.inf
    while 0 < sizes.sum() < 0.9 * previous_total:
        previous_total = sizes.sum()
        n_bigrams = np.maximum(sizes - 1, 0)
        positions = concat_ranges(starts, n_bigrams)
        segment_ids = sizes_to_row_indices(n_bigrams).view(np.uint64)
        bigram_ids, _ = pd.factorize(
            combine([segment_ids, hashes[positions], hashes[positions + 1]])
        )
        positions = positions[
            np.bincount(bigram_ids)[bigram_ids] >= thresholds.min_periods - 1
        ]
        start_indices = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        sizes = np.diff(start_indices, append=len(positions)) + 1
        starts = positions[start_indices][sizes >= min_size]
        sizes = sizes[sizes >= min_size]

    segments = defaultdict(list)
    row_indices = words.bounds.searchsorted(starts, "right") - 1
    for row_index, start, size in np.column_stack(
        [row_indices, starts - words.bounds[row_indices], sizes]
    ).tolist():
        segments[row_index].append((start, start + size))
    return segments


def _collapse_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    collapsed, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, end)
    return collapsed + words[cursor:]
