"""Similarity criteria for near-duplicate passages, and a cheap prefilter that every match passes.

A passage is a run of consecutive shingles. A set of passages is represented as a *start mask*:
index `s` is set if the `width` shingles starting at `s` lie within one of the passages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.arrays import sizes_to_bounds, sizes_to_row_indices, run_start_mask

# Maximum distance that word insertions or deletions may shift shingles from their aligned position.
SLACK = 4

_COMPARE_BATCH_SIZE = 4096
_UNREACHABLE = 1 << 61


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for near-duplicate passage detection.

    Attributes:
        min_words: Minimum length, in words, of the passages to compare.
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity of two passages' shingles. A duplicate must also
            begin and end with shingles from its source, so that surrounding text is excluded.
        hashes: Number of MinHash functions.
        min_agreeing: Number of matching hashes needed to guarantee that a passage is verified.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @cached_property
    def share(self) -> Fraction:
        """The minimum fraction of shingles shared by two similar passages of equal length."""
        similarity = Fraction(str(self.similarity))
        return 2 * similarity / (1 + similarity)

    @cached_property
    def core(self) -> int:
        """The minimum number of shingles shared by two similar passages."""
        return math.ceil(self.share * self.width)

    def gains(self, shared: np.ndarray) -> np.ndarray:
        """Score each position so that a passage's sum is negative if too few are `shared`."""
        return shared * self.share.denominator - self.share.numerator


def find_dense_starts(
    shared: np.ndarray, config: PassageSearchConfig, anchor: int | None = None
) -> np.ndarray:
    """Return each row's start mask of passages that have enough `shared` positions.

    Passages must begin and end at shared positions, and must contain `anchor` if it is given.
    """
    gains = config.gains(shared)
    prefix_sums = gains.cumsum(axis=-1)
    start_scores = np.where(shared, prefix_sums - gains, _UNREACHABLE)
    end_scores = np.where(shared, prefix_sums, -_UNREACHABLE)
    if anchor is not None:
        start_scores[..., anchor + 1 :], end_scores[..., :anchor] = (
            _UNREACHABLE,
            -_UNREACHABLE,
        )
    return _find_rising_starts(start_scores, end_scores, config.width)


def find_dense_starts_in_texts(
    shared: np.ndarray,
    bounds: np.ndarray,
    config: PassageSearchConfig,
    width: int,
    shingles: np.ndarray | None = None,
) -> np.ndarray:
    """Like `find_dense_starts`, for concatenated texts and passages of at least `width` shingles.

    If `shingles` is given, duplicates within `width` positions count once, matching set semantics.
    """
    end_gains = config.gains(shared)
    start_gains = end_gains.copy()
    text_indices = sizes_to_row_indices(np.diff(bounds))
    if shingles is not None:
        previous = _find_previous_occurrences(shingles)
        is_duplicate = (previous >= bounds[text_indices]) & (
            np.arange(len(text_indices)) - previous < width
        )
        end_gains[is_duplicate] = start_gains[previous[is_duplicate]] = 0
    # The penalty is large enough that no passage can cross a text boundary.
    penalty = text_indices * (2 * len(text_indices) * config.share.denominator)
    start_scores = np.where(
        shared, sizes_to_bounds(start_gains)[:-1] - penalty, _UNREACHABLE
    )
    return _find_rising_starts(
        start_scores,
        np.where(shared, end_gains.cumsum() - penalty, -_UNREACHABLE),
        width,
    )


def spans(start_mask: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the overlapping passages in a start mask and return their start and end positions."""
    positions = np.flatnonzero(start_mask)
    if not len(positions):
        return positions, positions
    breaks = np.flatnonzero(positions[1:] - positions[:-1] >= width)
    return positions[np.append(0, breaks + 1)], positions[np.append(breaks, -1)] + width


def count_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals that cover each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum()


def find_similar_spans(
    query: np.ndarray,
    candidate: np.ndarray,
    shared: np.ndarray,
    config: PassageSearchConfig,
) -> list[tuple[int, int]]:
    """Return the merged spans of `query` that are similar to the aligned passages of `candidate`.

    Spans begin and end at `shared` positions. The first and last input positions must be shared.
    """
    width = config.width
    if (
        np.array_equal(query, candidate)
        or _jaccard(query, candidate) >= config.similarity
    ):
        return [(0, len(query))]
    similar = np.zeros(len(query) - width + 1, bool)
    for start, end in _find_long_repeats(query, candidate, shared, config):
        similar[start : end - width + 1] = True
    unverified = np.flatnonzero(shared[: len(similar)] & shared[width - 1 :] & ~similar)
    for offset in range(0, len(unverified), _COMPARE_BATCH_SIZE):
        starts = unverified[offset : offset + _COMPARE_BATCH_SIZE]
        a, b = (
            sliding_window_view(shingles, width)[starts]
            for shingles in (query, candidate)
        )
        similar[starts] = _jaccard(a, b) >= config.similarity
    return list(zip(*(bounds.tolist() for bounds in spans(similar, width))))


def _find_rising_starts(
    start_scores: np.ndarray, end_scores: np.ndarray, width: int
) -> np.ndarray:
    """Return the start mask of passages whose end score is at least their start score."""
    suffix_max = np.maximum.accumulate(end_scores[..., ::-1], axis=-1)[..., ::-1][
        ..., width - 1 :
    ]
    return suffix_max >= np.minimum.accumulate(
        start_scores[..., : suffix_max.shape[-1]], axis=-1
    )


def _find_long_repeats(
    query: np.ndarray,
    candidate: np.ndarray,
    shared: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[tuple[int, int]]:
    """Yield the longest passage that is similar overall, starting at each run of `shared` shingles.

    Each scan extends only as far as enough shingles are shared, and is skipped unless it can
    extend past the passages already found.
    """
    prefix_sums = sizes_to_bounds(config.gains(shared))
    reversed_suffix_max = np.maximum.accumulate(
        np.where(shared, prefix_sums[1:], -_UNREACHABLE)[::-1]
    )
    run_starts = np.flatnonzero(shared & run_start_mask(shared))
    limits = len(shared) - reversed_suffix_max.searchsorted(prefix_sums[run_starts])
    prev_per_side = np.stack(
        [_find_previous_occurrences(query), _find_previous_occurrences(candidate)]
    )
    prev_interleaved = (
        _find_previous_occurrences(np.column_stack([query, candidate]).ravel()) // 2
    )
    prev_in_union = np.stack([prev_interleaved[0::2], prev_interleaved[1::2]])
    last_end = 0
    for start, limit in zip(run_starts.tolist(), limits.tolist()):
        if limit < (min_end := max(start + config.width, last_end + 1)):
            continue
        # A shingle is new to a passage if its previous occurrence lies before the passage.
        total_sizes, union_sizes = (
            (prev[:, start:limit] < start).sum(0).cumsum()
            for prev in (prev_per_side, prev_in_union)
        )
        ends = np.flatnonzero(
            shared[start:limit]
            & ((total_sizes - union_sizes) / union_sizes >= config.similarity)
        )
        if (end := start + ends.max(initial=-1) + 1) >= min_end:
            last_end = end
            yield start, end


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.empty(len(values), np.int64)
    previous[order] = np.where(run_start_mask(values[order]), -1, np.roll(order, 1))
    return previous


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    def count_distinct(values: np.ndarray) -> np.ndarray:
        ordered = np.sort(values)
        return (ordered[..., 1:] != ordered[..., :-1]).sum(axis=-1) + 1

    union_size = count_distinct(np.concatenate([a, b], axis=-1))
    return (count_distinct(a) + count_distinct(b) - union_size) / union_size
