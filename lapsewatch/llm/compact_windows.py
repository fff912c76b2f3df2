"""Compact windows: represent all subsequences of a text that share a min-hash as one row.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (SIGMOD 2023). In the Cartesian tree over a text's token hashes, a node is
the minimum of every subsequence that contains it and stays within its subtree. Only subtrees of at
least `width` tokens matter, which leaves about two nodes per `width` tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import sizes_to_bounds, mix64, concat_ranges, run_start_mask


class CompactWindows(NamedTuple):
    """The subsequences of `width` tokens whose start position is in `[first, end)`.

    Their minimum is the token at `centre`. If `tied`, some of them contain it more than once.
    Longer subsequences with that minimum lie within its subtree, `[low, high)`.
    """

    centre: np.ndarray
    first: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    tied: np.ndarray


def iter_minhash_windows(
    shingles: np.ndarray, bounds: np.ndarray, width: int, num_hashes: int
) -> Iterator[tuple[np.ndarray, CompactWindows]]:
    """Yield the min-hash signatures and their windows for each hash function.

    In repetitive text a minimum recurs, and the subtrees of all occurrences share the same end.
    All but the first are truncated shortly after their window, to keep their total size linear.
    """
    for seed in range(num_hashes):
        values = mix64(shingles + seed)
        windows = build_cartesian_windows(values, bounds, width)
        signatures = values[windows.centre]
        period = windows.centre + 1 - windows.low
        is_repeat = (values[windows.low - 1] == signatures) & ~np.isin(
            windows.low, bounds
        )
        truncated_high = np.minimum(windows.high, windows.end + 2 * width + period)
        yield signatures, windows._replace(
            high=np.where(is_repeat, truncated_high, windows.high)
        )


def build_cartesian_windows(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> CompactWindows:
    """Build the Cartesian trees of all texts top-down, level by level, and return their windows."""
    starts = bounds[:-1]
    ends = bounds[1:]
    candidates = _find_candidate_minima(values, width)
    levels = [np.zeros((4, 0), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        subtree, centre = _find_range_minima(values, candidates, starts, ends)
        # Equal minima form a chain of right children, which is processed in a single step.
        is_first = run_start_mask(subtree)
        is_last = np.append(is_first[1:], True)
        left, right = starts[subtree], ends[subtree]
        next_centre = right + width
        left[~is_first], next_centre[~is_last] = centre[~is_last] + 1, centre[~is_first]
        levels.append((left, centre, right, next_centre))
        starts = np.append(left, centre[is_last] + 1)
        ends = np.append(centre, ends)
    return _build_node_windows(*np.hstack(levels), width)


def _find_candidate_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return candidate node positions: minima of some `width`-sized window, by leading bits."""

    def sliding_reduce(reducer: np.ufunc, bits: np.ndarray) -> np.ndarray:
        span = 1
        while step := min(span, width - span):
            bits = reducer(bits[:-step], bits[step:])
            span = span + step
        return bits

    if len(values) < width:
        return np.zeros(0, np.int64)
    leading_bits = (values >> 48).astype(np.uint16)
    window_minima = np.pad(sliding_reduce(np.minimum, leading_bits), width - 1)
    return np.flatnonzero(sliding_reduce(np.maximum, window_minima) == leading_bits)


def _find_range_minima(
    values: np.ndarray, candidates: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every occurrence of each range's minimum."""
    first_indices = candidates.searchsorted(starts)
    sizes = candidates.searchsorted(ends) - first_indices
    offsets = sizes_to_bounds(sizes)[:-1]
    positions = candidates[concat_ranges(first_indices, sizes)]
    range_values = values[positions]
    matches = np.flatnonzero(
        range_values == np.repeat(np.minimum.reduceat(range_values, offsets), sizes)
    )
    return offsets.searchsorted(matches, "right") - 1, positions[matches]


def _build_node_windows(
    left: np.ndarray,
    centre: np.ndarray,
    right: np.ndarray,
    next_centre: np.ndarray,
    width: int,
) -> CompactWindows:
    """Build the windows of nodes with the given subtrees, whose minimum recurs at `next_centre`.

    Repetitive text would produce one node per repetition, so adjacent nodes are merged if all
    their subsequences contain the minimum twice.
    """
    first = np.maximum(left, centre - width + 1)
    end = np.minimum(centre, right - width) + 1
    has_repeat = (next_centre < first + width) & (first < end)
    is_start = ~(has_repeat & np.roll(has_repeat, 1))
    tied = next_centre < centre + width
    start_range = first[is_start], end[np.roll(is_start, -1)]
    merged = CompactWindows(
        centre[is_start], *start_range, left[is_start], right[is_start], tied[is_start]
    )
    return CompactWindows(*[column[merged.first < merged.end] for column in merged])
