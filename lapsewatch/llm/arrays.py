"""NumPy and Arrow helpers for the work inside a task.

Rows of uneven length are held as one flat array and its *bounds*: row `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, whatever the size of its partition.
CHUNK_BYTES = 2 * 1024 * 1024


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows with these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """For each value of rows with these sizes, the number of its row."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of `sizes` consecutive numbers from `starts`, one after the other."""
    bounds = sizes_to_bounds(sizes)
    numbers = np.repeat(starts - bounds[:-1], sizes)
    numbers += np.arange(bounds[-1])
    return numbers


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of these columns of hashes, which depends on their order."""
    first, *others = columns
    combined = first.copy()
    for column in others:
        combined *= 0x9E3779B97F4A7C15
        combined += column
    return mix64(combined)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh less than `limit` without their last item."""
    cuts = np.flatnonzero(run_start_mask(sizes_to_bounds(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*cuts.tolist(), len(weights)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, whole and in order, with about `limit` bytes of `text` at a time."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[part] for part in slice_by_weight(sizes, limit))


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column. Null is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds each row's values as they lie in memory."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A list column with these rows."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
