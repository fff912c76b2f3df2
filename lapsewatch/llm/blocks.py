"""Variable-length encoding of uint64 rows as binary *blocks*. Small values take one byte.

A block consists of its value count followed by five *planes*. The first plane holds the low bits of
every value. Each later plane holds the next bits of the values whose continuation bit is set in the
previous plane. Planes are fixed-width, so a whole batch is encoded in a few vectorized passes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.arrays import to_binary_column, sizes_to_bounds, flat_bytes

_HEADER_DTYPE = np.dtype("<u4")
# Each plane's dtype and number of payload bits below the continuation bit. The bits sum to 64.
_PLANES = ("u1", 7), ("u1", 7), ("u1", 7), ("<u2", 15), ("<u4", 28)
# Number of values that stay in the CPU cache across several passes.
_CACHE_BATCH_SIZE = 1 << 15


def encode_blocks(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row of unsigned integers as one block."""
    batch_planes = [
        _encode_planes(batch)
        for batch in np.array_split(values, len(values) // _CACHE_BATCH_SIZE + 1)
    ]
    columns = [
        to_binary_column(np.diff(bounds).astype(_HEADER_DTYPE), np.arange(len(bounds)))
    ]
    for plane, (_, bits) in zip(map(np.concatenate, zip(*batch_planes)), _PLANES):
        columns.append(to_binary_column(plane, bounds))
        bounds = _count_marks_before(plane >= 1 << bits, bounds)
    return pc.binary_join_element_wise(*columns, b"")


def decode_blocks(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the blocks into one flat array of integers."""
    data, offsets = flat_bytes(blocks)
    starts = offsets[:-1] + _HEADER_DTYPE.itemsize
    bounds = block_bounds(blocks)
    planes = []
    for dtype, bits in _PLANES:
        ends = starts + np.diff(bounds) * np.dtype(dtype).itemsize
        planes.append(_gather_byte_ranges(data, starts, ends).view(dtype))
        starts = ends
        bounds = _count_marks_before(planes[-1] >= 1 << bits, bounds)

    values = np.empty(len(planes[0]), np.uint64)
    for batch_start in range(0, len(values), _CACHE_BATCH_SIZE):
        _decode_planes(values[batch_start : batch_start + _CACHE_BATCH_SIZE], planes)
    return values


def block_bounds(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the bounds of each block in the output of `decode_blocks`."""
    data, offsets = flat_bytes(blocks)
    return sizes_to_bounds(
        _gather_byte_ranges(
            data, offsets[:-1], offsets[:-1] + _HEADER_DTYPE.itemsize
        ).view(_HEADER_DTYPE)
    )


def _encode_planes(values: np.ndarray) -> list[np.ndarray]:
    planes = []
    for dtype, bits in _PLANES:
        is_continued = values >= 1 << bits
        planes.append(
            values.astype(dtype) | is_continued * np.dtype(dtype).type(1 << bits)
        )
        values = values.compress(is_continued) >> bits
    return planes


def _decode_planes(
    values: np.ndarray, planes: list[np.ndarray], level: int = 0
) -> np.ndarray:
    """Decode into `values` starting at plane `level`, leaving only unread entries in `planes`."""
    plane, planes[level] = planes[level][: len(values)], planes[level][len(values) :]
    values[:], bits = plane, _PLANES[level][1]
    (continued_indices,) = (plane >= 1 << bits).nonzero()
    if len(continued_indices):
        high_bits = _decode_planes(
            np.empty(len(continued_indices), np.uint64), planes, level + 1
        )
        # The continuation bit has already added one to the high bits.
        np.add.at(values, continued_indices, high_bits - 1 << bits)
    return values


def _count_marks_before(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the set bits in `mask` before each of a few positions, using 64-bit popcounts."""
    packed = np.packbits(mask, bitorder="little")
    words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view("<u8")
    partial_words = (
        words[positions >> 6] & (1 << (positions & 63).astype(np.uint64)) - 1
    )
    return sizes_to_bounds(np.bitwise_count(words))[positions >> 6] + np.bitwise_count(
        partial_words
    )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Concatenate the byte ranges `[start, end)`, using Arrow to copy each range in bulk."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return flat_bytes(segments.take(np.arange(0, len(segments), 2)))[0]
