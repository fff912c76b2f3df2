"""Finding and hashing the words of many texts at once, inside a task."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapsewatch.llm.arrays import (
    sizes_to_bounds,
    combine,
    flat_bytes,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION_BYTES = string.punctuation.encode()

_SPACE_BYTE = ord(" ")
_BLOCK_SIZE = 8


@dataclass(frozen=True)
class Words:
    """The words of some texts, with A-Z in lower case.

    Attributes:
        data: The texts' UTF-8 bytes, each text followed by a space.
        starts: Where each word starts in `data`.
        ends: Where it ends.
        bounds: Which words belong to which text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split `texts` at the ASCII `separators`. A null text has no words."""
        raw, text_bounds = flat_bytes(texts)
        plain = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        spaced = (
            np.insert(raw, text_bounds[1:], _SPACE_BYTE).tobytes() + b" " * _BLOCK_SIZE
        )
        data = np.frombuffer(spaced.translate(plain), np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE_BYTE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        text_starts = text_bounds + np.arange(len(text_bounds))
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken over all its bytes, eight at a time."""
        sizes = self.ends - self.starts
        hashes = mix64(self._blocks(self.starts, sizes)) + sizes.view(np.uint64)
        long = np.flatnonzero(sizes > _BLOCK_SIZE)
        further = (sizes[long] - 1) // _BLOCK_SIZE
        word = np.repeat(long, further)
        offset = concat_ranges(1, further) * _BLOCK_SIZE
        blocks = self._blocks(self.starts[word] + offset, sizes[word] - offset)
        np.add.at(hashes, word, mix64(blocks + mix64(offset.view(np.uint64))))
        return mix64(hashes)

    def shingle_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of `length` words within a text, and the texts' bounds in them."""
        counts = np.maximum(self.counts - length + 1, 0)
        padded = np.pad(self.hashes(), (0, length))
        everywhere = combine(padded[i : i - length] for i in range(length))
        return everywhere[concat_ranges(self.bounds[:-1], counts)], sizes_to_bounds(
            counts
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by one space, and their bounds in these bytes."""
        kept = self.data != _SPACE_BYTE
        kept[self.ends] = True
        return self.data[kept].tobytes(), sizes_to_bounds(self.ends - self.starts + 1)

    def _blocks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The first `sizes` bytes from each start, eight at most, as an integer."""
        unaligned = np.ndarray(
            len(self.data) - _BLOCK_SIZE + 1, "<u8", self.data, strides=(1,)
        )
        return unaligned[starts] << (8 * np.maximum(_BLOCK_SIZE - sizes, 0)).view(
            np.uint64
        )
