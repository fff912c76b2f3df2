"""Run a `tokenizers` model over Arrow batches, encoding each distinct word once.

Both supported model types pre-tokenize with a pattern before applying merges, and always split
before whitespace that follows other text and after a run of letters. Texts can therefore be split
at those boundaries up front. Most of the resulting segments repeat, so their token ids are cached.
"""

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import (
    to_binary_column,
    sizes_to_bounds,
    flat_bytes,
    concat_ranges,
)

# Cache limits per worker process. A full cache takes about 100 MB.
_REMEMBERED_SEGMENTS = 650_000
_MAX_CACHED_SEGMENT_BYTES = 48
# Letters below this code point are Latin and normalize independently of adjacent Latin letters.
_END_OF_LATIN = 0x180

_OTHER, _LETTER, _SPACE, _WIDE = range(4)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_BEFORE_END_OF_WIDE_SPACE = (0x80, 0x81, 0x9A, 0xC2)


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR env var."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer that is broadcast as JSON and loaded once per worker process.

    The broadcast size depends on the vocabulary, not on the size of the data.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        self._broadcast = spark.sparkContext.broadcast({"json": tokenizer.to_str()})

    def load(self) -> "BatchEncoder":
        """Return the encoder for this process, creating it on first use."""
        state = self._broadcast.value
        if "encoder" not in state:
            state["encoder"] = BatchEncoder(Tokenizer.from_str(state["json"]))
        return state["encoder"]


class BatchEncoder:
    """Encodes text columns without truncation. Special tokens are neither added nor recognized."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._remembered: dict[bytes, bytes] = {}
        pretokenized = {
            c: self._pieces(c) for c in map(chr, range(_END_OF_LATIN)) if c.isalpha()
        }
        letter_map = {
            letter: pieces[0]
            for letter, pieces in pretokenized.items()
            if len(pieces) == 1
        }
        self._is_plain_word = re.compile(f" ?[{''.join(letter_map)}]+").fullmatch
        self._spelling = str.maketrans(
            letter_map | {" ": self._pieces(" a")[0].removesuffix("a")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        data, text_bounds = flat_bytes(texts)
        segment_bounds = _find_segment_bounds(data, text_bounds)
        segments = to_binary_column(data, segment_bounds).dictionary_encode()
        ids, bounds = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = segments.indices.to_numpy()
        sizes = np.diff(bounds)[codes]
        return (
            ids[concat_ranges(bounds[codes], sizes)],
            sizes_to_bounds(sizes)[segment_bounds.searchsorted(text_bounds)],
        )

    def _ids_of(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._remembered.get, segments))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            segment = segments[i]
            encoded[i] = array("i", self._tokenize(segment.decode())).tobytes()
            if (
                len(self._remembered) < _REMEMBERED_SEGMENTS
                and len(segment) <= _MAX_CACHED_SEGMENT_BYTES
            ):
                self._remembered[segment] = encoded[i]
        data, bounds = flat_bytes(pa.array(encoded, pa.binary()))
        return data.view(np.int32), bounds // 4

    def _tokenize(self, segment: str) -> list[int]:
        # Fast path: a plain word is a single pre-token, so map each letter and merge directly.
        if self._is_plain_word(segment):
            return [
                token.id
                for token in self._model.tokenize(segment.translate(self._spelling))
            ]
        return self._tokenizer.encode(segment, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _find_segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where the tokenizer is guaranteed to split. Missing one is harmless."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(bytes(map(_classify_byte, range(256)))), np.uint8
    )
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (before <= _LETTER) & (after == _SPACE) | (
        before == _LETTER
    ) & (after == _OTHER)
    after_multibyte = np.flatnonzero((before == _WIDE) & (after == _SPACE)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _BEFORE_END_OF_WIDE_SPACE
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _WIDE
    character = bytes([byte])
    return _LETTER if character.isalpha() else _SPACE if character.isspace() else _OTHER
