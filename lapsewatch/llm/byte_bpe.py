"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to text.

The `tokenizers` library merges characters, so each byte is mapped to a printable character.
Decoding inverts that mapping. A token may contain only part of a character, so a text's bytes are
concatenated before they are decoded as UTF-8.
"""

import base64
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from lapsewatch.llm.arrays import (
    CHUNK_BYTES,
    to_binary_column,
    sizes_to_bounds,
    flat_bytes,
    to_list_column,
    concat_ranges,
    slice_by_weight,
    iter_text_chunks,
)
from lapsewatch.llm.corpus import select_id_and_text
from lapsewatch.llm.tokenizing import BroadcastTokenizer

# Bytes that map to themselves. The rest map to consecutive characters starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def build_byte_alphabet() -> list[str]:
    """Return the printable character for each byte value."""
    spare_code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(spare_code_points))
        for byte in range(256)
    ]


class ByteBpe:
    """A byte-level BPE tokenizer that pre-tokenizes with the standard GPT-2 pattern."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(build_byte_alphabet())
        }
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        bytes_by_id |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        # An extra entry after the last id is the fallback for out-of-vocabulary ids.
        decode_table = [
            bytes_by_id.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(bytes_by_id) + 2)
        ]
        self._token_bytes = flat_bytes(pa.array(decode_table))

    @classmethod
    def from_json(cls, path: str | Path) -> "ByteBpe":
        """Load a JSON file saved by the `tokenizers` library."""
        return cls(Tokenizer.from_file(str(path)))

    @classmethod
    def from_ranks(cls, path: str | Path) -> "ByteBpe":
        """Load a rank file (one Base64 token and rank per line). Encoding matches tiktoken."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        alphabet = build_byte_alphabet()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
            for token, rank in entries
        }
        merges = filter(
            None,
            (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)),
        )
        tokenizer = Tokenizer(models.BPE(ranks, list(merges), ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    def encode(self, docs_df: DataFrame, offsets: bool = False) -> DataFrame:
        """Tokenize each document, returning its `doc_id` and token `ids`.

        Null or empty text produces no ids, invalid UTF-8 is replaced with U+FFFD, and special token
        names are treated as plain text. Duplicate rows and null document ids are kept, other
        columns are dropped, and empty input returns no rows. Text is never truncated, so task
        memory is proportional to a document's token count.

        Args:
            docs_df: The documents to tokenize.
            offsets: Whether to add `starts` and `ends`, each token's offsets in code points.
                Tokens that share a character all span that character.
        """
        broadcast_tokenizer = BroadcastTokenizer(docs_df.sparkSession, self.tokenizer)
        token_sizes = np.diff(self._token_bytes[1])
        output_cols = ["ids", "starts", "ends"] if offsets else ["ids"]

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                ids, bounds = broadcast_tokenizer.load().encode(chunk["text"])
                char_offsets = (
                    _compute_char_offsets(chunk["text"], token_sizes[ids], bounds)
                    if offsets
                    else ()
                )
                list_arrays = [
                    to_list_column(values, bounds) for values in (ids, *char_offsets)
                ]
                yield pa.record_batch(
                    [chunk["doc_id"], *list_arrays], ["doc_id", *output_cols]
                )

        texts_df = select_id_and_text(docs_df).withColumn(
            "text", make_valid_utf8("text")
        )
        schema = ", ".join(
            ["doc_id bigint", *[f"{name} array<int>" for name in output_cols]]
        )
        return texts_df.mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into their exact `bytes` and `text`, adding or replacing both columns.

        If the ids start or end mid-character, as can happen after slicing, `bytes` keeps the
        partial character and `text` contains U+FFFD. An unknown or null id decodes to U+FFFD, and
        a null list decodes to an empty string.
        """
        data, bounds = self._token_bytes
        token_sizes = np.diff(bounds)
        unknown_id = len(bounds) - 2

        def concat_token_bytes(id_lists: pa.Array) -> pa.Array:
            token_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            chunks = [pa.array([], pa.binary())]
            for row_slice in slice_by_weight(token_counts, CHUNK_BYTES // 4):
                ids = id_lists[row_slice].flatten().fill_null(unknown_id).to_numpy()
                ids = np.minimum(ids.view(np.uint32), unknown_id)
                text_bounds = sizes_to_bounds(token_sizes[ids])[
                    sizes_to_bounds(token_counts[row_slice])
                ]
                chunks.append(
                    to_binary_column(
                        data[concat_ranges(bounds[ids], token_sizes[ids])], text_bounds
                    )
                )
            return pa.concat_arrays(chunks)

        decoded_df = encoded_df.withColumn(
            "bytes", arrow_udf(concat_token_bytes, "binary")("ids")
        )
        return decoded_df.withColumn(
            "text", make_valid_utf8(col("bytes").cast("string"))
        )


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, ...] | None:
    """Return the unique pair that forms `token` when merging lowest rank first, or None.

    Wherever the token is formed, no merge has crossed its boundaries, so its characters merge the
    same way as they do in isolation.
    """
    parts = list(token)
    while len(parts) > 2:
        merges = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not merges:
            return None
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts) if len(parts) == 2 else None


def _compute_char_offsets(
    texts: pa.Array, token_sizes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token sizes in bytes to start and end code point offsets within each text."""
    data, text_bounds = flat_bytes(texts)
    chars_before = sizes_to_bounds(data & 0xC0 != 0x80).astype(np.int32)
    text_starts = np.repeat(chars_before[text_bounds[:-1]], np.diff(bounds))
    token_bounds = sizes_to_bounds(token_sizes)
    return (
        chars_before[token_bounds[:-1] + 1] - 1 - text_starts,
        chars_before[token_bounds[1:]] - text_starts,
    )
