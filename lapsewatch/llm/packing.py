"""Hierarchical multi-length packing of tokenized documents into training sequences.

Each document is assigned to the shortest context size, or *tier*, that fits it. Tiers are packed
longest first, and gaps in their sequences are filled from the shorter tiers. Each training step
takes sequences from one tier with similar attention cost, and gives every device equal tokens.

Documents are hash-partitioned into shards, and each shard is tokenized and packed independently.
Text is shuffled once, token ids are never shuffled, and the result doesn't depend on the cluster.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import to_binary_column, sizes_to_bounds, iter_text_chunks
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.corpus import select_id_and_text, estimate_total_bytes
from lapsewatch.llm.tokenizing import BatchEncoder, BroadcastTokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier bigint, step bigint, device bigint, document bigint"
)
_IDS_PER_SHARD = 1 << 32
# Per-row overhead added to the text size, so that many short or empty texts can't overload a shard.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents into training batches.

    Attributes:
        tiers: The context sizes, in ascending order. Each must divide the longest.
        devices: The number of devices per step. Each gets as many tokens as the longest tier holds.
        shard_bytes: The approximate size of the text in each shard, in bytes.
    """

    tiers: Sequence[int] = (512, 1024, 2048)
    devices: int = 8
    shard_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if any(
            low >= high or self.tiers[-1] % high
            for low, high in pairwise([0, *self.tiers])
        ):
            raise ValueError("tiers must ascend, and each must divide the longest")


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces packed into sequences.

    Within a shard, every sequence but the last is exactly as long as its tier, and every step but
    the last is complete. Null or empty text yields only `eos_id`. Rows are deduplicated on id and
    text; a null id is treated like any other; other columns are ignored; empty input returns no
    rows. Texts are never truncated, and each is packed by the single task that handles its shard.

    Returns:
        Per piece: `doc_id`; its `start` and `length` within the document's `doc_tokens`; its `ids`
        as little-endian 32-bit integers; its `sequence_id` and `offset` in that sequence; and the
        sequence's `tier`, `step` and `device`. `document` is a surrogate key that distinguishes
        texts with the same id.
    """
    broadcast_tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer)
    num_shards = (
        estimate_total_bytes(docs, _ROW_OVERHEAD_BYTES) // config.shard_bytes + 1
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        return _pack_shard(rows, broadcast_tokenizer.load(), eos_id, config)

    texts = select_id_and_text(docs).withColumn(
        "text", make_valid_utf8(text_or_empty())
    )
    sharded = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(num_shards))
    )
    return (
        sharded.repartition("shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, with `ids` and piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = pieces.groupBy("sequence_id", "tier", "step", "device").agg(sorted_pieces)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.withColumns({"ids": ids, "offsets": col("pieces.offset")}).drop(
        "pieces"
    )


def _pack_shard(
    rows: pa.Table, encoder: BatchEncoder, eos_id: int, config: PackingConfig
) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    # Workers are reused across tasks, and Arrow's pool would retain memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    token_ids = list(_tokenize_documents(rows, encoder, eos_id))
    doc_lengths = np.array([len(ids) for ids in token_ids])

    placements = np.array(list(_iter_placements(doc_lengths.tolist(), config))).T
    length, doc_idx, start, sequence_idx, offset, tier, step, device = placements
    pieces = [
        token_ids[i][low:high] for i, low, high in zip(doc_idx, start, start + length)
    ]
    piece_ids = np.concatenate(pieces, dtype="<i4")
    base_id = rows["shard"][0].as_py() * _IDS_PER_SHARD
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": to_binary_column(piece_ids, sizes_to_bounds(length)),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": base_id + sequence_idx,
            "offset": offset,
            "tier": tier,
            "step": base_id + step,
            "device": device,
            "document": base_id + doc_idx,
        }
    )


def _tokenize_documents(
    rows: pa.Table, encoder: BatchEncoder, eos_id: int
) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(rows.to_batches()):
        ids, bounds = encoder.encode(chunk["text"])
        ids_with_eos = np.insert(ids, bounds[1:], eos_id)
        yield from np.split(ids_with_eos, sizes_to_bounds(np.diff(bounds) + 1)[1:-1])


def _iter_placements(
    doc_lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's fields, followed by its sequence, offset, tier, step and device."""
    sequence_idx = 0
    for step, (tier, windows) in enumerate(_iter_steps(doc_lengths, config)):
        for rank, window in enumerate(windows):
            # Assign windows in snake order to balance the load across devices.
            round_idx, slot = divmod(rank, config.devices)
            device = config.devices - 1 - slot if round_idx % 2 else slot
            offset = 0
            for piece in window:
                yield *piece, sequence_idx, offset, tier, step, device
                offset += piece.length
            sequence_idx += 1


def _iter_steps(
    doc_lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, list[list[_Piece]]]]:
    """Yield each step's tier and windows, with the windows sorted by descending attention cost."""
    max_length = config.tiers[-1]
    pending = sorted(
        _Piece(min(max_length, doc_length - start), doc_idx, start)
        for doc_idx, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, max_length)
    )
    for shorter_tier, tier in reversed(list(pairwise([0, *config.tiers]))):
        batch_size = config.devices * max_length // tier
        windows = []
        # Pack the pieces that are too long for any shorter tier, then fill up the last step.
        while pending and (
            pending[-1].length > shorter_tier or len(windows) % batch_size
        ):
            windows.append(_fill_window(pending, tier))
        windows.sort(key=lambda window: -sum(piece.length**2 for piece in window))
        for batch_start in range(0, len(windows), batch_size):
            yield tier, windows[batch_start : batch_start + batch_size]


def _fill_window(pending: list[_Piece], capacity: int) -> list[_Piece]:
    """Greedily pop the longest pieces that fit. If none fits, use the tail of the shortest."""
    window = []
    while capacity and pending:
        if num_fitting := bisect_right(pending, capacity, key=attrgetter("length")):
            piece = pending.pop(num_fitting - 1)
        else:
            length, doc_idx, start = pending.pop(0)
            insort(pending, _Piece(length - capacity, doc_idx, start))
            piece = _Piece(capacity, doc_idx, start + length - capacity)
        window.append(piece)
        capacity -= piece.length
    return window
