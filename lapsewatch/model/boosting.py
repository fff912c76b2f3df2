"""Gradient-boosted tree training that scales to millions of rows.

The algorithm follows `GBTClassifier`: logistic loss, binned features, variance-reduction splits,
row subsampling per tree and feature subsampling per node. Each tree level is one Spark job, which
sums the residuals on the left side of every candidate split. Three optimizations keep that job
cheap: it reads only the tree's sample, cached as arrays; features with few bins are packed into one
byte and share a histogram; and only the smaller child of each node is aggregated, with its sibling
derived by subtraction from the parent.

Sampling is determined by the row key and all sums are exact, so the trained trees do not depend on
the number of partitions.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from lapsewatch.model.ensembles import TreeNodes, build_gbt_model
from lapsewatch.operators.short_tasks import PickledOnce, map_promptly
from lapsewatch.storage.filesystem import resolve_hadoop_path
from lapsewatch.storage.scratch import ensure_checkpoint_dir

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for computing bin edges, as in MLlib. All rows are then binned.
EDGE_ROWS = 10_000
# Aim for one task per core, with enough rows to amortize startup but few enough to fit in memory.
LEAST_TASK_ROWS = 100_000
MOST_TASK_ROWS = 2_000_000

_BYTE_VALUES = 256
# Node IDs fit in one byte up to this depth.
_MAX_BYTE_TREE_DEPTH = 7
# Every job waits for its largest partition, so rows are shuffled in small chunks to limit skew.
_ROWS_PER_CHUNK = 500
_CHUNKS_PER_BLOCK = 300
_NODES_PER_PASS = 128
# Re-evaluating a few trees is cheaper than re-caching all rows after every tree.
_TREES_PER_UPDATE = 5
_UPDATES_PER_CHECKPOINT = 2
_MAX_DRIVER_PARTIAL_SUMS = 128
# Residuals are quantized to this step and bounded by 4, so sums of up to 2 ** 29 are exact.
_RESIDUAL_STEP = 2.0**-22


class _CandidateSplits(NamedTuple):
    """Candidate splits, each sending a row left if `vector[slot] <= threshold`.

    A slot's bin index is a mixed-radix digit, with the given `stride` and `radix`, in one `byte` of
    the packed row. Bins up to and including `last_bin` go left. Split 0 is a sentinel that sends
    every row left and marks a leaf.
    """

    slot: np.ndarray
    threshold: np.ndarray
    byte: np.ndarray
    stride: np.ndarray
    radix: np.ndarray
    last_bin: np.ndarray

    def goes_left(self) -> np.ndarray:
        """Return a mask of the byte values that go left, with one row per split."""
        moduli, limits = self._bounds(slice(None))
        values = np.arange(_BYTE_VALUES, dtype=np.uint16)
        return values % moduli[:, None].astype(np.uint16) < limits[:, None].astype(
            np.uint16
        )

    def fails(self, split_ids: np.ndarray, packed: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of the block's rows for each split: 1 if the row goes right, else 0."""
        low_digits = {}
        for byte, modulus, limit in np.column_stack(
            [self.byte[split_ids], *self._bounds(split_ids)]
        ).tolist():
            if (byte, modulus) not in low_digits:
                values = packed[byte]
                high_digits = (
                    values // modulus * modulus if modulus < _BYTE_VALUES else 0
                )
                low_digits[byte, modulus] = values - high_digits
            yield (low_digits[byte, modulus] >= limit).view(np.uint8)

    def _bounds(self, split_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each split's modulus and limit. A row goes left if `byte % modulus < limit`."""
        stride = self.stride[split_ids]
        return stride * self.radix[split_ids], stride * (self.last_bin[split_ids] + 1)


class _TreeStructure(NamedTuple):
    """The `split` ID and `left` child of each node.

    The right child is `left + 1`. A leaf's `left` points to itself.
    """

    split: np.ndarray
    left: np.ndarray
    depth: int

    def leaves(self, splits: _CandidateSplits, packed: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each row in a block.

        Vectorized byte comparisons are fast enough that the upper levels evaluate every split for
        every row, bottom-up. Deeper levels look up only the split at each row's current node.
        """
        upper_nodes, level = [], np.zeros(1, int)
        for _ in range(min(self.depth, _MAX_BYTE_TREE_DEPTH)):
            level = level[self.split[level] > 0]
            upper_nodes[:0] = level.tolist()
            level = np.append(self.left[level], self.left[level] + 1)

        reached, left = {}, self.left.tolist()
        for node, goes_right in zip(
            upper_nodes, splits.fails(self.split[upper_nodes], packed), strict=True
        ):
            left_ids, right_ids = (
                reached.pop(child, child) for child in (left[node], left[node] + 1)
            )
            goes_right *= left_ids ^ right_ids
            reached[node] = np.bitwise_xor(goes_right, left_ids, out=goes_right)
        nodes = np.broadcast_to(reached.get(0, 0), packed.shape[1]).astype(np.intp)

        if self.depth > _MAX_BYTE_TREE_DEPTH:
            offsets = splits.byte[self.split] * len(nodes)
            row_indices = np.arange(len(nodes))
            child = self.left[:, None] + ~splits.goes_left()[self.split]
            for _ in range(_MAX_BYTE_TREE_DEPTH, self.depth):
                nodes = child.take(
                    nodes * _BYTE_VALUES
                    + packed.take(offsets.take(nodes) + row_indices)
                )
        return nodes


# `_TreeStructure` is sent to tasks as a plain tuple to avoid pickling the class for every job.
_TreeStructureFields = tuple[np.ndarray, np.ndarray, int]
# (tree structure, node outputs) pairs in training order.
_Trees = tuple[tuple[_TreeStructureFields, np.ndarray], ...]


def fit_packed(
    estimator: GBTClassifier, train_df: DataFrame, size: int
) -> GBTClassificationModel:
    """Fit a GBT model on the `size` rows of `train_df`, using the parameters of `estimator`.

    `train_df` must have `label`, `row_hash` and an array-typed `vector`. Row order doesn't matter.
    """
    spark = train_df.sparkSession
    seed = estimator.getSeed()
    ensure_checkpoint_dir(spark)
    rows = train_df.select(
        "label", "vector", xxhash64(lit(seed), "row_hash").alias("draw")
    )
    sample = _vectors_to_numpy(
        rows.filter(pmod("draw", lit(size)) < EDGE_ROWS).toArrow()
    )
    splits = _build_candidate_splits(sample, estimator.getMaxBins())
    weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    rng = np.random.default_rng(seed % 2**64)
    num_slots = sample.shape[1]
    row_sample = estimator.getSubsamplingRate()
    slots_per_node = math.ceil(float(estimator.getFeatureSubsetStrategy()) * num_slots)

    def sample_split_mask(num_nodes: int) -> np.ndarray:
        return (rng.random((num_nodes, num_slots)).argsort(axis=1) < slots_per_node)[
            :, splits.slot
        ]

    trees, pending_trees = [], ()
    blocks = _TrainingBlocks(spark, _pack_rows(rows, size, splits))
    update_fn, sample_fn, level_sums_fn = (
        PickledOnce(partial(step, splits))
        for step in (_update_block_margins, _sample_blocks, _compute_level_sums)
    )
    try:
        for weight in weights:
            if len(trees) % _TREES_PER_UPDATE == 0:
                blocks.update(partial(update_fn, pending_trees))
                pending_trees = ()
            multiplier = rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
            blocks.draw(
                partial(sample_fn, pending_trees, not trees, multiplier, row_sample)
            )
            compute_sums = partial(blocks.sums, level_sums_fn)
            structure, nodes = _grow_tree(
                compute_sums, splits, sample_split_mask, estimator.getMaxDepth()
            )
            pending_trees += ((tuple(structure), weight * nodes.prediction),)
            trees.append(nodes)
    finally:
        blocks.release()
    return build_gbt_model(spark, estimator, trees, weights, num_slots)


class _TrainingBlocks:
    """Manages the cached, periodically checkpointed training RDD and the current tree's sample."""

    def __init__(self, spark: SparkSession, blocks: RDD) -> None:
        self._spark, self._current = spark, blocks
        self._sample: list[RDD] = []
        self._earlier: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._updates = 0
        self._tasks = blocks.getNumPartitions()

    def update(self, change: Callable[[Iterable[dict]], Iterator[dict]]) -> None:
        """Lazily apply `change` to each partition and persist the result."""
        self._forget(self._earlier, self._checkpoints[:-1])
        self._earlier, self._checkpoints = [self._current], self._checkpoints[-1:]
        self._current = map_promptly(self._current, change).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._current.checkpoint()
            self._checkpoints.append(self._current)
        self._updates += 1

    def draw(self, sample_fn: Callable[[Iterable[dict]], Iterator[dict]]) -> None:
        """Lazily sample each partition with `sample_fn` and persist the result for `sums`."""
        self._forget(self._sample, [])
        self._sample = [
            map_promptly(self._current, sample_fn).persist(StorageLevel.MEMORY_AND_DISK)
        ]

    def sums(
        self, level_sums_fn: Callable, structure: _TreeStructure, nodes: np.ndarray
    ) -> np.ndarray:
        """Sum the results of `level_sums_fn` across all partitions of the sample."""
        (sample,) = self._sample
        batches = np.array_split(nodes, math.ceil(len(nodes) / _NODES_PER_PASS))
        partial_sums = [
            map_promptly(sample, partial(level_sums_fn, tuple(structure), batch))
            for batch in batches
        ]
        if self._tasks <= _MAX_DRIVER_PARTIAL_SUMS:
            return np.hstack([reduce(np.add, rdd.collect()) for rdd in partial_sums])
        return np.hstack([rdd.treeReduce(np.add) for rdd in partial_sums])

    def release(self) -> None:
        """Unpersist the cached RDDs and delete the checkpoints created by `update`."""
        self._forget([*self._sample, *self._earlier, self._current], self._checkpoints)

    def _forget(self, cached: Iterable[RDD], checkpointed: Iterable[RDD]) -> None:
        for blocks in cached:
            blocks.unpersist()
        for blocks in checkpointed:
            if checkpoint_file := blocks.getCheckpointFile():
                fs, path = resolve_hadoop_path(self._spark, checkpoint_file)
                fs.delete(path, True)


def _grow_tree(
    compute_sums: Callable[[_TreeStructure, np.ndarray], np.ndarray],
    splits: _CandidateSplits,
    sample_split_mask: Callable[[int], np.ndarray],
    max_depth: int,
) -> tuple[_TreeStructure, TreeNodes]:
    """Grow one tree level by level.

    `sample_split_mask(n)` returns a random mask of the splits eligible at each of `n` nodes.
    """
    level, split, left, gain = (
        np.zeros(1, int),
        np.zeros(1, int),
        np.zeros(1, int),
        np.zeros(1),
    )
    sums = compute_sums(_TreeStructure(split, left, 0), level)
    totals, depth = sums[:, :, 0], 0
    while depth < max_depth:
        gains = _compute_split_gains(sums) * sample_split_mask(len(level))
        if not len(parents := np.flatnonzero(gains.max(axis=1) > 0)):
            break
        best = gains[parents].argmax(axis=1)
        sums = sums[:, parents]
        left_sums = sums[:, np.arange(len(parents)), best]
        right_sums = sums[:, :, 0] - left_sums

        children = len(split) + np.arange(2 * len(parents))
        split, gain = (np.pad(values, (0, len(children))) for values in (split, gain))
        left = np.append(left, children)
        parent_ids = level[parents]
        split[parent_ids], left[parent_ids], gain[parent_ids] = (
            best,
            children[::2],
            gains[parents, best],
        )
        totals = np.hstack(
            [totals, np.stack([left_sums, right_sums], axis=2).reshape(2, -1)]
        )

        depth += 1
        if depth < max_depth:
            right_is_smaller = right_sums[0] < left_sums[0]
            smaller = children[::2] + right_is_smaller
            larger = children[1::2] - right_is_smaller
            smaller_sums = compute_sums(_TreeStructure(split, left, depth), smaller)
            level = np.append(smaller, larger)
            sums = np.hstack([smaller_sums, sums - smaller_sums])

    count, residual_sum = totals
    children = np.where(split[:, None] > 0, left[:, None] + [0, 1], -1)
    conditions = splits.slot[split], splits.threshold[split]
    nodes = TreeNodes(
        *conditions,
        children,
        residual_sum / np.maximum(count, 1),
        count.astype(int),
        gain,
    )
    return _TreeStructure(split, left, depth), nodes


def _compute_split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the residual variance reduction per node and split, or 0 if either side is empty."""
    (left_count, left_sum), (right_count, right_sum) = sums, sums[:, :, :1] - sums
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    return (
        left_count
        * right_count
        * np.square(mean_diff / np.maximum(left_count + right_count, 1))
    )


def _compute_level_sums(
    splits: _CandidateSplits,
    structure: _TreeStructureFields,
    nodes: np.ndarray,
    blocks: Iterable[dict],
) -> Iterator[np.ndarray]:
    return _sums(splits, _TreeStructure(*structure), nodes, blocks)


def _sums(
    splits: _CandidateSplits,
    structure: _TreeStructure,
    nodes: np.ndarray,
    blocks: Iterable[dict],
) -> Iterator[np.ndarray]:
    """Yield the count and residual sum of the sampled rows that go left, per node and split."""
    num_cells = len(nodes) * _BYTE_VALUES
    node_offsets = np.full(len(structure.split), -1)
    node_offsets[nodes] = np.arange(0, num_cells, _BYTE_VALUES)
    # Accumulate both in one addition: residuals in the real part, counts in the imaginary part.
    histograms = np.zeros((splits.byte.max() + 1, num_cells), complex)
    for block in blocks:
        packed = block["packed"]
        residuals = block["residual"]
        row_offsets = 0
        if structure.depth:
            leaves = structure.leaves(splits, packed)
            row_indices = np.flatnonzero((node_offsets >= 0).take(leaves))
            packed = packed.take(row_indices, axis=1)
            residuals = residuals.take(row_indices)
            row_offsets = node_offsets.take(leaves.take(row_indices))
        increments = np.add(residuals, 1j, dtype=complex)
        for histogram, values in zip(histograms, packed, strict=True):
            np.add.at(histogram, np.add(values, row_offsets, dtype=np.intp), increments)

    sums = np.zeros((2, len(nodes), len(splits.slot)))
    goes_left = splits.goes_left()
    for byte, histogram in enumerate(
        histograms.reshape(len(histograms), -1, _BYTE_VALUES)
    ):
        split_mask = splits.byte == byte
        stats = np.stack([histogram.imag, histogram.real])
        sums[:, :, split_mask] = stats @ goes_left[split_mask].T.astype(float)
    yield sums


def _update_block_margins(
    splits: _CandidateSplits, trees: _Trees, blocks: Iterable[dict]
) -> Iterator[dict]:
    """Add the outputs of `trees` to each block's `margin`."""
    for block in blocks:
        yield block | {
            "margin": _compute_margins(splits, trees, block["packed"], block["margin"])
        }


def _sample_blocks(
    splits: _CandidateSplits,
    pending_trees: _Trees,
    is_first_tree: bool,
    multiplier: np.uint32,
    row_sample: float,
    blocks: Iterable[dict],
) -> Iterator[dict]:
    """Sample rows for the next tree and yield their `packed` features and `residual`.

    `pending_trees` are the trees not yet included in the cached margins.
    """
    for block in blocks:
        row_indices = np.flatnonzero(block["draw"] * multiplier < row_sample * 2.0**32)
        packed = block["packed"].take(row_indices, axis=1)
        # The first tree fits the -1/+1 labels; later trees fit the negative gradient of the loss.
        residual = sign = block["sign"].take(row_indices).astype(float)
        if not is_first_tree:
            margin = _compute_margins(
                splits, pending_trees, packed, block["margin"].take(row_indices)
            )
            residual = 4 * sign / (1 + np.exp(2 * sign * margin))
        quantized = np.rint(residual / _RESIDUAL_STEP) * _RESIDUAL_STEP
        yield {"packed": packed, "residual": quantized.astype(np.float32)}


def _compute_margins(
    splits: _CandidateSplits, trees: _Trees, packed: np.ndarray, margin: np.ndarray
) -> np.ndarray:
    for structure, outputs in trees:
        margin = margin + outputs.take(
            _TreeStructure(*structure).leaves(splits, packed)
        )
    return margin


def _pack_rows(rows: DataFrame, size: int, splits: _CandidateSplits) -> RDD:
    """Bin the rows and pack them into an RDD of NumPy blocks.

    Each block holds `packed` (indexed by byte, then row), `sign`, `draw` and `margin`.
    """
    record_dtype = np.dtype(
        [("bytes", "u1", (splits.byte.max() + 1,)), ("sign", "i1"), ("draw", "u4")]
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, records = _vectors_to_numpy(pa.table(batch)), np.zeros(
                len(batch), record_dtype
            )
            for first_split in np.flatnonzero(splits.last_bin == 0)[1:]:
                edges = splits.threshold[
                    first_split : first_split + splits.radix[first_split] - 1
                ]
                bins = np.searchsorted(
                    edges, vectors[:, splits.slot[first_split]]
                ).astype(np.uint8)
                records["bytes"][:, splits.byte[first_split]] += bins * np.uint8(
                    splits.stride[first_split]
                )
            records["sign"] = 2 * batch["label"].to_numpy() - 1
            records["draw"] = batch["draw"].to_numpy().astype(np.uint32)
            starts = range(0, len(records), _ROWS_PER_CHUNK)
            chunks = [
                records[start : start + _ROWS_PER_CHUNK].tobytes() for start in starts
            ]
            yield pa.record_batch([pa.array(chunks, pa.binary())], ["records"])

    def build_blocks(chunks: Iterator[tuple[bytes]]) -> Iterator[dict]:
        while buffer := b"".join(
            chunk for (chunk,) in islice(chunks, _CHUNKS_PER_BLOCK)
        ):
            records = np.frombuffer(buffer, record_dtype)
            yield {
                "packed": records["bytes"].T.copy(),
                "sign": records["sign"].copy(),
                "draw": records["draw"].copy(),
                "margin": np.zeros(len(records)),
            }

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, math.ceil(size / LEAST_TASK_ROWS)),
        math.ceil(size / MOST_TASK_ROWS),
    )
    return (
        rows.mapInArrow(pack_batches, "records binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(build_blocks)
    )


def _build_candidate_splits(sample: np.ndarray, max_bins: int) -> _CandidateSplits:
    """Build one split per bin edge, packing slots into bytes by first-fit decreasing."""
    edges = [_compute_bin_edges(values, max_bins) for values in sample.T]
    candidates = [(0, np.inf, 0, 1, 1, 0)]
    strides = [1] * len(edges)
    for slot in sorted(range(len(edges)), key=lambda slot: -len(edges[slot])):
        radix = len(edges[slot]) + 1
        byte = next(
            byte
            for byte, stride in enumerate(strides)
            if stride * radix <= _BYTE_VALUES
        )
        candidates += [
            (slot, edge, byte, strides[byte], radix, n)
            for n, edge in enumerate(edges[slot])
        ]
        strides[byte] *= radix
    return _CandidateSplits(*map(np.array, zip(*candidates, strict=True)))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values.

    With more than `max_bins` distinct values, keep the edges that approximate equal-frequency bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    edge_indices = []
    cumulative_counts = counts.cumsum()
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        target_count = (len(edge_indices) + 1) * len(values) / max_bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edge_indices.append(index)
    return midpoints[edge_indices]


def _vectors_to_numpy(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
