"""Link 64-bit fingerprints within a given Hamming distance using vantage-point trees.

Each node assigns points near its vantage point to an inner branch and the rest to an outer branch.
By the triangle inequality, two points within `r` of each other differ by at most `r` in their
distance from the vantage point. If the branches overlap by `r`, one of them contains both points,
so no cross-branch comparisons are needed. The upper levels of a tree partition the points into
shards, and each task builds the remaining subtree for its shard.

Overlapping by the full radius would replicate over a third of the points at every level. However,
a close pair is within half the radius on at least one half of the bits, so each half gets its own
tree with a narrow overlap. The leaves compare all 64 bits.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    ceil,
    col,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from lapsewatch.llm.columns import indices
from lapsewatch.operators.joins import lookup_join

SHARD_POINTS = 250_000

_HALF = 32
_LEAF_POINTS = 256
_VANTAGE_CANDIDATES = 4
# A split is accepted only if at most this fraction of the node's pairs remains to be compared.
_MAX_SPLIT_PAIR_RATIO = 0.9
_PAIR_BATCH_SIZE = 1 << 20


class _Tree(NamedTuple):
    """Tree parameters: the bit mask used for distances and the overlap between branches."""

    mask: np.uint64
    overlap: int

    @property
    def median(self) -> int:
        """The maximum distance from a random vantage point that maps only to the inner branch."""
        return (_HALF - self.overlap) // 2

    def levels(self, reduction_factor: float) -> int:
        """Return the depth that divides uniform data by `reduction_factor`; 0 if splits don't help."""
        overlap_count = sum(
            math.comb(_HALF, self.median + 1 + i) for i in range(self.overlap)
        )
        branch_fraction = (1 + overlap_count / 2**_HALF) / 2
        return (
            math.ceil(-math.log(reduction_factor, branch_fraction))
            if 2 * branch_fraction**2 < 1
            else 0
        )


def find_spanning_edges(
    points: DataFrame, radius: int, shard_size: int = SHARD_POINTS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of points within `radius` bits.

    Every close pair is found, but each shard returns only a spanning forest of its pairs.

    Args:
        points: A materialized DataFrame of distinct bigint `fingerprint` values.
        radius: The maximum Hamming distance between neighbouring points.
        shard_size: The target points per shard. A task holds at most about four times as many.
    """
    low_mask = np.uint64(2**_HALF - 1)
    half_trees = _Tree(low_mask, radius // 2), _Tree(~low_mask, (radius - 1) // 2)
    trees = [tree for tree in half_trees if tree.overlap >= 0]
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    reduction_factor = max(points.count() / shard_size, math.sqrt(parallelism))
    shards_per_tree = array(
        *[_assign_shards(col("fingerprint"), tree, reduction_factor) for tree in trees]
    )
    sharded = points.select(
        "fingerprint", posexplode(shards_per_tree).alias("tree", "shards")
    )
    sharded = sharded.select("fingerprint", "tree", explode("shards").alias("shard"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        fingerprints = np.sort(tile["fingerprint"].to_numpy())
        roots = _find_component_roots(
            fingerprints.view(np.uint64), trees[tile["tree"][0].as_py()], radius
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )

    tiles = _tile_oversized_shards(sharded, 2 * shard_size).groupBy(
        "tree", "shard", "low", "high"
    )
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def _assign_shards(fingerprint: Column, tree: _Tree, reduction_factor: float) -> Column:
    """Return the nodes a point reaches in the upper levels. A node's hash is its vantage point."""

    def select_children(node: Column) -> Column:
        differing_bits = fingerprint.bitwiseXOR(xxhash64(node))
        distance = bit_count(differing_bits.bitwiseAND(int(tree.mask.view(np.int64))))
        inner = when(distance <= tree.median + tree.overlap, 2 * node)
        return array(inner, when(distance > tree.median, 2 * node + 1))

    def descend(nodes: Column, _level: Column) -> Column:
        return array_compact(flatten(transform(nodes, select_children)))

    root = array(lit(1)).cast("array<bigint>")
    return aggregate(indices(lit(tree.levels(reduction_factor))), root, descend)


def _tile_oversized_shards(sharded: DataFrame, max_points: int) -> DataFrame:
    """Split shards skewed by a dense cluster into blocks, with one tile per pair of blocks."""
    block_counts = sharded.groupBy("tree", "shard").agg(
        ceil(count("*") / max_points).alias("parts")
    )
    block = pmod(xxhash64("fingerprint"), "parts")
    num_blocks = col("parts")
    other_blocks = F.filter(
        indices(num_blocks), lambda other: (other != block) | (num_blocks == 1)
    )
    paired = lookup_join(sharded, block_counts, ["tree", "shard"]).withColumn(
        "other", explode(other_blocks)
    )
    return paired.withColumns(
        {"low": least(block, "other"), "high": greatest(block, "other")}
    )


def _find_component_roots(points: np.ndarray, tree: _Tree, radius: int) -> np.ndarray:
    """Return the smallest index in each point's connected component, as found by this tree."""
    roots = np.arange(len(points))
    edges = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for members in _iter_leaves(points & tree.mask, tree.overlap):
        leaf_roots = members[_find_leaf_roots(points[members], radius)]
        if (is_non_root := leaf_roots != members).any():
            edges.append(np.stack([members[is_non_root], leaf_roots[is_non_root]]))
            num_buffered += len(members)
        if num_buffered > len(points):
            roots = _union_components(roots, np.hstack(edges))
            edges = edges[:1]
            num_buffered = 0
    return _union_components(roots, np.hstack(edges))


def _iter_leaves(points: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    """Yield the point indices of each leaf. Any two points within `overlap` share a leaf."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        members = stack.pop()
        branches = (
            _split(points[members], overlap, rng) if len(members) > _LEAF_POINTS else ()
        )
        stack += [members[branch] for branch in branches]
        if not branches:
            yield members


def _split(
    points: np.ndarray, overlap: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return inner and outer branch masks minimizing the pairs left, or () if too many remain."""
    for vantage_idx in rng.integers(len(points), size=_VANTAGE_CANDIDATES):
        distance = np.bitwise_count(points ^ points[vantage_idx])
        cdf = np.bincount(distance, minlength=_HALF + overlap + 1).cumsum() / len(
            points
        )
        pair_ratios = cdf[overlap:] ** 2 + (1 - cdf[: _HALF + 1]) ** 2
        threshold = int(pair_ratios.argmin())
        if pair_ratios[threshold] <= _MAX_SPLIT_PAIR_RATIO:
            return distance <= threshold + overlap, distance > threshold
    return ()


def _find_leaf_roots(points: np.ndarray, radius: int) -> np.ndarray:
    roots = np.arange(len(points))
    step = max(_PAIR_BATCH_SIZE // len(points), 1)
    for start in range(0, len(points), step):
        is_close = (
            np.bitwise_count(points[start : start + step, None] ^ points[start:])
            <= radius
        )
        if np.count_nonzero(is_close) > len(is_close):
            is_close &= roots[start : start + step, None] != roots[start:]
            roots = _union_components(roots, np.stack(is_close.nonzero()) + start)
    return roots


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union `edges` (one per column) and return the smallest index in each point's component."""
    endpoint_roots = roots[edges]
    while (endpoint_roots[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoint_roots = roots[endpoint_roots]
    return roots
