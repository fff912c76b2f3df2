"""Array representation of a boosted-tree model for scoring a batch of rows one tree at a time.

MLlib evaluates all trees for one row at a time, causing frequent CPU cache misses on large models.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, exp

from lapsewatch.storage.scratch import short_lived_folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's branch decisions for this many levels fit in one byte.
_PACKED_LEVELS = 8


class Tree(NamedTuple):
    """A tree's node arrays, root first, with internal nodes grouped by depth in `levels`.

    A row goes to the second of a node's `children` if it fails the node's `test`; a leaf is its own
    child. `expected` is the mean output, in log-odds, of the training rows that reach the node.
    """

    test: np.ndarray
    children: np.ndarray
    expected: np.ndarray
    levels: list[np.ndarray]

    def upper_paths(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the split for each path at each upper level, and each path's end node.

        A path index has one bit per level, with the root's lowest. A set bit means a failed test.
        """
        level_splits, nodes = [], np.zeros(1, np.intp)
        for _ in self.levels[:_PACKED_LEVELS]:
            level_splits.append(self.test.take(nodes))
            nodes = self.children.take(nodes, axis=0).T.ravel()
        return level_splits, nodes


class TreeArrays(NamedTuple):
    """An ensemble's `trees` and their distinct split conditions, `vector[slot] <= threshold`."""

    slot: np.ndarray
    threshold: np.ndarray
    trees: list[Tree]
    upper_paths: list[tuple[list[np.ndarray], np.ndarray]]
    width: int

    def leaves(self, vectors: pa.Array) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree with the leaf index that each of the `vectors` reaches.

        The upper levels use bitsets to evaluate a split for 64 rows at once. Deeper levels look up
        each row's split result individually.
        """
        features = vectors.flatten().to_numpy().reshape(-1, self.width).T.copy()
        row_count = len(vectors)
        right_masks = np.zeros((len(self.slot), -(-row_count // 64) * 64), bool)
        for goes_right, slot, threshold in zip(
            right_masks, self.slot, self.threshold, strict=True
        ):
            np.greater(features[slot], threshold, out=goes_right[:row_count])
        right_bits = np.packbits(right_masks, axis=1).view(np.uint64)
        row_indices = np.arange(row_count)
        for tree, (level_splits, end_nodes) in zip(
            self.trees, self.upper_paths, strict=True
        ):
            nodes = end_nodes.take(
                _compute_path_indices(level_splits, right_bits)[:row_count]
            )
            for _ in tree.levels[len(level_splits) :]:
                goes_right = right_masks.take(
                    tree.test.take(nodes) * right_masks.shape[1] + row_indices
                )
                nodes = tree.children.take(2 * nodes + goes_right)
            yield tree, nodes


def _compute_path_indices(
    level_splits: list[np.ndarray], right_bits: np.ndarray
) -> np.ndarray:
    """Return each row's `Tree.upper_paths` index. `right_bits` has one bit per split and row."""
    path_masks = np.empty((2 ** len(level_splits), right_bits.shape[1]), np.uint64)
    path_masks[0] = ~np.uint64(0)
    path_indices = np.zeros(64 * right_bits.shape[1], np.uint8)
    for splits in level_splits:
        left = path_masks[: len(splits)]
        right = path_masks[len(splits) : 2 * len(splits)]
        right_bits.take(splits, 0, right, "clip")
        right &= left
        left ^= right
        path_indices += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8)
        ) * np.uint8(len(splits))
    return path_indices


def probability(ensemble: TreeArrays, vector: Column | str) -> Column:
    """Return the probability of label 1 for an array-typed `vector` column."""

    def predict_log_odds(vectors: pa.Array) -> pa.Array:
        total = np.zeros(len(vectors))
        for tree, leaves in ensemble.leaves(vectors):
            total += tree.expected.take(leaves)
        return pa.array(total)

    return 1 - 1 / (1 + exp(arrow_udf(predict_log_odds, "double")(vector)))


def extract_tree_arrays(
    classifier: GBTClassificationModel, spark: SparkSession
) -> TreeArrays:
    """Save the classifier and read back its trees, since only the saved format exposes nodes."""
    with short_lived_folder(spark) as folder:
        classifier.save(folder)
        return load_tree_arrays(classifier, spark, folder)


def load_tree_arrays(
    classifier: GBTClassificationModel, spark: SparkSession, folder: str
) -> TreeArrays:
    """Load the tree arrays of a classifier already saved in `folder`."""
    nodes_df = spark.read.parquet(f"{folder}/data").selectExpr(
        "treeID",
        "nodeData.*",
        "greatest(nodeData.split.featureIndex, 0) AS slot",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    )
    nodes_pdf = (
        nodes_df.drop("split", "impurityStats").toArrow().to_pandas().sort_values("id")
    )
    nodes_pdf["test"] = nodes_pdf.groupby(["slot", "threshold"]).ngroup()
    splits = nodes_pdf.drop_duplicates("test").sort_values("test")

    trees = []
    for weight, (_, nodes) in zip(
        classifier.treeWeights, nodes_pdf.groupby("treeID"), strict=True
    ):
        children = nodes[["leftChild", "rightChild"]].to_numpy(np.intp)
        is_internal = children[:, 0] >= 0
        level = np.zeros(1, np.intp)
        levels = []
        while len(level := level[is_internal[level]]):
            levels.append(level)
            level = children[level].ravel()
        # The ensemble's output is half the log-odds.
        expected = 2 * weight * nodes.prediction.to_numpy()
        row_counts = nodes.rawCount.to_numpy()
        for level in reversed(levels):
            child_ids = children[level]
            expected[level] = np.average(
                expected[child_ids], axis=1, weights=row_counts[child_ids]
            )
        children = np.where(
            is_internal[:, None], children, np.arange(len(nodes))[:, None]
        )
        trees.append(
            Tree(
                nodes.test.to_numpy(), np.ascontiguousarray(children), expected, levels
            )
        )
    slot = splits.slot.to_numpy()
    threshold = splits.threshold.to_numpy()
    upper_paths = [tree.upper_paths() for tree in trees]
    return TreeArrays(slot, threshold, trees, upper_paths, classifier.numFeatures)
