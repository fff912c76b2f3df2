"""Convert array-based trees to an MLlib model for scoring, feature importances and persistence."""

import json
import math
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.storage.scratch import short_lived_folder

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class TreeNodes(NamedTuple):
    """A tree's nodes as parallel arrays. Parents precede their `children`, which are -1 for a leaf.

    A row goes to the left child if `vector[slot] <= threshold`. `rows` is the node's training row
    count, `prediction` its mean residual and `gain` the variance reduction from its split.
    """

    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    prediction: np.ndarray
    rows: np.ndarray
    gain: np.ndarray


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[TreeNodes],
    weights: Sequence[float],
    num_slots: int,
) -> GBTClassificationModel:
    """Build an MLlib model from `trees` and the parameters of `estimator`.

    MLlib only accepts prebuilt nodes through its persistence format, so the model is written to a
    temporary directory and loaded back.
    """

    def build_metadata_json(
        class_name: str, params: dict, **extra_metadata: int
    ) -> str:
        provenance = {
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
        }
        param_metadata = {
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **provenance,
                **param_metadata,
                **extra_metadata,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_slots,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata_json("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_node_records(tree)
    ]
    with short_lived_folder(spark) as temp_dir:
        create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{temp_dir}/metadata")
        trees_df = create_small_dataframe(
            spark, tree_rows, "_1 int, _2 string, _3 double"
        )
        trees_df.write.parquet(f"{temp_dir}/treesMetadata")
        create_small_dataframe(spark, node_rows, _NODES_SCHEMA).write.parquet(
            f"{temp_dir}/data"
        )
        return GBTClassificationModel.load(temp_dir)


def _to_node_records(tree: TreeNodes) -> Iterator[tuple]:
    """Yield each node as a `nodeData` record of `_NODES_SCHEMA`.

    Impurity is set to NaN because neither scoring nor feature importances use it.
    """
    nodes = zip(*[values.tolist() for values in tree], strict=True)
    for node_id, (slot, threshold, children, prediction, row_count, gain) in enumerate(
        nodes
    ):
        impurity_stats = [float(row_count), row_count * prediction, math.nan]
        gain, split = (
            (-1.0, (-1, [], -1)) if children[0] < 0 else (gain, (slot, [threshold], -1))
        )
        yield node_id, prediction, math.nan, impurity_stats, row_count, gain, *children, split
