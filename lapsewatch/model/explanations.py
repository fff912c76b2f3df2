"""Explain predictions as per-feature contributions to the log-odds of cancellation.

Each tree node has an expected output: the mean over the training rows that reach it. At each step
of a row's decision path, the change in that mean is attributed to the parent's split feature.
Summed over all trees, these contributions and the base value equal the model's output.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, arrow_udf, col, lit, struct

from lapsewatch.model.training import ChurnModel
from lapsewatch.model.tree_arrays import Tree

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def explain(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Add the `base` log-odds and a `contributions` struct with one field per feature.

    A missing-value indicator's contribution is attributed to its numeric feature.
    `factor_principal` is the feature that adds the most risk, with ties broken by name.
    """
    ensemble = model.trees
    features = model.encoder.features
    split_features = np.array([features.index(name) for name in model.encoder.slots])[
        ensemble.slot
    ]

    def compute_contributions(vectors: pa.Array) -> pa.Array:
        contributions = np.zeros((len(vectors), len(features)))
        buffer = np.empty_like(contributions)
        for tree, leaves in ensemble.leaves(vectors):
            contributions += _compute_path_contributions(
                tree, split_features, len(features)
            ).take(leaves, 0, buffer, "clip")
        return pa.StructArray.from_arrays(list(contributions.T), features)

    return_schema = ", ".join(f"`{name}` double" for name in features)
    contributions_col = arrow_udf(compute_contributions, return_schema)("vector")
    sort_keys = [
        struct((-col("contributions")[name]).alias("order"), lit(name).alias("name"))
        for name in features
    ]
    return (
        model.encoder.with_array(df)
        .withColumn(
            "base", lit(float(sum(tree.expected[0] for tree in ensemble.trees)))
        )
        .withColumn("contributions", contributions_col)
        .withColumn("factor_principal", array_min(array(*sort_keys))["name"])
        .drop("vector")
    )


def _compute_path_contributions(
    tree: Tree, split_features: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's cumulative contribution along the path from the root to each node.

    `split_features` maps each split to its feature index.
    """
    contributions = np.zeros((len(tree.test), num_features))
    for level in tree.levels:
        parents = level[:, None]
        children = tree.children[level]
        deltas = tree.expected[children] - tree.expected[parents]
        contributions[children] = contributions[parents]
        contributions[children, split_features[tree.test[parents]]] += deltas
    return contributions
