"""Connected components by randomized contraction.

The method builds on Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each node merges into the node with the lowest random priority that it is known to be
connected to. This removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of iterations, each on a smaller graph than the last.

Each task resolves whole paths among its local edges, not just single edges. This doesn't change
the result, but avoids a long tail of iterations on an almost fully contracted graph.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.storage.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task holds in memory at once: one million edges by default.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node ID in their component.

    Args:
        edges: Pairs `a`, `b` of bigint node IDs. Self-loops and pairs with a null are ignored.

    Returns:
        `node` and `component`, for every node that has an edge.
    """
    roots = _find_roots(_normalize_edges(edges), seed=0)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["root"]).select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return materialize(
        valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return a materialized mapping from each `node` to a `root` unique to its component."""
    merges = LookupTable(_merge_targets(edges, seed), ["node"])
    contracted = edges
    for endpoint in ("a", "b"):
        merged = merges.join_to(contracted.withColumnRenamed(endpoint, "node"))
        contracted = merged.drop("node").withColumnRenamed("target", endpoint)
    contracted = _normalize_edges(contracted)
    if contracted.isEmpty():
        return merges.rows.withColumnRenamed("target", "root")

    target_roots = _find_roots(contracted, seed + 1).withColumnRenamed("node", "target")
    resolved = lookup_join(merges.rows, target_roots, ["target"])
    return materialize(
        resolved.select("node", coalesce("root", "target").alias("root"))
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    ranked = edges.select(
        "a", "b", get_priority("a").alias("of_a"), get_priority("b").alias("of_b")
    )
    candidates = ranked.mapInArrow(_local_merge_targets, "node bigint, target bigint")
    return candidates.groupBy("node").agg(
        min_by("target", get_priority("target")).alias("target")
    )


def _local_merge_targets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable within each chunk of edges."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # Index the nodes by priority, so the lowest index in a component is its merge target.
        _, first_indices, endpoints = np.unique(
            np.r_[priority_a, priority_b], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.RecordBatch.from_pydict({"node": nodes, "target": nodes[parent]})
