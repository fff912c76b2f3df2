"""Approximate nearest-neighbour self-join on real vectors by Euclidean distance.

Points are partitioned into k-means cells, and each point is compared with the points in its
nearest cells. The number of cells to probe depends on the data, so it is calibrated to the target
recall using a brute-force search for the exact neighbours of a sample.
"""

import logging
import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.sampling import random_draw
from lapsewatch.storage.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger(__name__)

# Maximum k-means training sample size, which bounds the data collected and broadcast.
MAX_FITTED_POINTS = 262_144
# Number of points sampled to measure recall.
RECALL_SAMPLE_SIZE = 1_000
# A cell with more candidates or queries than this is split into tiles.
TILE_POINTS = 50_000
# Approximate limit on coordinates per tile side, so high-dimensional vectors get smaller tiles.
TILE_COORDINATES = 1 << 20

_POINTS_PER_CENTROID = 32
_KMEANS_ITERATIONS = 8
_MAX_BLOCK_ELEMENTS = 1 << 18
_MATCHES_SCHEMA = "asker bigint, id bigint, distance double"


class Neighbours(NamedTuple):
    """Nearest-neighbour results and search statistics.

    `rows` holds the ids of the `neighbours` of each `id`, nearest first. `recall` is the fraction
    of the sample's exact neighbours found by searching the nearest `probes` of all `cells`.
    """

    rows: DataFrame
    recall: float
    probes: int
    cells: int


def nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.97, seed: int = 0
) -> Neighbours:
    """Find each point's `k` nearest neighbours, excluding itself, independently of row order.

    Args:
        points: A materialized table of more than `k` rows, with a unique bigint `id` and a `vector`
            of finite doubles. Duplicate vectors are each other's neighbours, lowest ids first.
        k: Number of neighbours per point.
        recall: Target fraction of exact neighbours to find; 1 doesn't make the join exact.
        seed: Random seed for the k-means training sample and the recall sample.
    """
    # Among duplicate vectors, only the first k + 1 can be neighbours, and one query covers all.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    ranked = points.select("id", "vector", duplicate_rank.alias("copy"))
    candidates = materialize(ranked.filter(col("copy") <= k + 1))
    queries = candidates.filter("copy = 1")

    sample_size = min(
        _POINTS_PER_CENTROID * math.isqrt(queries.count()), MAX_FITTED_POINTS
    )
    training_sample = _sample_vectors(queries, sample_size, seed)
    centroids = points.sparkSession.sparkContext.broadcast(
        _fit_centroids(training_sample, k + 1)
    )
    required_probes = _probes_needed(
        candidates, _sample_vectors(points, RECALL_SAMPLE_SIZE, seed + 1), centroids, k
    )
    num_probes = int(required_probes[math.ceil(recall * len(required_probes)) - 1])

    tile_size = min(TILE_POINTS, math.ceil(TILE_COORDINATES / training_sample.shape[1]))
    assignments = _assign_to_cells(queries, centroids, num_probes), _assign_to_cells(
        candidates, centroids, 1
    )
    matches = _matches(*assignments, k + 1, tile_size)
    nearest_ids = sort_array(collect_list(struct("distance", "id")))["id"]
    by_query = _keep_nearest_matches(matches, k + 1).groupBy(col("asker").alias("id"))
    query_results = by_query.agg(nearest_ids.alias("around"))
    neighbour_ids = F.slice(array_remove("around", col("id")), 1, k).alias("neighbours")
    joined = lookup_join(
        points,
        queries.join(query_results, "id").select("vector", "around"),
        ["vector"],
        "inner",
    )
    measured_recall = float((required_probes <= num_probes).mean())
    result = Neighbours(
        joined.select("id", neighbour_ids),
        measured_recall,
        num_probes,
        len(centroids.value),
    )
    log.info("neighbour recall %.3f with %d of %d cells probed", *result[1:])
    return result


def _sample_vectors(points: DataFrame, size: int, seed: int) -> np.ndarray:
    """Collect the vectors of `size` random points, or of all points if there are fewer."""
    row_hash = random_draw(["id"], seed)
    # Prefilter to about twice the sample size, so that each task doesn't emit `size` rows.
    prefiltered = points.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * size + 64) / points.count()
    )
    return _to_matrix(
        prefiltered.orderBy(row_hash).limit(size).select("vector").toArrow()["vector"]
    )


def _fit_centroids(sample: np.ndarray, min_cluster_size: int) -> np.ndarray:
    """Run Lloyd's k-means and drop undersized clusters, keeping the largest if none qualify."""
    centroids = sample[: max(len(sample) // _POINTS_PER_CENTROID, 1)]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(
            _nearest_indices(sample, centroids, 1)[:, 0], return_inverse=True
        )
        sums = np.column_stack([np.bincount(labels, axis) for axis in sample.T])
        centroids = sums / np.bincount(labels)[:, None]
    sizes = np.bincount(
        _nearest_indices(sample, centroids, 1)[:, 0], minlength=len(centroids)
    )
    return centroids[sizes >= min(min_cluster_size, sizes.max())]


def _probes_needed(
    candidates: DataFrame, query_vectors: np.ndarray, centroids: Broadcast, k: int
) -> np.ndarray:
    """Return the sorted probe counts needed to find each exact neighbour of `query_vectors`."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_distances = np.vstack(
            list(_shifted_squared_distances(query_vectors, centroids.value))
        )
        cell_ranks = cell_distances.argsort(axis=1).argsort(axis=1) + 1
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            query_idx, match_idx, distances = _pairs(query_vectors, vectors, k + 1)
            required_probes = cell_ranks[
                query_idx,
                _nearest_indices(vectors[match_idx], centroids.value, 1)[:, 0],
            ]
            columns = [
                query_idx,
                batch["id"].take(match_idx),
                distances,
                required_probes,
            ]
            yield pa.record_batch(columns, ["asker", "id", "distance", "needed"])

    matches = candidates.mapInArrow(search_batches, f"{_MATCHES_SCHEMA}, needed bigint")
    # Skip the nearest match, which is the query point itself or a duplicate.
    exact_neighbours = _keep_nearest_matches(matches, k + 1).filter("place > 1")
    return np.sort(exact_neighbours.select("needed").toArrow()["needed"].to_numpy())


def _assign_to_cells(points: DataFrame, centroids: Broadcast, count: int) -> DataFrame:
    """Assign each point to its `count` nearest cells, with one row per assignment."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _nearest_indices(
                _to_matrix(batch["vector"]), centroids.value, count
            ).ravel()
            offsets = pa.array(range(0, len(cells) + 1, count), pa.int32())
            yield batch.append_column("cells", pa.ListArray.from_arrays(offsets, cells))

    schema = "id bigint, vector array<double>, cells array<bigint>"
    assigned = materialize(
        points.select("id", "vector").mapInArrow(assign_batches, schema)
    )
    return assigned.select("id", "vector", explode("cells").alias("cell"))


def _matches(
    queries: DataFrame, candidates: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Find each query's `count` nearest candidates in every tile of the cells it probes."""

    def count_tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias(name))

    tile_counts = LookupTable(
        count_tiles(queries, "across").join(count_tiles(candidates, "down"), "cell"),
        ["cell"],
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        salted = tile_counts.join_to(df, "inner").withColumn(
            salt_col, pmod(xxhash64("id"), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.groupBy("cell", "across", "down")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        if len(query_table) and len(candidate_table):
            matrices = _to_matrix(query_table["vector"]), _to_matrix(
                candidate_table["vector"]
            )
            query_idx, match_idx, distances = _pairs(*matrices, count)
        else:
            query_idx = np.zeros(0, int)
            match_idx = np.zeros(0, int)
            distances = np.zeros(0)
        columns = [
            query_table["id"].take(query_idx),
            candidate_table["id"].take(match_idx),
            distances,
        ]
        return pa.table(columns, ["asker", "id", "distance"])

    cogrouped = group_by_tile(queries, "across", "down").cogroup(
        group_by_tile(candidates, "down", "across")
    )
    return cogrouped.applyInArrow(search_tile, _MATCHES_SCHEMA)


def _keep_nearest_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("asker").orderBy("distance", "id"))
    return matches.withColumn("place", rank).filter(col("place") <= count)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _shifted_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of squared distances minus each query's squared norm; ranking is unaffected."""
    squared_norms = np.square(candidates).sum(axis=1)
    for block in _blocks(queries, max(candidates.shape)):
        yield squared_norms - 2 * block @ candidates.T


def _blocks(rows: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        rows, math.ceil(len(rows) * elements_per_row / _MAX_BLOCK_ELEMENTS)
    )


def _nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the unsorted row indices of each query's `count` nearest `candidates`."""
    count = min(count, len(candidates))
    nearest = [
        distances.argpartition(count - 1, axis=1)[:, :count].copy()
        for distances in _shifted_squared_distances(queries, candidates)
    ]
    return np.vstack(nearest)


def _pairs(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return `_nearest_indices` as query and match index arrays, with exact squared distances."""
    match_idx = _nearest_indices(queries, candidates, count)
    query_idx = np.repeat(np.arange(len(queries)), match_idx.shape[1])
    blocks = zip(
        *[
            _blocks(indices, queries.shape[1])
            for indices in (query_idx, match_idx.ravel())
        ]
    )
    distances = [np.square(queries[i] - candidates[j]).sum(axis=1) for i, j in blocks]
    return query_idx, match_idx.ravel(), np.concatenate(distances)
