"""Aggregate points within a great-circle distance using a spatial grid join.

The grid is a 3D grid of cubes, so the poles and the antimeridian need no special handling. Each
cell is as wide as the search diameter, so a search area overlaps at most eight cells.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, explode, floor, radians, sin, struct

from lapsewatch.operators.joins import lookup_join
from lapsewatch.storage.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000
COORDINATE_COLUMNS = ["latitud", "longitud"]

_AXES = ("x", "y", "z")


def sum_within_radius(
    centres: DataFrame,
    points: DataFrame,
    value_cols: Sequence[str],
    radius_metres: float,
) -> DataFrame:
    """Sum `value_cols` over the `points` within the radius of each distinct location in `centres`.

    Locations with no points in range are omitted. Both sides are first reduced to one row per
    `COORDINATE_COLUMNS` value, so distances are computed once for an address shared by many rows.
    """
    chord_length = 2 * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    # Slightly wider than the diameter, so rounding can't move a point outside the searched cells.
    cell_size = 2.001 * chord_length

    sums = [F.sum(name).alias(name) for name in value_cols]
    location_totals = _with_cartesian_coordinates(
        points.dropna(subset=COORDINATE_COLUMNS).groupBy(COORDINATE_COLUMNS).agg(*sums)
    )
    point_cell = array(*[floor(col(axis) / cell_size) for axis in _AXES]).alias("cube")
    indexed_points = location_totals.select(
        point_cell, struct(*_AXES).alias("point"), *value_cols
    )

    min_cell = [floor(col(axis) / cell_size - 0.5) for axis in _AXES]
    search_cells = [
        array(*map(Column.__add__, min_cell, offsets))
        for offsets in product((0, 1), repeat=3)
    ]
    queries = _with_cartesian_coordinates(
        materialize(centres.select(COORDINATE_COLUMNS).dropna().distinct())
    )
    pairs = lookup_join(
        queries.withColumn("cube", explode(array(*search_cells))),
        indexed_points,
        ["cube"],
        "inner",
    )
    squared_distance = sum((col(axis) - col("point")[axis]) ** 2 for axis in _AXES)
    return (
        pairs.filter(squared_distance <= chord_length**2)
        .groupBy(COORDINATE_COLUMNS)
        .agg(*sums)
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add each location's Cartesian coordinates on the unit sphere."""
    lat, lon = map(radians, COORDINATE_COLUMNS)
    coordinates = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return df.withColumns(dict(zip(_AXES, coordinates)))
