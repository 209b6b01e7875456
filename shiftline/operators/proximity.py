"""Exact fixed-radius neighbour search over geographic points, without a cross join.

Points are indexed in a 3D grid, which has no discontinuity at the poles or the antimeridian.
When cells are dense, points are joined to sub-cells instead of individual points. Sub-cells fully
within the radius count as one neighbour, those outside it are pruned, and the rest are refined.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
)

from shiftline.functions.geo import (
    EARTH_RADIUS_MILES,
    great_circle_miles,
    position_miles,
)
from shiftline.operators.stacking import union_all

LEAF_POINTS = 64

_AXES = ("x", "y", "z")
_POINT = ("point.latitude", "point.longitude")
_NEIGHBOUR = ("neighbour.latitude", "neighbour.longitude")
_SUBCELLS_PER_EDGE = 4
_ROUNDING_MILES = 1e-9
_SMALLEST_EDGE_MILES = 1e-7


def find_neighbours_within(
    points: DataFrame, radius_miles: float, leaf_points: int = LEAF_POINTS
) -> DataFrame:
    """Return (point, neighbour, weight) for the neighbours within ``radius_miles`` of each point.

    ``points`` has the columns ``point`` (a struct of latitude and longitude) and ``weight``.
    A point's rows sum to the weight of all points at most ``radius_miles`` away, including itself.
    One row may represent several nearby points, in which case ``neighbour`` is their minimum.
    The result has the same connected components as the graph of all pairs within the radius.
    """
    chord = 2 * EARTH_RADIUS_MILES * math.sin(radius_miles / (2 * EARTH_RADIUS_MILES))
    points_xyz = points.withColumns(position_miles(_POINT))
    probes = _explode_neighbour_cells(points_xyz.drop("weight"), radius_miles)
    matches, cell_size = [], radius_miles
    while (
        cell_size > _SMALLEST_EDGE_MILES
        and _max_points_per_cell(points_xyz, cell_size) > leaf_points
    ):
        candidates = probes.join(_aggregate_subcells(points_xyz, cell_size), "cell")
        fully_within = _max_distance_to_box() < chord - _ROUNDING_MILES
        partly_within = ~fully_within & (
            _min_distance_to_box() <= chord + _ROUNDING_MILES
        )
        matches.append(candidates.filter(fully_within))
        probes = candidates.filter(partly_within).selectExpr(
            "point", *_AXES, "subcell AS cell"
        )
        cell_size /= _SUBCELLS_PER_EDGE
    leaves = points_xyz.select(
        col("point").alias("neighbour"), "weight", _grid_cell(cell_size).alias("cell")
    )
    matches.append(
        probes.join(leaves, "cell").filter(
            great_circle_miles(_POINT, _NEIGHBOUR) <= radius_miles
        )
    )
    return union_all(*(df.select("point", "neighbour", "weight") for df in matches))


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES))


def _explode_neighbour_cells(points_xyz: DataFrame, cell_size: float) -> DataFrame:
    """Explode each point into one row for its own ``cell`` and each of the 26 adjacent cells."""
    for axis in _AXES:
        index = floor(col(axis) / cell_size)
        points_xyz = points_xyz.withColumn(
            f"cell_{axis}", explode(sequence(index - 1, index + 1))
        )
    cell = "struct(cell_x AS x, cell_y AS y, cell_z AS z) AS cell"
    return points_xyz.selectExpr("point", *_AXES, cell)


def _max_points_per_cell(points_xyz: DataFrame, cell_size: float) -> int:
    return (
        points_xyz.groupBy(_grid_cell(cell_size)).count().agg(F.max("count")).first()[0]
        or 0
    )


def _aggregate_subcells(points_xyz: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty sub-cell's parent cell, minimum point, total weight and bounding box."""
    bbox = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    ]
    return points_xyz.groupBy(
        _grid_cell(cell_size).alias("cell"),
        _grid_cell(cell_size / _SUBCELLS_PER_EDGE).alias("subcell"),
    ).agg(F.min("point").alias("neighbour"), F.sum("weight").alias("weight"), *bbox)


def _offsets_from_box() -> list[tuple[Column, Column]]:
    """Return the point's signed distances below and above the bounding box on each axis."""
    return [(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}")) for a in _AXES]


def _min_distance_to_box() -> Column:
    return _euclidean_norm(
        greatest(below, above, lit(0.0)) for below, above in _offsets_from_box()
    )


def _max_distance_to_box() -> Column:
    return _euclidean_norm(
        greatest(F.abs(below), F.abs(above)) for below, above in _offsets_from_box()
    )


def _euclidean_norm(vector: Iterable[Column]) -> Column:
    return sqrt(sum(component**2 for component in vector))
