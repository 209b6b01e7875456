"""Find contiguous areas of high pickup density as candidates for taxi stands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shiftline.operators.graphs import connected_components
from shiftline.operators.ordered import with_position
from shiftline.operators.proximity import find_neighbours_within
from shiftline.schemas import PICKUP_COORDINATES
from shiftline.sources.scratch import materialize

RADIUS_MILES = 0.5
DENSITY_DENOMINATOR = 200


def find_hotspots(
    trips: DataFrame,
    radius_miles: float = RADIUS_MILES,
    density_denominator: int = DENSITY_DENOMINATOR,
) -> DataFrame:
    """Return each pickup point with its nearby pickup count and, if dense, its hotspot number.

    A point is dense if at least ``1 / density_denominator`` of all pickups lie within
    ``radius_miles`` of it. A hotspot is a connected component of dense points linked within that
    radius. Hotspots are numbered in order of their minimum (latitude, longitude) point.
    """
    points = materialize(_pickup_points(trips))
    total_pickups = points.agg(F.sum("weight")).first()[0] or 0
    nearby_counts = (
        find_neighbours_within(points, radius_miles)
        .groupBy("point")
        .agg(F.sum("weight").alias("nearby"))
    )
    densities = materialize(points.join(nearby_counts, "point"))

    is_dense = col("nearby") * density_denominator >= total_pickups
    edges = find_neighbours_within(densities.filter(is_dense), radius_miles)
    components = connected_components(edges.selectExpr("point AS a", "neighbour AS b"))
    clustered = densities.join(components.toDF("point", "least_point"), "point", "left")
    clustered = clustered.withColumn("least_point", coalesce("least_point", "point"))
    roots = (
        clustered.filter(is_dense).filter("least_point = point").select("least_point")
    )
    numbered_roots = with_position(roots, ["least_point"], "place")
    return clustered.join(numbered_roots, "least_point", "left").selectExpr(
        "point.*",
        "weight AS pickups",
        "nearby AS nearby_pickups",
        "int(place + 1) AS hotspot_no",
    )


def _pickup_points(trips: DataFrame) -> DataFrame:
    """Return each distinct, valid pickup ``point`` with its pickup count as ``weight``."""
    return (
        trips.select(*PICKUP_COORDINATES)
        .toDF("latitude", "longitude")
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy("latitude", "longitude")
        .count()
        .selectExpr("struct(latitude, longitude) AS point", "count AS weight")
    )
