"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from shiftline.functions.columns import ColumnOrName

EARTH_RADIUS_MILES = 3958.8

# Latitude and longitude in degrees.
Point = tuple[ColumnOrName, ColumnOrName]


def great_circle_miles(origin: Point, destination: Point) -> Column:
    """Return the haversine distance between two points; exactly 0 for identical points.

    A null coordinate yields null, and a non-finite coordinate yields NaN.
    """
    from_lat, from_lon, to_lat, to_lon = map(radians, (*origin, *destination))
    lat_term = sin((to_lat - from_lat) / 2) ** 2
    lon_term = sin((to_lon - from_lon) / 2) ** 2
    haversine = lat_term + cos(from_lat) * cos(to_lat) * lon_term
    half_angle = atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    return half_angle * (2 * EARTH_RADIUS_MILES)


def position_miles(point: Point) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in miles."""
    latitude, longitude = map(radians, point)
    axis_distance = cos(latitude) * EARTH_RADIUS_MILES
    return {
        "x": axis_distance * cos(longitude),
        "y": axis_distance * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_MILES,
    }
