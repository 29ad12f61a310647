"""Coordinates and great-circle distances.

Positions are represented as 3D Cartesian points. Chord length increases monotonically with
great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

Point = dict[str, Column]


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether coordinates are in range and not the placeholder (0, 0); never null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def to_point(latitude: Column, longitude: Column) -> Point:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z`` columns, in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def vector_length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, (component * component for component in components)))


def surface_to_chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_surface_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return (
        2
        * EARTH_RADIUS_KM
        * asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
    )


def distance_km(point_a: Point, point_b: Point) -> Column:
    """Return the great-circle distance between two points."""
    return chord_to_surface_km(
        vector_length(point_a[axis] - point_b[axis] for axis in AXES)
    )
