"""Geospatial expressions on the ``latitude`` and ``longitude`` columns, assuming a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from stationlake.functions.common import total

EARTH_RADIUS_KM = 6371.0
AXES = range(3)


def has_valid_coordinates() -> Column:
    """Return whether latitude and longitude are in range. Never null, so it is safe to negate."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return coalesce(in_range, lit(False))


def cartesian_point() -> Column:
    """Return the row's position as Earth-centred Cartesian coordinates ``[x, y, z]`` in kilometres.

    Euclidean distance ranks pairs of points in the same order as great-circle distance, with no special cases at
    the poles or the antimeridian. Equivalent coordinates for one location map to the same point.
    """
    latitude = radians("latitude")
    longitude = radians(
        when(F.abs("latitude") == 90, 0.0)
        .when(col("longitude") == 180, -180.0)
        .otherwise(col("longitude"))
    )
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return array(
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean (chord) distance in kilometres between two :func:`cartesian_point` values."""
    return sqrt(total((a[axis] - b[axis]) ** 2 for axis in AXES))


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cell(degrees: int) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the row's grid cell.

    The north pole belongs to the top row of cells, and longitude 180 is treated as -180.
    """
    cell_lat = least(floor(col("latitude") / degrees), lit(math.ceil(90 / degrees) - 1))
    cell_lon = floor(
        when(col("longitude") == 180, -180.0).otherwise(col("longitude")) / degrees
    )
    return [
        (cell_lat * degrees).cast("int").alias("cell_lat"),
        (cell_lon * degrees).cast("int").alias("cell_lon"),
    ]
