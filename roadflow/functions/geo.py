"""Geospatial expressions for coordinates, distances and grids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    radians,
    sin,
    sqrt,
)

from roadflow.functions.numeric import clamp

EARTH_RADIUS_M = 6_371_000.0

POSITION = ("latitude", "longitude")


def is_latitude(degrees: Column) -> Column:
    return degrees.between(-90, 90)


def is_longitude(degrees: Column) -> Column:
    return degrees.between(-180, 180)


def has_valid_position() -> Column:
    """Check that a row's coordinates are in range and not (0, 0), which GPS receivers report without a fix."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        is_latitude(latitude)
        & is_longitude(longitude)
        & ((latitude != 0) | (longitude != 0))
    )


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    return floor(degrees * cells_per_degree).cast("int")


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle distance in meters, using the haversine formula."""
    lat_term = sin(radians(latitude_b - latitude_a) / 2)
    lon_term = sin(radians(longitude_b - longitude_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamp(haversine, 0.0, 1.0)))


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centered x, y, z in meters, which avoids edge cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_M * cos(lat_rad)
    return [
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    ]


def to_lat_lon(x: Column, y: Column, z: Column) -> list[Column]:
    """Convert ``to_cartesian`` coordinates back to latitude and longitude. The point need not be on the surface."""
    return [F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))]
