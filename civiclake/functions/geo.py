"""Parsing, validation, geometry and distance expressions for WGS 84 coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    concat,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    substring_index,
    when,
)

from civiclake.functions.text import DECIMAL_NUMBER

EARTH_RADIUS_M = 6_371_000.0
MAX_LATITUDE = 90.0
MAX_LONGITUDE = 180.0


def axis(text: Column, index: int, limit: float) -> Column:
    """Parse the comma-separated coordinate at ``index``; null if malformed or outside ``[-limit, limit]``."""
    token = substring_index(substring_index(text, ",", index + 1), ",", -1)
    coordinate = token.try_cast("double")
    return when(
        text.contains(",") & token.rlike(DECIMAL_NUMBER) & (F.abs(coordinate) <= limit),
        coordinate,
    )


def parse_position(
    text: Column, longitude_first: bool = False
) -> tuple[Column, Column]:
    """Parse latitude and longitude from a string such as ``"6.13,1.22"``. Each is validated independently."""
    return axis(text, int(longitude_first), MAX_LATITUDE), axis(
        text, int(not longitude_first), MAX_LONGITUDE
    )


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check whether both coordinates are within range. Never true for null or NaN."""
    return (F.abs(latitude) <= MAX_LATITUDE) & (F.abs(longitude) <= MAX_LONGITUDE)


def to_ewkt_point(latitude: Column, longitude: Column) -> Column:
    """Format a point as PostGIS-compatible extended well-known text (EWKT); null if either coordinate is null."""
    x = longitude.cast("string")
    y = latitude.cast("string")
    return concat(lit("SRID=4326;POINT("), x, lit(" "), y, lit(")"))


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(latitude_b - latitude_a) / 2), 2)
    lon_term = F.pow(sin(radians(longitude_b - longitude_a) / 2), 2)
    haversine = (
        lat_term + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lon_term
    )
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }


def to_grid_cell(cells_per_degree: Column | int) -> dict[str, Column]:
    """Return a row's ``cell_y`` and ``cell_x`` indices on a regular latitude/longitude grid."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }
