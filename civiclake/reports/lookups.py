"""Lookups of served requests by time range, label, bounding box or radius.

Spark has no indexes, so lookups use partitioned, sorted copies of the table. Partition pruning limits
the scan to a few directories, and Parquet statistics allow row groups within them to be skipped.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    rint,
    when,
    year,
)

from civiclake.functions.geo import EARTH_RADIUS_M, distance_m, is_valid_position
from civiclake.functions.temporal import utc_literal
from civiclake.schemas import SERVED_SCHEMA, SERVED_COLUMNS
from civiclake.sources import filesystem
from civiclake.sources.partitioned import read_partitioned, overwrite_table
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import read_table

STRIPS_PER_DEGREE = 100


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


class Circle(NamedTuple):
    """A centre in degrees and a radius in metres."""

    latitude: float
    longitude: float
    metres: float


class LookupFilter(NamedTuple):
    """Request filters, combined with AND. Filters set to ``None`` are skipped."""

    period: tuple[datetime, datetime] | None = None
    box: BoundingBox | None = None
    circle: Circle | None = None
    statuses: Sequence[str] | None = None
    categories: Sequence[str] | None = None


def filter_by_period(
    requests_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return requests created between ``start`` (inclusive) and ``end`` (exclusive)."""
    timestamp = col("request_timestamp")
    return requests_df.filter(
        (timestamp >= utc_literal(start)) & (timestamp < utc_literal(end))
    )


def filter_by_labels(
    requests_df: DataFrame,
    statuses: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return requests matching one of ``statuses`` and one of ``categories``. Pass ``None`` to skip a filter."""
    for column, labels in (("status", statuses), ("category", categories)):
        if labels is not None:
            requests_df = requests_df.filter(col(column).isin(list(labels)))
    return requests_df


def filter_by_bbox(requests_df: DataFrame, box: BoundingBox) -> DataFrame:
    """Return requests inside a bounding box."""
    latitude = col("latitude")
    longitude = col("longitude")
    return requests_df.filter(
        latitude.between(box.south, box.north) & longitude.between(box.west, box.east)
    )


def filter_by_radius(
    requests_df: DataFrame, latitude: float, longitude: float, radius_m: float
) -> DataFrame:
    """Return requests within ``radius_m`` metres of a point, adding a ``distance_m`` column.

    Prefilter on the circle's bounding box, since that predicate can be pushed down to the scan.
    """
    distance = distance_m(
        lit(latitude), lit(longitude), col("latitude"), col("longitude")
    )
    candidates_df = filter_by_bbox(
        requests_df, _bounding_box(latitude, longitude, radius_m)
    ).filter(is_valid_position())
    return candidates_df.withColumn("distance_m", distance).filter(
        col("distance_m") <= radius_m
    )


def _bounding_box(latitude: float, longitude: float, radius_m: float) -> BoundingBox:
    """Return a circle's bounding box, padded by 1 m. Span all longitudes if it covers a pole or the antimeridian."""
    angular_radius = (radius_m + 1) / EARTH_RADIUS_M
    south = latitude - math.degrees(angular_radius)
    north = latitude + math.degrees(angular_radius)
    if south > -90 and north < 90:
        longitude_delta = math.degrees(
            math.asin(math.sin(angular_radius) / math.cos(math.radians(latitude)))
        )
        if abs(longitude) + longitude_delta <= 180:
            return BoundingBox(
                longitude - longitude_delta, south, longitude + longitude_delta, north
            )
    return BoundingBox(-180.0, south, 180.0, north)


def _write_sorted(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
) -> None:
    """Write sorted files that each cover their own range of ``sort_cols``. Adding ``id`` splits skewed keys."""
    sorted_df = df.repartitionByRange(
        *partition_cols, *sort_cols, "id"
    ).sortWithinPartitions(*partition_cols, *sort_cols)
    overwrite_table(sorted_df, path, partition_cols)


def _month_key(timestamp: Column) -> Column:
    return year(timestamp) * 100 + month(timestamp)


def write_partitioned_by_month(served_df: DataFrame, path: str) -> None:
    """Write a copy of the table partitioned by month and sorted by request timestamp."""
    with_month_df = served_df.withColumn("month", _month_key(col("request_timestamp")))
    _write_sorted(with_month_df, path, ["month"], ["request_timestamp"])


def read_period(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Apply ``filter_by_period``, with partition pruning, to a table written by ``write_partitioned_by_month``."""
    table_df = read_partitioned(spark, path, f"{SERVED_SCHEMA}, month int")
    pruned_df = table_df.filter(
        col("month").between(
            _month_key(utc_literal(start)), _month_key(utc_literal(end))
        )
    )
    return filter_by_period(pruned_df, start, end).drop("month")


def _tile_index(degrees: Column) -> Column:
    """Floor a coordinate to its one-degree tile index. Null, NaN and values beyond +/-181 map to the outermost tiles."""
    return floor(least(greatest(degrees, lit(-181.0)), lit(181.0))).cast("int")


def write_partitioned_by_tile(served_df: DataFrame, path: str) -> None:
    """Write a copy of the table partitioned by one-degree tile and sorted by latitude strip, then longitude."""
    tiled_df = served_df.withColumns(
        {
            "tile_y": _tile_index(col("latitude")),
            "tile_x": _tile_index(col("longitude")),
        }
    )
    latitude_strip = rint(col("latitude") * STRIPS_PER_DEGREE)
    _write_sorted(tiled_df, path, ["tile_y", "tile_x"], [latitude_strip, "longitude"])


def read_bbox(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    """Apply ``filter_by_bbox``, with partition pruning, to a table written by ``write_partitioned_by_tile``."""
    west, south, east, north = (_tile_index(lit(float(bound))) for bound in box)
    table_df = read_partitioned(spark, path, f"{SERVED_SCHEMA}, tile_y int, tile_x int")
    pruned_df = table_df.filter(
        col("tile_y").between(south, north) & col("tile_x").between(west, east)
    )
    return filter_by_bbox(pruned_df, box).drop("tile_y", "tile_x")


def fetch_requests(
    spark: SparkSession, by_month_path: str, by_tile_path: str, lookup: LookupFilter
) -> DataFrame:
    """Return requests matching a ``LookupFilter``, using the tiled copy for spatial filters, else the monthly copy."""
    box = lookup.box or (lookup.circle and _bounding_box(*lookup.circle))
    path = by_tile_path if box else by_month_path
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(
            f"No copy of the serving table has been laid out at {path}"
        )
    if box:
        df = read_bbox(spark, path, box)
        df = filter_by_period(df, *lookup.period) if lookup.period else df
    else:
        df = (
            read_period(spark, path, *lookup.period)
            if lookup.period
            else read_partitioned(spark, path, SERVED_SCHEMA)
        )
    df = filter_by_labels(df, lookup.statuses, lookup.categories)
    return filter_by_radius(df, *lookup.circle) if lookup.circle else df


def lookup_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 1),
    end: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Write a month-partitioned copy of the serving table and query it by time range."""
    path = f"{make_scratch_dir(spark, 'lookup')}/by_time"
    write_partitioned_by_month(read_table(spark, data_dir, "served_requests"), path)
    return read_period(spark, path, start, end)


def lookup_bbox(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox = BoundingBox(1.22, 6.17, 1.28, 6.23),
) -> DataFrame:
    """Write a tile-partitioned copy of the serving table and query it by bounding box."""
    path = f"{make_scratch_dir(spark, 'lookup')}/by_place"
    write_partitioned_by_tile(read_table(spark, data_dir, "served_requests"), path)
    return read_bbox(spark, path, box)


def lookup_labels(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = ("open", "ouvert"),
    categories: Sequence[str] = ("lighting", "éclairage"),
) -> DataFrame:
    """Look up served requests by status, by category and by both, tagging each result with its ``lookup_name``."""
    has_status = col("status").isin(list(statuses))
    has_category = col("category").isin(list(categories))
    conditions = {
        "status": has_status,
        "category": has_category,
        "both": has_status & has_category,
    }
    lookup_name = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    matched_df = read_table(spark, data_dir, "served_requests").filter(
        has_status | has_category
    )
    return matched_df.select(lookup_name.alias("lookup_name"), *SERVED_COLUMNS).filter(
        "lookup_name IS NOT NULL"
    )


def lookup_radius(
    spark: SparkSession,
    data_dir: str,
    latitude: float = 6.2,
    longitude: float = 1.25,
    radius_m: float = 3000.0,
) -> DataFrame:
    """Return served requests within ``radius_m`` metres of a point."""
    matched_df = filter_by_radius(
        read_table(spark, data_dir, "served_requests"), latitude, longitude, radius_m
    )
    return matched_df.select(
        "id", "request_id", "category", "status", "latitude", "longitude", "distance_m"
    )
