"""Compact zones for maintenance crews, computed by running k-means on all communes in parallel.

Running Lloyd's algorithm over the full data would take dozens of passes, and running it per commune
in one task would fail on a large commune. Each pass therefore aggregates a commune into a summary of
bounded size, which a single task can iterate on locally. The summary holds the centroids of grid cells,
split along the current zone boundaries. A commune has converged when a pass leaves its centres
unchanged, usually on the second or third pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    floor,
    log1p,
    rint,
    sign,
    struct,
    transform,
)

from civiclake.operators.latest import most_frequent, get_geolocated_requests
from civiclake.operators.skew import lookup_join
from civiclake.session import register_module_by_value, shuffle_partitions
from civiclake.sources.scratch import checkpoint, pin_and_measure
from civiclake.sources.tables import read_table

N_ZONES = 4
TOLERANCE_DEGREES = 0.0004
N_STARTS = 3

# A commune's grid is finest around its densest 0.1-degree square and coarsens geometrically
# with distance. These settings give at most 1344 cells per axis for the whole globe.
FINE_RADIUS_DEGREES = 0.01
CELLS_PER_STEP = 64

# Coordinates are summed as integer multiples of this unit (about a metre) so means do not depend on row order.
UNIT_DEGREES = 1e-5

AXES = ("latitude", "longitude")
ZONING_SCHEMA = "commune string, origin array<double>, centres array<array<double>>, is_settled boolean"


def assign_zones(served_df: DataFrame, n_zones: int = N_ZONES) -> DataFrame:
    """Assign a ``zone_no`` and zone centre to each geolocated request with a non-empty commune.

    A commune gets ``n_zones`` non-empty zones, or one per distinct position if it has fewer. Every request
    is assigned to a nearest centre, and every centre is within ``TOLERANCE_DEGREES`` of its zone's centroid.
    """
    register_module_by_value(__name__)
    requests = checkpoint(
        get_geolocated_requests(served_df, "commune").filter("commune != ''")
    )
    square_counts = requests.groupBy(
        "commune", array(*(F.round(axis, 1) for axis in AXES)).alias("square")
    ).count()
    pending = square_counts.groupBy("commune").agg(
        most_frequent("square", "count").alias("origin")
    )
    pending = pending.withColumn("centres", array().cast("array<array<double>>"))

    converged = None
    while True:
        summaries = _summarize_points(requests, pending).repartition(
            shuffle_partitions(served_df.sparkSession), "commune"
        )
        updated = summaries.groupBy("commune").applyInArrow(
            lambda summary: _update_zoning(summary, n_zones), ZONING_SCHEMA
        )
        zonings, metrics = pin_and_measure(
            updated, n_unsettled=count_if(~col("is_settled"))
        )
        converged = (
            zonings.filter("is_settled")
            if converged is None
            else converged.union(zonings.filter("is_settled"))
        )
        pending = zonings.filter("NOT is_settled")
        if not metrics["n_unsettled"]:
            break

    centre = col("centres")[col("zone")]
    return (
        lookup_join(
            requests,
            converged.select("commune", "centres"),
            ["commune"],
            ["request_id"],
            is_stored=True,
        )
        .withColumn("zone", _nearest_centre()["zone"])
        .select(
            "request_id",
            "commune",
            *AXES,
            (col("zone") + 1).alias("zone_no"),
            centre[0].alias("centre_latitude"),
            centre[1].alias("centre_longitude"),
        )
    )


def _nearest_centre() -> Column:
    """Return the ``squared`` distance and ``zone`` of a row's nearest centre, or null if there are no centres."""

    def distance_to_centre(centre: Column, zone: Column) -> Column:
        delta_lat = col("latitude") - centre[0]
        delta_lon = col("longitude") - centre[1]
        return struct(
            (delta_lat * delta_lat + delta_lon * delta_lon).alias("squared"),
            zone.alias("zone"),
        )

    return array_min(transform("centres", distance_to_centre))


def _summarize_points(requests: DataFrame, zonings: DataFrame) -> DataFrame:
    """Aggregate requests into a bounded number of weighted points per commune.

    Each point has its ``zone`` and ``worst``, the squared distance and position of its request
    farthest from the zone centre.
    """
    cell_cols, mean_cols = [], []
    for index, axis in enumerate(AXES):
        offset = col(axis) - col("origin")[index]
        cell_index = floor(
            sign(offset) * CELLS_PER_STEP * log1p(F.abs(offset) / FINE_RADIUS_DEGREES)
        )
        mean = (
            F.sum(rint(col(axis) / UNIT_DEGREES).cast("bigint"))
            / count("*")
            * UNIT_DEGREES
        )
        cell_cols.append(cell_index.alias(f"cell_{axis}"))
        mean_cols.append(mean.alias(axis))
    return (
        lookup_join(requests, zonings, ["commune"], ["request_id"])
        .withColumn("nearest", _nearest_centre())
        .groupBy("commune", "origin", "centres", "nearest.zone", *cell_cols)
        .agg(
            *mean_cols,
            count("*").alias("weight"),
            F.max(array("nearest.squared", *AXES)).alias("worst"),
        )
    )


def _update_zoning(summary: pa.Table, n_zones: int) -> pa.Table:
    """Compute one commune's next zoning. Each update lowers the total squared distance, ensuring convergence."""
    summary = summary.sort_by(
        [(column, "ascending") for column in (*AXES, "weight", "zone")]
    )
    zoning = summary.select(["commune", "origin", "centres"]).slice(0, 1).to_pylist()[0]
    points = np.column_stack([summary[axis].to_numpy() for axis in AXES])
    weights = summary["weight"].to_numpy()

    if not zoning["centres"]:
        centres = _k_means(points, weights, n_zones)
        has_converged = False
    else:
        zones = summary["zone"].to_numpy()
        centres = np.array(zoning["centres"])[np.unique(zones)]
        centroids = _zone_centroids(points, weights, zones)
        max_squared_distance, *farthest_position = max(summary["worst"].to_pylist())
        has_converged = False
        if len(centres) < n_zones and max_squared_distance > 0:
            centres = np.vstack([centres, farthest_position])
        elif np.linalg.norm(centres - centroids, axis=1).max() > TOLERANCE_DEGREES:
            centres = _run_lloyd(points, weights, centroids)
        else:
            has_converged = True
    field_types = [
        pa.string(),
        pa.list_(pa.float64()),
        pa.list_(pa.list_(pa.float64())),
        pa.bool_(),
    ]
    zoning |= {"centres": centres.tolist(), "is_settled": has_converged}
    return pa.Table.from_pylist([zoning], pa.schema(zip(zoning, field_types)))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2


def _zone_centroids(
    points: np.ndarray, weights: np.ndarray, zones: np.ndarray
) -> np.ndarray:
    """Return the weighted centroid of each non-empty zone.

    It is computed from offsets to the zone's first point, so a single-point zone has no rounding error.
    """
    _, first_idx, zones = np.unique(zones, return_index=True, return_inverse=True)
    offsets = (points - points[first_idx][zones]) * (
        weights / np.bincount(zones, weights)[zones]
    )[:, None]
    return points[first_idx] + np.column_stack(
        [np.bincount(zones, offset) for offset in offsets.T]
    )


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until the centres converge. A centre is dropped if its zone becomes empty."""
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        centres = _zone_centroids(
            points, weights, _squared_distances(points, centres).argmin(axis=1)
        )
    return centres


def _k_means(points: np.ndarray, weights: np.ndarray, n_zones: int) -> np.ndarray:
    """Return the lowest-cost centres from ``N_STARTS`` runs of k-means++. The seed is fixed for reproducibility."""
    rng = np.random.default_rng(0)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * _squared_distances(points, centres).min(axis=1)

    def fit_once() -> np.ndarray:
        centres = points[[rng.integers(len(points))]]
        while len(centres) < n_zones and (costs := compute_costs(centres)).any():
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
            if len(centres) == n_zones:
                centres = _run_lloyd(points, weights, centres)
        return _run_lloyd(points, weights, centres)

    return min(
        (fit_once() for _ in range(N_STARTS)),
        key=lambda centres: compute_costs(centres).sum(),
    )


def crew_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each commune's geolocated requests into four compact zones."""
    return assign_zones(read_table(spark, data_dir, "served_requests"))
