"""Geospatial reports: heatmap grids, recurring faults, hotspot regions and coordinate outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from civiclake.functions.geo import distance_m, is_valid_position, to_grid_cell
from civiclake.operators.components import summarize_clusters
from civiclake.operators.latest import count_with_top_category, get_geolocated_requests
from civiclake.operators.percentiles import exact_percentiles
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import pin_and_measure
from civiclake.sources.tables import read_table

# A cell's node id is cell_y * ROW_STRIDE + cell_x.
ROW_STRIDE = 2**32


def build_heat_grid(
    served_df: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Compute the request count and most frequent service per non-empty cell at each zoom level (cells per degree)."""
    with_zoom_df = get_geolocated_requests(served_df, "category").withColumn(
        "cells_per_degree", explode(lit(list(zoom_levels)))
    )
    cells_df = with_zoom_df.withColumns(to_grid_cell(col("cells_per_degree")))
    return count_with_top_category(cells_df, ["cells_per_degree", "cell_y", "cell_x"])


def rank_recurring_sites(
    served_df: DataFrame, top_n: int = 100, cells_per_degree: int = 1000
) -> DataFrame:
    """Return the ``top_n`` (cell, service) pairs, ranked by the number of distinct months with a request."""
    requests_df = get_geolocated_requests(
        served_df, "category", "request_timestamp"
    ).dropna(subset=["category", "request_timestamp"])
    sites_df = (
        requests_df.withColumns(to_grid_cell(cells_per_degree))
        .groupBy("cell_y", "cell_x", "category")
        .agg(
            count_distinct(trunc(to_date("request_timestamp"), "month")).alias(
                "n_months"
            ),
            count("*").alias("n_requests"),
            F.min("request_timestamp").alias("first_time"),
            F.max("request_timestamp").alias("last_time"),
        )
    )
    sort_key = expr(
        "struct(-n_months AS months, -n_requests AS requests, cell_y, cell_x, category)"
    )
    top_df = sites_df.select(sort_key.alias("order"), "*").orderBy("order").limit(top_n)
    ranked_df = top_df.agg(sort_array(collect_list(struct("*"))).alias("sites")).select(
        posexplode("sites")
    )
    return ranked_df.selectExpr("col.*", "pos + 1 AS site_rank").select(
        "cell_y",
        "cell_x",
        "category",
        "site_rank",
        "n_months",
        "n_requests",
        "first_time",
        "last_time",
    )


def find_hotspots(
    served_df: DataFrame, cells_per_degree: int = 200, factor: int = 2
) -> DataFrame:
    """Find cells with at least ``factor`` times the mean request count and cluster adjacent ones into regions."""
    grouped_by_cell = (
        get_geolocated_requests(served_df)
        .withColumns(to_grid_cell(cells_per_degree))
        .groupBy("cell_y", "cell_x")
    )
    cells_df, totals = pin_and_measure(
        grouped_by_cell.agg(count("*").alias("n_requests")),
        n_cells=count("*"),
        n_requests=F.sum("n_requests"),
    )
    threshold = (
        -(-factor * totals["n_requests"] // totals["n_cells"])
        if totals["n_cells"]
        else 0
    )
    hotspots_df = cells_df.filter(col("n_requests") >= threshold).selectExpr(
        "*", f"cell_y * {ROW_STRIDE} + cell_x AS node"
    )
    forward_neighbors = f"array(node + 1, node + {ROW_STRIDE - 1}, node + {ROW_STRIDE}, node + {ROW_STRIDE + 1})"
    edges_df = hotspots_df.selectExpr(
        "node AS a", f"explode({forward_neighbors}) AS b"
    ).join(hotspots_df.selectExpr("node AS b"), "b", "left_semi")
    regions_df = summarize_clusters(
        hotspots_df,
        edges_df,
        ["node"],
        corner=F.min(struct("cell_y", "cell_x")),
        region_cells=count("*"),
        region_requests=F.sum("n_requests"),
    )
    return regions_df.selectExpr(
        *cells_df.columns,
        "corner.cell_y AS region_y",
        "corner.cell_x AS region_x",
        "region_cells",
        "region_requests",
    )


def find_coordinate_outliers(served_df: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Find rows more than ``max_km`` from their commune's median position and flag likely latitude/longitude swaps."""
    geolocated_df = served_df.filter(
        is_valid_position() & (col("commune") != "")
    ).select("id", "commune", "latitude", "longitude")
    unpivoted_df = geolocated_df.unpivot(
        "commune", ["latitude", "longitude"], "axis", "degrees"
    )
    medians_df = exact_percentiles(
        unpivoted_df, ["commune", "axis"], "degrees", {"median": 0.5}
    )
    centres_df = medians_df.groupBy("commune").agg(
        F.max(when(col("axis") == "latitude", col("median"))).alias("centre_latitude"),
        F.max(when(col("axis") == "longitude", col("median"))).alias(
            "centre_longitude"
        ),
    )
    centre = col("centre_latitude"), col("centre_longitude")
    distance_km = distance_m(col("latitude"), col("longitude"), *centre) / 1000
    swapped_distance_km = distance_m(col("longitude"), col("latitude"), *centre) / 1000
    looks_swapped = is_valid_position("longitude", "latitude") & (
        swapped_distance_km <= max_km
    )
    return (
        lookup_join(geolocated_df, centres_df, ["commune"], ["id"])
        .select(
            *geolocated_df.columns,
            distance_km.alias("distance_km"),
            looks_swapped.alias("looks_swapped"),
        )
        .filter(col("distance_km") > max_km)
    )


def request_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts per grid cell at three zoom levels."""
    return build_heat_grid(read_table(spark, data_dir, "served_requests"))


def recurring_fault_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 recurring fault sites as candidates for permanent repair."""
    return rank_recurring_sites(read_table(spark, data_dir, "served_requests"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hotspot cells and their connected regions, ignoring commune boundaries."""
    return find_hotspots(read_table(spark, data_dir, "served_requests"))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinates that pass range validation but are implausibly far from their commune."""
    return find_coordinate_outliers(read_table(spark, data_dir, "served_requests"))
