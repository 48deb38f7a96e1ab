"""Find rows that are close in space and time using an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    floor,
    greatest,
    sequence,
    struct,
    when,
)

from civiclake.operators.skew import PAIRING_SHARE, salted_join

# Side length of a grid cell, in multiples of the search distance. Larger cells mean fewer copies of each
# row in the shuffle, but more candidate pairs to test.
CELL_SIDE = 3


def nearby_pairs(
    points: DataFrame,
    id_col: str,
    match_col: str,
    max_metres: float,
    max_micros: int,
    condition: Column,
) -> DataFrame:
    """Return each pair of nearby points that is equal in ``match_col`` and satisfies ``condition``, exactly once.

    Points have a unique ``id_col``, Earth-centred coordinates ``x``, ``y``, ``z`` in metres and a time ``t``
    in microseconds. The output has ``match_col`` and the structs ``earlier`` and ``later``. ``condition`` is
    evaluated on at least every pair within ``max_metres`` along each axis and within ``max_micros``. Only
    the fields that ``condition`` or the caller reads are shuffled.

    The Earth's surface is two-dimensional, so each grid drops the axis closest to vertical. A pair is
    joined on the later point's cell and the earlier point's time bucket. One side is thus replicated only
    in space and the other only in time, so the replication factors add instead of multiplying. Hot cells
    are salted to spread their points across tasks.
    """
    cell_size = CELL_SIDE * max_metres
    point_struct = struct(*points.columns)
    x, y, z, t, up_axis = map(col, ("x", "y", "z", "t", "cell_up"))
    grid_coords = {
        "cell_u": when(up_axis == 0, y).otherwise(x),
        "cell_v": when(up_axis == 2, y).otherwise(z),
    }
    join_keys = [match_col, "cell_up", *grid_coords, "cell_t"]

    later_df = points.withColumn("cell_up", _dominant_axes(within=0.0)[0])
    later_df = later_df.withColumns(
        {cell_col: floor(coord / cell_size) for cell_col, coord in grid_coords.items()}
    )
    later_df = later_df.withColumn(
        "cell_t", _explode_cells(t - max_micros, t, max_micros)
    )
    later_df = later_df.select(*join_keys, id_col, point_struct.alias("later"))

    # When two axes are almost equally close to vertical, a point's matches may be in either axis's grid.
    earlier_df = points.withColumn(
        "cell_up", explode(_dominant_axes(within=2 * max_metres))
    )
    for cell_col, coord in grid_coords.items():
        earlier_df = earlier_df.withColumn(
            cell_col, _explode_cells(coord - max_metres, coord + max_metres, cell_size)
        )
    earlier_df = (
        earlier_df.withColumn("cell_t", floor(t / max_micros))
        .select(*join_keys, point_struct.alias("earlier"))
        .hint("merge")
    )

    is_ordered = expr(
        f"earlier.t < later.t OR (earlier.t = later.t AND earlier.{id_col} < later.{id_col})"
    )
    in_time_window = expr(f"later.t - earlier.t <= {max_micros}")
    pairs = salted_join(
        later_df,
        earlier_df,
        join_keys,
        [id_col],
        where=is_ordered & in_time_window & condition,
        min_share=PAIRING_SHARE,
    )
    return pairs.select(match_col, "earlier", "later")


def _dominant_axes(within: float) -> Column:
    """Return the indices of the axes whose absolute coordinate is at most ``within`` below the largest."""
    magnitudes = [F.abs(axis) for axis in "xyz"]
    threshold = greatest(*magnitudes) - within
    indices = (
        when(magnitude >= threshold, index).otherwise(-1)
        for index, magnitude in enumerate(magnitudes)
    )
    return array_remove(array(*indices), -1)


def _explode_cells(low: Column, high: Column, cell_size: float) -> Column:
    """Generate one row for each cell along an axis that overlaps the inclusive range ``low`` to ``high``."""
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))
