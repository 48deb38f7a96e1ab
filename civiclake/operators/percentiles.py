"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    percentile_approx,
)

from civiclake.operators.skew import lookup_join

SKETCH_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percentiles: dict[str, float],
) -> DataFrame:
    """Return one row per group, with a column for each of the ``percentiles`` of the non-null values.

    A percentile ``p`` is interpolated at rank ``p * (n - 1)`` of the sorted values. Spark's built-in
    ``percentile`` holds all the distinct values of a group in one task's memory. Here a sketch first
    gives lower and upper bounds. Clamping values to those bounds does not change the result, and lets
    out-of-range values be counted before the shuffle. Only the narrow range between the bounds is sorted.

    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    values = df.select(
        *group_keys, col(value_col).cast("double").alias("value")
    ).filter("value IS NOT NULL")
    clamped = (
        lookup_join(
            values,
            _percentile_bounds(values, group_keys, percentiles),
            group_keys,
            ["value"],
        )
        .select(*group_keys, "value", "n", inline("brackets"))
        .groupBy(
            *group_keys,
            "n",
            "share",
            greatest("low", least("value", "high")).alias("value"),
        )
        .agg(count("*").alias("copies"))
    )
    cumulative_counts = clamped.withColumn(
        "end",
        F.sum("copies").over(Window.partitionBy(*group_keys, "share").orderBy("value")),
    )

    def percentile_sql(quantile: float) -> str:
        rank = f"{quantile}D * (n - 1)"
        lower = f"min(value) FILTER (WHERE share = {quantile}D AND end > floor({rank}))"
        upper = f"min(value) FILTER (WHERE share = {quantile}D AND end > ceil({rank}))"
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    agg_exprs = (
        expr(percentile_sql(quantile)).alias(name)
        for name, quantile in percentiles.items()
    )
    return cumulative_counts.groupBy(*group_keys, "n").agg(*agg_exprs).drop("n")


def _percentile_bounds(
    values: DataFrame, group_keys: Sequence[str], percentiles: dict[str, float]
) -> DataFrame:
    """Return each group's row count, and ``low`` and ``high`` bounds guaranteed to contain each percentile.

    The sketch's rank error is at most ``n / SKETCH_ACCURACY``, and interpolation needs two more ranks.
    The margin covers both once a group has ``SKETCH_ACCURACY`` rows; smaller groups get null bounds.
    """
    margin = 5 / SKETCH_ACCURACY
    quantiles = sorted(set(percentiles.values()))
    bound_quantiles = [
        quantile + sign * margin for quantile in quantiles for sign in (-1, 1)
    ]
    approx_bounds = values.groupBy(*group_keys).agg(
        count("*").alias("n"),
        percentile_approx(
            "value", [min(max(q, 0.0), 1.0) for q in bound_quantiles], SKETCH_ACCURACY
        ).alias("ends"),
    )

    def bound_sql(index: int) -> str:
        return f"if(n >= {SKETCH_ACCURACY} AND {0 < bound_quantiles[index] < 1}, ends[{index}], NULL)"

    bound_structs = (
        f"struct({quantile}D AS share, {bound_sql(2 * index)} AS low, {bound_sql(2 * index + 1)} AS high)"
        for index, quantile in enumerate(quantiles)
    )
    return approx_bounds.selectExpr(
        *group_keys, "n", f"array({', '.join(bound_structs)}) AS brackets"
    )
