"""Estimate the most frequent values of a column in one pass, without shuffling the values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
N_MERGE_GROUPS = 256

# With this many counters per top-k value, the estimation error is below a fifth of the minimum share.
COUNTERS_PER_VALUE = 15


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each ``value`` in roughly ``min_share`` of the rows or more, with ``approx_rows`` and ``total_rows``."""
    top_k = int(1 / min_share) + 1
    n_counters = COUNTERS_PER_VALUE * top_k
    return (
        df.select(
            value.alias("value"),
            (spark_partition_id() % N_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {n_counters}) AS sketch"),
            count("*").alias("n"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant key lets empty partitions skip the combine.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * top_k})) AS (value, approx_rows)",
            "total_rows",
        )
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )
