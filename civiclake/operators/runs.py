"""Identify runs of consecutive equal rows in each request's history (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    lag,
    max_by,
    min_by,
    struct,
)

from civiclake.operators.skew import find_hot_keys, lookup_join


def number_runs(
    df: DataFrame,
    key: str,
    order_col: str,
    compare_cols: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame] = lambda numbered: numbered,
) -> DataFrame:
    """Number each key's runs of rows with equal ``compare_cols``, ordered by the unique numeric ``order_col``.

    Adds ``run_no``, starting at 1, and ``previous``, a struct of the preceding row's ``compare_cols``.
    ``summarize`` is then applied to the complete histories of a subset of keys at a time, still
    partitioned by key where that is safe, so grouping them needs no second shuffle.

    A window partitioned by key alone would sort all the rows of a hot key in one task. Hot keys are
    therefore split into range buckets on ``order_col``. Each bucket is numbered independently, then
    adjusted using a lookup table with one run offset per bucket.
    """
    output_cols = [*df.columns, "run_no", "previous"]
    states = df.withColumn("state", struct(*compare_cols))
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return summarize(_number(states, [key], order_col).select(*output_cols))

    non_hot_runs = _number(states.filter(~hot_keys.is_hot), [key], order_col)
    bucket_runs = _number(
        _assign_range_buckets(
            states.filter(hot_keys.is_hot), order_col, 2 * hot_keys.most_shares
        ),
        [key, "stretch"],
        order_col,
    )
    hot_runs = lookup_join(
        bucket_runs,
        _bucket_boundary_states(bucket_runs, key, order_col),
        [key, "stretch"],
        [order_col],
    ).withColumns(
        {
            "run_no": col("run_no") + col("runs_before"),
            "previous": coalesce("previous", "state_before"),
        }
    )
    return summarize(non_hot_runs.select(*output_cols)).union(
        summarize(hot_runs.select(*output_cols))
    )


def _number(
    states: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_no = count_if(~equal_null("state", "previous")).over(cumulative_window)
    return states.withColumn("previous", lag("state").over(window)).withColumn(
        "run_no", run_no
    )


def _assign_range_buckets(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Add ``stretch``, a bucket index that increases with ``order_col`` and splits the rows about evenly."""
    quantiles = [index / n_buckets for index in range(1, n_buckets)]
    boundaries = sorted(set(df.approxQuantile(order_col, quantiles, 0.1 / n_buckets)))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol=order_col,
        outputCol="stretch",
    )
    return bucketizer.transform(df)


def _bucket_boundary_states(
    bucket_runs: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return, for each bucket, the preceding state and the number of runs that end before the bucket."""
    buckets = bucket_runs.groupBy(key, "stretch").agg(
        min_by("state", order_col).alias("first_state"),
        max_by("state", order_col).alias("last_state"),
        F.max("run_no").alias("n_runs"),
    )
    window = Window.partitionBy(key).orderBy("stretch")
    continues_previous_run = equal_null("first_state", "state_before").cast("int")
    runs_before = F.sum(col("n_runs") - continues_previous_run).over(window) - col(
        "n_runs"
    )
    return buckets.withColumn("state_before", lag("last_state").over(window)).select(
        key, "stretch", "state_before", runs_before.alias("runs_before")
    )
