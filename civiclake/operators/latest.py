"""Deduplicate to one row per group.

These operators use aggregates rather than window functions. Partial aggregation runs before the shuffle,
so a placeholder id with millions of rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from civiclake.functions.geo import is_valid_position
from civiclake.functions.temporal import to_micros
from civiclake.schemas import DETAIL_COLUMNS

TIE_BREAKERS = (
    "category",
    "status",
    "commune",
    "neighborhood",
    "latitude",
    "longitude",
)


def current_rows(served_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns from each request's last loaded row."""
    latest_df = served_df.groupBy("request_id").agg(
        max_by(struct(*columns), "id").alias("chosen")
    )
    return latest_df.select("request_id", "chosen.*")


def get_geolocated_requests(served_df: DataFrame, *columns: str) -> DataFrame:
    """Return the position and the given columns of each request whose last row has valid coordinates."""
    return current_rows(served_df, "latitude", "longitude", *columns).filter(
        is_valid_position()
    )


def get_first_rows(served_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns from each request's first loaded row."""
    first_df = served_df.groupBy("request_id").agg(
        min_by(struct(*columns), "id").alias("chosen")
    )
    return first_df.select("request_id", "chosen.*")


def get_latest_versions(silver_df: DataFrame) -> DataFrame:
    """Return each request's latest row by timestamp, with ``n_rows``, its row count before deduplication.

    Ties are broken by ``TIE_BREAKERS`` in ascending order. Nulls always sort last, and the result does
    not depend on input order.
    """
    sort_keys = [
        isnull("request_timestamp").alias("is_undated"),
        (-to_micros("request_timestamp")).alias("age"),
    ]
    for column in TIE_BREAKERS:
        sort_keys += [isnull(column).alias(f"lacks_{column}"), column]
    latest_df = silver_df.groupBy("request_id").agg(
        F.min(struct(*sort_keys, "request_timestamp")).alias("chosen"),
        count("*").alias("n_rows"),
    )
    return latest_df.select(
        "request_id", *(f"chosen.{column}" for column in DETAIL_COLUMNS), "n_rows"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by the smallest value."""
    ranked = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(isnotnull(value_col), ranked))["value"]


def count_with_top_category(
    requests: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return ``n_requests`` and the most frequent category, ``top_category``, for each group."""
    category_counts = requests.groupBy(*group_keys, "category").agg(
        count("*").alias("n")
    )
    return category_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_requests"),
        most_frequent("category", "n").alias("top_category"),
    )
