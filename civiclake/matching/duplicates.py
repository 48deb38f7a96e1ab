"""Deduplicate and merge rows that share a request id, and detect changes between snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from civiclake.functions.text import normalize_text, null_if_empty
from civiclake.operators.latest import get_latest_versions
from civiclake.schemas import DETAIL_COLUMNS, TEXT_COLUMNS
from civiclake.sources.tables import read_table


def merge_request_rows(served: DataFrame) -> DataFrame:
    """Merge each request's rows, taking the latest non-missing value per field. Both coordinates come from one row."""

    def latest_value(column: str, condition: str) -> Column:
        return expr(f"max_by({column}, if({condition}, id, NULL))")

    return served.groupBy("request_id").agg(
        *(
            latest_value(column, f"{column} != ''").alias(column)
            for column in TEXT_COLUMNS[1:]
        ),
        latest_value("request_timestamp", "request_timestamp IS NOT NULL").alias(
            "request_timestamp"
        ),
        *(
            latest_value(
                coordinate, "latitude IS NOT NULL AND longitude IS NOT NULL"
            ).alias(coordinate)
            for coordinate in ("latitude", "longitude")
        ),
        count("*").alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def find_id_collisions(silver: DataFrame) -> DataFrame:
    """Find ids shared by different requests, meaning their rows differ in service or commune."""
    variants = silver.groupBy(
        "request_id",
        null_if_empty(normalize_text("category")).alias("category"),
        null_if_empty(normalize_text("commune")).alias("commune"),
    ).agg(
        count("*").alias("n"),
        F.min("request_timestamp").alias("first"),
        F.max("request_timestamp").alias("last"),
    )
    id_stats = variants.groupBy("request_id").agg(
        F.sum("n").alias("n_rows"),
        count_distinct("category").alias("n_categories"),
        count_distinct("commune").alias("n_communes"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    return id_stats.filter("n_categories > 1 OR n_communes > 1")


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the requests that were ``added``, ``removed`` or ``changed``, comparing the latest row of each."""
    old, new = (
        get_latest_versions(snapshot).select(
            "request_id", struct(*DETAIL_COLUMNS).alias(name)
        )
        for name, snapshot in (("old", previous), ("new", current))
    )
    differences = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in DETAIL_COLUMNS
    )
    return (
        old.join(new, "request_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "request_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {differences})) AS changed_columns",
            "old.status AS old_status",
            "new.status AS new_status",
        )
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each request in the silver snapshot."""
    return get_latest_versions(read_table(spark, data_dir, "silver_requests"))


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all served rows for each request into one record."""
    return merge_request_rows(read_table(spark, data_dir, "served_requests"))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the silver snapshot whose rows deduplication would incorrectly merge."""
    return find_id_collisions(read_table(spark, data_dir, "silver_requests"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed from the previous silver snapshot to the current one."""
    previous, current = (
        read_table(spark, data_dir, name)
        for name in ("silver_previous", "silver_requests")
    )
    return diff_snapshots(previous, current)
