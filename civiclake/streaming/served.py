"""Streaming jobs over served rows. Their aggregates do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, max_by, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.temporal import MICROS_PER_HOUR, micros_between
from civiclake.schemas import DETAIL_COLUMNS, SILVER_SCHEMA
from civiclake.session import assumed_settings
from civiclake.sources.keyed import KeyedTable
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import stream_table
from civiclake.streaming.running import (
    LARGE_STATE_SETTINGS,
    append_stream,
    await_all,
    upsert_stream,
)

LATE_AFTER_HOURS = 168


def open_current_requests(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by ``start_current_requests``."""
    schema = f"{SILVER_SCHEMA}, id bigint, ingested_at timestamp_ntz, n_rows bigint"
    return KeyedTable(spark, f"{root}/requests", schema, ["request_id"])


def start_current_requests(
    served: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts the latest row (highest ``id``) and the row count for each request."""
    latest_df = served.groupBy("request_id").agg(
        max_by(struct(*DETAIL_COLUMNS, "id", "ingested_at"), "id").alias("newest"),
        count("*").alias("n_rows"),
    )
    requests_df = latest_df.select("request_id", "newest.*", "n_rows")
    table = open_current_requests(served.sparkSession, root)
    with assumed_settings(served.sparkSession, LARGE_STATE_SETTINGS):
        return [upsert_stream(requests_df, table, root, "requests", interval)]


def open_daily_counts(spark: SparkSession, root: str) -> KeyedTable:
    """Open the counts table maintained by ``start_daily_counts``."""
    schema = "request_date date, category string, n_on_time bigint, n_late bigint"
    return KeyedTable(spark, f"{root}/counts", schema, ["request_date", "category"])


def start_daily_counts(
    served: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Count rows per request date and service, and copy late rows to ``<root>/late``.

    Lateness compares each row's event time with its ingestion time. With a watermark, one far-future
    row would cause all the others to be dropped.
    """
    is_late = (
        micros_between("request_timestamp", "ingested_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    timestamped_df = served.filter("request_timestamp IS NOT NULL")
    counts_df = timestamped_df.groupBy(
        to_date("request_timestamp").alias("request_date"), "category"
    ).agg(count_if(~is_late).alias("n_on_time"), count_if(is_late).alias("n_late"))
    table = open_daily_counts(served.sparkSession, root)
    return [
        upsert_stream(counts_df, table, root, "counts", interval),
        append_stream(timestamped_df.filter(is_late), root, "late", interval),
    ]


def stream_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the served rows into a one-row-per-request table and return it."""
    root = make_scratch_dir(spark, "stream-current")
    await_all(
        start_current_requests(stream_table(spark, data_dir, "served_requests"), root)
    )
    return open_current_requests(spark, root).read()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the served rows into daily counts and return them."""
    root = make_scratch_dir(spark, "stream-daily")
    await_all(
        start_daily_counts(stream_table(spark, data_dir, "served_requests"), root)
    )
    return open_daily_counts(spark, root).read()
