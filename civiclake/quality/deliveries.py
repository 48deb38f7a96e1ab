"""Quality checks for deliveries and loads: rejected records, gaps, delays, placeholder ids and failed files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    expr,
    isnull,
    lead,
    median,
    struct,
    to_date,
    try_divide,
)

from civiclake.catalog import Catalog
from civiclake.functions.text import file_stem
from civiclake.operators.frequent import frequent_values
from civiclake.operators.normalize import (
    MALFORMED_JSON,
    MISSING_ID,
    classify_documents,
    normalize,
)
from civiclake.operators.runs import number_runs
from civiclake.schemas import DETAIL_COLUMNS
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_bronze, read_catalog, read_table

# The condition a valid row must meet to count towards each completeness metric.
COMPLETENESS_CONDITIONS = {
    "category_share": "category != ''",
    "status_share": "status != ''",
    "commune_share": "commune != ''",
    "time_share": "request_timestamp IS NOT NULL",
    "located_share": "latitude IS NOT NULL AND longitude IS NOT NULL",
}

OVERUSED_SHARE = 0.0015


def measure_batch_quality(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute reject counts, duplicate id counts and the field completeness of valid rows, per batch date."""
    aggregates = [
        "count(*) AS n_read",
        f"count_if(reason = '{MALFORMED_JSON}') AS n_malformed",
        f"count_if(reason = '{MISSING_ID}') AS n_missing_id",
        "count(request_id) AS n_kept",
        "count(request_id) - count(DISTINCT request_id) AS n_repeated_ids",
        *(
            f"try_divide(count_if(reason IS NULL AND {condition}), count(request_id)) AS {metric}"
            for metric, condition in COMPLETENESS_CONDITIONS.items()
        ),
    ]
    return (
        classify_documents(documents, catalog, keep=["batch_date"])
        .groupBy("batch_date")
        .agg(*map(expr, aggregates))
    )


def bucket_arrival_delays(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count requests per feed, bucketed by the days between the request date and the batch date."""
    requests = normalize(
        documents,
        catalog,
        keep=["source_file", "batch_date"],
        columns=["request_timestamp"],
    )
    delay_band = expr(
        """CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'future' WHEN delay <= 1 THEN '0-1'
                WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE 'over_30' END"""
    )
    return (
        requests.withColumn(
            "delay", datediff("batch_date", to_date("request_timestamp"))
        )
        .groupBy(file_stem("source_file").alias("feed"), delay_band.alias("delay_band"))
        .agg(count("*").alias("n_docs"))
        .withColumn(
            "feed_share",
            col("n_docs") / F.sum("n_docs").over(Window.partitionBy("feed")),
        )
    )


def find_feed_gaps(documents: DataFrame) -> DataFrame:
    """Find the date ranges with no data for each feed, after its first delivery.

    ``is_ongoing`` marks a gap that extends to the table's latest batch date. ``usual_docs`` is the feed's
    median delivery size, an estimate of the number of documents missing per day.
    """
    deliveries = checkpoint(
        documents.groupBy(file_stem("source_file").alias("feed"), "batch_date").count()
    )
    feed_window = Window.partitionBy("feed")
    latest_batch = deliveries.agg(F.max("batch_date")).scalar()
    return (
        deliveries.withColumn(
            "next_batch", lead("batch_date").over(feed_window.orderBy("batch_date"))
        )
        .withColumn("last_day", coalesce(date_sub("next_batch", 1), latest_batch))
        .select(
            "feed",
            date_add("batch_date", 1).alias("first_day"),
            "last_day",
            datediff("last_day", "batch_date").alias("n_days"),
            isnull("next_batch").alias("is_ongoing"),
            median("count").over(feed_window).alias("usual_docs"),
        )
        .filter("n_days > 0")
    )


def summarize_load_composition(served: DataFrame) -> DataFrame:
    """Count new requests, changes and duplicates of a request's previous row in each serving table load.

    An unusually high ``copy_share`` indicates a retry or a full resend. Compaction would remove that share of the load.
    """
    runs = number_runs(served, "request_id", "id", DETAIL_COLUMNS)
    is_new = isnull("previous")
    is_duplicate = equal_null(struct(*DETAIL_COLUMNS), col("previous"))
    loads = runs.groupBy("ingested_at").agg(
        count("*").alias("n_rows"),
        count_if(is_new).alias("n_new"),
        count_if(~is_new & ~is_duplicate).alias("n_changed"),
        count_if(is_duplicate).alias("n_copies"),
    )
    return loads.withColumn("copy_share", col("n_copies") / col("n_rows"))


def find_overused_ids(
    silver: DataFrame, min_share: float = OVERUSED_SHARE
) -> DataFrame:
    """Find ids that account for roughly ``min_share`` of the rows or more, too many for a real request."""
    return frequent_values(silver, col("request_id"), min_share).withColumnRenamed(
        "value", "request_id"
    )


def summarize_loads(log_entries: DataFrame) -> DataFrame:
    """Summarize file statuses, reported row counts and entries with inconsistent counts, per bucket and day."""
    counters = ("read_rows", "rows_written", "bad_records")
    aggregates = [
        "count(*) AS n_files",
        "count_if(status = 'loaded') AS n_loaded",
        "count_if(status = 'failed') AS n_failed",
        "count(*) - count_if(status IN ('loaded', 'failed')) AS n_other",
        *(f"coalesce(sum({counter}), 0) AS {counter}" for counter in counters),
        "count_if(read_rows != bigint(rows_written) + bad_records) AS n_unbalanced",
    ]
    daily_stats = log_entries.groupBy(
        "bucket", to_date("ingested_at").alias("load_date")
    ).agg(*map(expr, aggregates))
    return daily_stats.withColumn("bad_share", try_divide("bad_records", "read_rows"))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics for each daily batch to catch bad deliveries early."""
    return measure_batch_quality(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per feed, which determine the lookback window for refreshing reports."""
    return bucket_arrival_delays(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery gaps per feed, so that missing data is not mistaken for low request volume."""
    return find_feed_gaps(read_table(spark, data_dir, "bronze_documents"))


def load_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new, changed and duplicate row counts for each serving table load."""
    return summarize_load_composition(read_table(spark, data_dir, "served_requests"))


def approx_overused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report placeholder ids that account for a large share of the raw documents."""
    ids = normalize(
        read_bronze(spark, data_dir),
        read_catalog(spark, data_dir),
        columns=["request_id"],
    )
    return find_overused_ids(ids)


def load_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load log per bucket and day."""
    return summarize_loads(read_table(spark, data_dir, "load_log"))
