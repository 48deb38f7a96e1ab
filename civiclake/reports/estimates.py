"""Approximate metrics from bounded-size sketches, for when exact results do not justify the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    to_date,
)

from civiclake.functions.temporal import MICROS_PER_HOUR, micros_between
from civiclake.functions.text import distinct_sketch
from civiclake.operators.latest import get_first_rows
from civiclake.sources.partitioned import read_partitioned, overwrite_partitions
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import read_table

SUMMARY_SCHEMA = "commune string, n_rows bigint, sketch binary, load_month string"
DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
QUANTILE_ACCURACY = 2000


def store_request_summaries(served_df: DataFrame, path: str) -> None:
    """Write an HLL sketch of request ids per commune and load month, overwriting only the months in the input."""
    load_month = substring(to_date("ingested_at").cast("string"), 1, 7).alias(
        "load_month"
    )
    summaries_df = served_df.groupBy("commune", load_month).agg(
        count("*").alias("n_rows"), distinct_sketch(col("request_id")).alias("sketch")
    )
    overwrite_partitions(summaries_df, path, ["load_month"])


def estimate_distinct_requests(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct requests per commune, by month and overall (``all``), using only the stored sketches."""
    summaries_df = read_partitioned(spark, path, SUMMARY_SCHEMA)
    periods_df = summaries_df.withColumn(
        "load_month", explode(array("load_month", lit("all")))
    )
    return periods_df.groupBy("commune", "load_month").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_requests"),
    )


def estimate_load_delays(served_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in hours from request creation to first load, per category."""
    with_delay_df = served_df.withColumn(
        "hours", micros_between("request_timestamp", "ingested_at") / MICROS_PER_HOUR
    )
    first_loads_df = get_first_rows(with_delay_df, "category", "hours").filter(
        "hours IS NOT NULL"
    )
    quantiles = percentile_approx(
        "hours", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return first_loads_df.groupBy("category").agg(
        count("*").alias("n_requests"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the serving table by commune and month, and estimate its distinct requests."""
    path = f"{make_scratch_dir(spark, 'summaries')}/summaries"
    store_request_summaries(read_table(spark, data_dir, "served_requests"), path)
    return estimate_distinct_requests(spark, path)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of the serving table's ingestion latency per service."""
    return estimate_load_delays(read_table(spark, data_dir, "served_requests"))
