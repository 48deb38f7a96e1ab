"""Reports on request status, status history, backlog and resolution time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lag,
    lit,
    max_by,
    median,
    struct,
    to_date,
    when,
)

from civiclake.functions.temporal import MICROS_PER_DAY, micros_between
from civiclake.functions.text import is_closed
from civiclake.operators.latest import current_rows, get_first_rows
from civiclake.operators.percentiles import exact_percentiles
from civiclake.operators.runs import number_runs
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_table

AGE_BANDS = {
    "n_0_7": "age <= 7",
    "n_8_30": "age BETWEEN 8 AND 30",
    "n_31_90": "age BETWEEN 31 AND 90",
    "n_over_90": "age > 90",
    "n_unknown": "age IS NULL",
}


def count_statuses(served_df: DataFrame) -> DataFrame:
    """Count requests by commune, category and current status, with each status's share of its commune and category."""
    keys = ("commune", "category", "status")
    counts_df = (
        current_rows(served_df, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("n_requests"))
    )
    total = F.sum("n_requests").over(Window.partitionBy("commune", "category"))
    return counts_df.withColumn("status_share", col("n_requests") / total)


def build_status_periods(served_df: DataFrame) -> DataFrame:
    """Build each request's status history (SCD Type 2) from ingestion times. Rows with a null status are skipped."""
    status_df = served_df.filter("status IS NOT NULL").select(
        "id", "request_id", "status", "ingested_at"
    )
    return number_runs(status_df, "request_id", "id", ["status"], _aggregate_periods)


def _aggregate_periods(runs: DataFrame) -> DataFrame:
    # A status change starts a new period and ends the previous one, so assign its row to both.
    exploded_df = runs.selectExpr(
        "*",
        "explode(sequence(run_no - if(previous.status != status, 1, 0), run_no)) period_no",
    )
    period_filter = "FILTER (WHERE period_no = run_no)"
    agg_exprs = (
        f"min(status) {period_filter} AS status",
        f"min_by(previous.status, id) {period_filter} AS previous_status",
        f"min_by(ingested_at, id) {period_filter} AS valid_from",
        "min(ingested_at) FILTER (WHERE period_no < run_no) AS valid_to",
        f"count(*) {period_filter} AS n_rows",
    )
    return exploded_df.groupBy("request_id", "period_no").agg(*map(expr, agg_exprs))


def count_transitions(served_df: DataFrame) -> DataFrame:
    """Count status transitions and compute the mean number of days spent in the new status.

    ``previous_status`` is null for a request's first status. ``mean_days`` only includes periods that have ended.
    """
    duration_days = micros_between("valid_from", "valid_to") / MICROS_PER_DAY
    return (
        build_status_periods(served_df)
        .groupBy("previous_status", "status")
        .agg(
            count("*").alias("n_periods"),
            count("valid_to").alias("n_ended"),
            avg(duration_days).alias("mean_days"),
        )
    )


def bucket_backlog_by_age(served_df: DataFrame, as_of: date) -> DataFrame:
    """Count open requests per commune and category, bucketed by age in days on the ``as_of`` date."""
    age_days = datediff(lit(as_of), to_date("request_timestamp"))
    with_age_df = served_df.withColumns(
        {"age": when(age_days >= 0, age_days), "is_open": ~is_closed(col("status"))}
    )
    open_df = current_rows(with_age_df, "commune", "category", "age", "is_open").filter(
        "is_open"
    )
    # Ages are whole days, so the exact median keeps at most one counter per calendar day.
    return open_df.groupBy("commune", "category").agg(
        count("*").alias("n_open"),
        *(
            expr(f"count_if({condition}) AS {band}")
            for band, condition in AGE_BANDS.items()
        ),
        median("age").alias("median_age_days"),
    )


def compute_backlog_history(served_df: DataFrame) -> DataFrame:
    """Compute each commune's open request count after every load date, and the net change since the previous one.

    Requests are deduplicated to their latest state per day. Each state adds to its commune's count and
    reverses the previous state's contribution, so the backlog is a running sum of small daily deltas.
    """
    is_open = (
        coalesce(~is_closed(col("status")), lit(False)).cast("int").alias("n_open")
    )
    dated_df = served_df.withColumn("load_date", to_date("ingested_at"))
    daily_states_df = dated_df.groupBy("request_id", "load_date").agg(
        max_by(struct("commune", is_open), struct("ingested_at", "id")).alias("state")
    )
    deltas_expr = "array_compact(array(state, if(before.n_open = 1, struct(before.commune AS commune, -1 AS n_open), NULL)))"
    deltas_df = checkpoint(
        daily_states_df.withColumn(
            "before",
            lag("state").over(Window.partitionBy("request_id").orderBy("load_date")),
        )
        .selectExpr("load_date", f"inline({deltas_expr})")
        .groupBy("commune", "load_date")
        .agg(F.sum("n_open").alias("net_change"))
    )
    load_dates = deltas_df.agg(collect_set("load_date")).scalar()
    date_spine_df = (
        served_df.select("commune")
        .distinct()
        .withColumn("load_date", explode(load_dates))
    )
    cumulative_window = Window.partitionBy("commune").orderBy("load_date")
    return (
        deltas_df.unionByName(date_spine_df.withColumn("net_change", lit(0)))
        .groupBy("commune", "load_date")
        .agg(F.sum("net_change").alias("net_change"))
        .select(
            "commune",
            "load_date",
            F.sum("net_change").over(cumulative_window).alias("n_open"),
            "net_change",
        )
    )


def compute_time_to_close(served_df: DataFrame) -> DataFrame:
    """Summarize the days from request creation to its first load with a closed status, per commune and category."""
    keys = ["commune", "category"]
    days_to_close = micros_between("request_timestamp", "ingested_at") / MICROS_PER_DAY
    closed_df = served_df.filter(is_closed(col("status"))).withColumn(
        "days", days_to_close
    )
    durations_df = checkpoint(
        get_first_rows(closed_df, *keys, "days").filter("days >= 0").drop("request_id")
    )
    means_df = durations_df.groupBy(*keys).agg(
        count("*").alias("n_closed"), avg("days").alias("mean_days")
    )
    percentiles_df = exact_percentiles(
        durations_df, keys, "days", {"median_days": 0.5, "p90_days": 0.9}
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("n_closed", "mean_days", "median_days", "p90_days")
    )
    return (
        means_df.unionByName(percentiles_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current status distribution of requests per commune and service."""
    return count_statuses(read_table(spark, data_dir, "served_requests"))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status periods of each request in the serving table."""
    return build_status_periods(read_table(spark, data_dir, "served_requests"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed status transitions, including reopenings, and the time spent in each status."""
    return count_transitions(read_table(spark, data_dir, "served_requests"))


def open_backlog_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Report open request counts by age band."""
    return bucket_backlog_by_age(read_table(spark, data_dir, "served_requests"), as_of)


def backlog_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commune's open backlog after every daily load."""
    return compute_backlog_history(read_table(spark, data_dir, "served_requests"))


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request resolution times per commune and service."""
    return compute_time_to_close(read_table(spark, data_dir, "served_requests"))
