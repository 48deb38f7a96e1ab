"""Request volume by time and area. Window functions here run on pre-aggregated counts, never on individual requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    month,
    row_number,
    to_date,
    trunc,
    try_divide,
    unix_date,
    year,
)

from civiclake.operators.latest import count_with_top_category, current_rows
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_table

BASELINE_DAYS = 28

# Grouping columns for each drill-down level.
GRAINS = {
    "all": (),
    "service": ("service",),
    "commune": ("commune",),
    "commune_service": ("commune", "service"),
    "neighborhood": ("commune", "neighborhood"),
    "neighborhood_service": ("commune", "neighborhood", "service"),
}


def requests_per_day(served_df: DataFrame) -> DataFrame:
    """Count deduplicated requests per ``commune`` and ``request_date``, excluding those with a null date."""
    dated_df = served_df.withColumn("request_date", to_date("request_timestamp"))
    requests_df = current_rows(dated_df, "commune", "request_date").filter(
        "request_date IS NOT NULL"
    )
    return requests_df.groupBy("commune", "request_date").agg(
        count("*").alias("n_requests")
    )


def _count_requests_between(start_offset: int, end_offset: int) -> Column:
    """Sum a commune's request counts over an inclusive range of day offsets from the current row's date."""
    date_window = Window.partitionBy("commune").orderBy(unix_date("request_date"))
    return coalesce(
        F.sum("n_requests").over(date_window.rangeBetween(start_offset, end_offset)),
        lit(0),
    )


def daily_volume(served_df: DataFrame) -> DataFrame:
    """Compute daily request counts per commune, with a rolling 7-day sum and a running total."""
    return requests_per_day(served_df).withColumns(
        {
            "last_7_days": _count_requests_between(-6, 0),
            "running_total": _count_requests_between(Window.unboundedPreceding, 0),
        }
    )


def find_spikes(
    served_df: DataFrame, factor: int = 3, min_requests: int = 3
) -> DataFrame:
    """Find days when a commune's request count exceeds ``factor`` times its daily mean over the previous 28 days."""
    scaled_count = col("n_requests") * BASELINE_DAYS
    return (
        requests_per_day(served_df)
        .filter("commune IS NOT NULL")
        .withColumn("prior_28_days", _count_requests_between(-BASELINE_DAYS, -1))
        .filter(
            (col("n_requests") >= min_requests)
            & (scaled_count > factor * col("prior_28_days"))
        )
        .withColumn("times_usual", try_divide(scaled_count, "prior_28_days"))
    )


def monthly_trend(served_df: DataFrame) -> DataFrame:
    """Compute each service's monthly request count, share of the monthly total and month-over-month growth."""
    with_month_df = served_df.withColumn(
        "month_start", trunc(to_date("request_timestamp"), "month")
    )
    requests_df = current_rows(with_month_df, "category", "month_start").filter(
        "month_start IS NOT NULL"
    )
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        requests_df.groupBy("category", "month_start")
        .agg(count("*").alias("n_requests"))
        .withColumn(
            "month_share",
            col("n_requests")
            / F.sum("n_requests").over(Window.partitionBy("month_start")),
        )
        .withColumn(
            "previous_month",
            coalesce(F.sum("n_requests").over(previous_month_window), lit(0)),
        )
        .withColumn(
            "growth", expr("try_divide(n_requests - previous_month, previous_month)")
        )
    )


def rank_neighborhoods(served_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each commune's ``top_n`` neighborhoods by request count, with their share and most frequent service.

    The rank limit is applied before the shuffle, so a commune with many neighborhoods does not overload one task.
    """
    requests_df = current_rows(served_df, "commune", "neighborhood", "category").dropna(
        subset=["commune", "neighborhood"]
    )
    counts_df = checkpoint(
        count_with_top_category(requests_df, ["commune", "neighborhood"])
    )
    totals_df = counts_df.groupBy("commune").agg(F.sum("n_requests").alias("total"))
    rank_window = Window.partitionBy("commune").orderBy(
        desc("n_requests"), "neighborhood"
    )
    top_df = counts_df.withColumn("place_rank", row_number().over(rank_window)).filter(
        col("place_rank") <= top_n
    )
    return top_df.join(totals_df, "commune").selectExpr(
        "commune",
        "neighborhood",
        "place_rank",
        "n_requests",
        "n_requests / total AS commune_share",
        "top_category",
    )


def drill_down(served_df: DataFrame) -> DataFrame:
    """Count rows and distinct requests at each grain in ``GRAINS``.

    Each request's rows are pre-aggregated before the grouping sets expand them once per grain.
    """
    dimensions = GRAINS["neighborhood_service"]
    requests_df = (
        served_df.withColumnRenamed("category", "service")
        .groupBy("request_id", *dimensions)
        .count()
    )
    grain_by_grouping_id = {
        sum(
            2**bit
            for bit, dimension in enumerate(reversed(dimensions))
            if dimension not in columns
        ): grain
        for grain, columns in GRAINS.items()
    }
    when_clauses = " ".join(
        f"WHEN {grouping_id} THEN '{grain}'"
        for grouping_id, grain in grain_by_grouping_id.items()
    )
    totals_df = requests_df.groupingSets(
        [list(columns) for columns in GRAINS.values()], *dimensions
    ).agg(
        expr(f"CASE grouping_id() {when_clauses} END AS grain"),
        F.sum("count").alias("n_rows"),
        count_distinct("request_id").alias("n_requests"),
    )
    return totals_df.select("grain", *dimensions, "n_rows", "n_requests")


def daily_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request volume per commune."""
    return daily_volume(read_table(spark, data_dir, "served_requests"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with unusually high request volume, such as after a storm or an outage."""
    return find_spikes(read_table(spark, data_dir, "served_requests"))


def monthly_service_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly request volume per service."""
    return monthly_trend(read_table(spark, data_dir, "served_requests"))


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five neighborhoods with the most requests in each commune."""
    return rank_neighborhoods(read_table(spark, data_dir, "served_requests"))


def area_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drill-down totals by commune, neighborhood and service."""
    return drill_down(read_table(spark, data_dir, "served_requests"))
