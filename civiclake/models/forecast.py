"""Forecast daily request volume per commune."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from civiclake.reports.volume import requests_per_day
from civiclake.sources.scratch import pin_and_measure
from civiclake.sources.tables import read_table

LEVEL_HALF_LIFE_DAYS = 21
SHARE_HALF_LIFE_DAYS = 180


def forecast_volume(
    served: DataFrame, first_day: date, last_day: date, n_days: int = 14
) -> DataFrame:
    """Fit on ``first_day`` through ``last_day`` and forecast the next ``n_days``, alongside actual counts to date.

    Most communes have too few requests to estimate their own level or weekly seasonality. The forecast is
    therefore the product of the recent level across all communes, a day-of-week factor and the commune's
    long-run share. Weights decay exponentially with age: quickly for the level and slowly for the share.
    """
    training_dates = [
        last_day - timedelta(days_ago)
        for days_ago in range((last_day - first_day).days + 1)
    ]
    forecast_dates = [
        last_day + timedelta(days_ahead) for days_ahead in range(1, n_days + 1)
    ]
    age_days = datediff(lit(last_day), "request_date")
    training_count = when(age_days >= 0, col("n_requests")).otherwise(0)

    def decayed_sum(half_life: int) -> Column:
        # Sum as decimals so the result does not depend on row order.
        return F.sum(
            (training_count * F.pow(0.5, age_days / half_life)).cast("decimal(28,12)")
        ).cast("double")

    counts, totals = pin_and_measure(
        requests_per_day(served).filter(
            isnotnull("commune")
            & col("request_date").between(first_day, forecast_dates[-1])
        ),
        recent=decayed_sum(LEVEL_HALF_LIFE_DAYS),
        long_run=decayed_sum(SHARE_HALF_LIFE_DAYS),
        **{
            f"weekday_{day}": F.sum(
                when(F.weekday("request_date") == day, training_count)
            )
            for day in range(7)
        },
    )
    weekday_means = [
        (totals[f"weekday_{weekday}"] or 0)
        / max(1, sum(day.weekday() == weekday for day in training_dates))
        for weekday in range(7)
    ]
    expected_total = sum(
        weekday_means[day.weekday()] * 0.5 ** (days_ago / LEVEL_HALF_LIFE_DAYS)
        for days_ago, day in enumerate(training_dates)
    )
    level = totals["recent"] / expected_total if expected_total else 0.0
    total_forecast = lit([level * mean for mean in weekday_means])[
        F.weekday("forecast_date")
    ]

    communes = counts.groupBy("commune").agg(
        F.sum(training_count).alias("n_known"),
        (decayed_sum(SHARE_HALF_LIFE_DAYS) / (totals["long_run"] or 1)).alias("share"),
        map_from_entries(
            collect_list(when(age_days < 0, struct("request_date", "n_requests")))
        ).alias("actuals"),
    )
    return (
        communes.filter("n_known > 0")
        .withColumn("forecast_date", explode(lit(forecast_dates)))
        .select(
            "commune",
            "forecast_date",
            expr(
                "coalesce(try_element_at(actuals, forecast_date), 0) AS actual_requests"
            ),
            (col("share") * total_forecast).alias("forecast_requests"),
        )
    )


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 11, 30),
) -> DataFrame:
    """Forecast two weeks of daily requests per commune for crew planning."""
    return forecast_volume(
        read_table(spark, data_dir, "served_requests"), first_day, last_day
    )
