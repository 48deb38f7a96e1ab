"""Predict the risk that a newly ingested request will not be closed by the deadline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    datediff,
    expr,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from civiclake.functions.text import normalize_text, is_closed
from civiclake.models import naive_bayes
from civiclake.sources.scratch import checkpoint
from civiclake.sources.tables import read_table

DEADLINE_DAYS = 30
DEFAULT_RISK = 0.5


def score_slow_closure(
    served: DataFrame, test_from: date, recent_from: date
) -> DataFrame:
    """Score the ``risk`` that each request not closed on arrival will not be closed within ``DEADLINE_DAYS``.

    Features come only from a request's first row: its service, commune and status, and whether it
    arrived late. The model is trained on requests first ingested before ``test_from``. Requests from
    ``recent_from`` onward are too recent to have a label.
    """
    with_ingest_date = served.withColumn("start", to_date("ingested_at"))
    was_late = (datediff("start", to_date("request_timestamp")) > 3).alias("was_late")
    histories = with_ingest_date.groupBy("request_id").agg(
        min_by(struct("category", "commune", "status", was_late, "start"), "id").alias(
            "first"
        ),
        F.min(when(is_closed(col("status")), col("start"))).alias("closed_on"),
    )
    features = [
        concat_ws("=", lit(name), normalize_text(col(name).cast("string")))
        for name in ("category", "commune", "status", "was_late")
    ]
    start = col("start")
    is_slow = expr(f"(datediff(closed_on, start) <= {DEADLINE_DAYS}) IS NOT TRUE")
    requests = checkpoint(
        histories.select("request_id", "first.*", "closed_on")
        .filter(~is_closed(col("status")))
        .select(
            "request_id",
            when(start < test_from, "train")
            .when(start < recent_from, "test")
            .otherwise("recent")
            .alias("split"),
            when(start < recent_from, is_slow).alias("is_slow"),
            naive_bayes.feature_set(array(*features)).alias("features"),
        )
    )
    model = naive_bayes.fit(
        requests.filter("split = 'train'").selectExpr("features", "is_slow AS label")
    )
    risk = (
        f"coalesce(if(predicted, confidence, 1 - confidence), {DEFAULT_RISK}D) AS risk"
    )
    return naive_bayes.predict(requests, model, ["request_id"]).selectExpr(
        "request_id", "split", "is_slow", risk
    )


def predict_slow_closure(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 9, 1),
    recent_from: date = date(2025, 12, 1),
) -> DataFrame:
    """Predict the risk that served requests will not be closed within 30 days."""
    return score_slow_closure(
        read_table(spark, data_dir, "served_requests"), test_from, recent_from
    )
