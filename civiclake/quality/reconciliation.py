"""Row count reconciliation between a silver snapshot and the serving table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.sources.tables import read_table


def reconcile(silver: DataFrame, served: DataFrame) -> DataFrame:
    """Compare row counts per commune and service, with five metrics that fully account for the difference.

    A silver row whose id has no served row in its group was either never served or served in another group,
    and vice versa. ``n_surplus`` is served rows minus silver rows for ids present on both sides of a group.

    Rows are pre-aggregated by id and group, so a placeholder id adds only one row per group to its window partition.
    """
    keys = ("request_id", "commune", "category AS service")
    combined = silver.selectExpr(*keys, "1 AS in_silver", "0 AS in_served").union(
        served.selectExpr(*keys, "0", "1")
    )
    requests = combined.groupBy("request_id", "commune", "service").agg(
        F.sum("in_silver").alias("n_silver"), F.sum("in_served").alias("n_served")
    )
    request_window = Window.partitionBy("request_id")
    for side in ("silver", "served"):
        requests = requests.withColumn(
            f"is_{side}", F.max(f"n_{side}").over(request_window) > 0
        )
    metrics = {
        "silver_rows": "n_silver",
        "served_rows": "n_served",
        "n_never_served": "if(is_served, 0, n_silver)",
        "n_served_elsewhere": "if(is_served AND n_served = 0, n_silver, 0)",
        "n_not_in_silver": "if(is_silver, 0, n_served)",
        "n_silver_elsewhere": "if(is_silver AND n_silver = 0, n_served, 0)",
        "n_surplus": "if(n_silver > 0 AND n_served > 0, n_served - n_silver, 0)",
    }
    return requests.groupBy("commune", "service").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the previous silver snapshot with the serving table."""
    return reconcile(
        read_table(spark, data_dir, "silver_previous"),
        read_table(spark, data_dir, "served_requests"),
    )
