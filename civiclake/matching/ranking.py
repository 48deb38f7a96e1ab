"""Rank communes and services after harmonizing spellings and languages and deduplicating resent requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, struct

from civiclake.matching.labels import harmonize_labels, labelled_requests
from civiclake.matching.names import normalize_spellings
from civiclake.operators.numbering import number_rows
from civiclake.operators.skew import lookup_join
from civiclake.sources.tables import read_bronze, read_catalog


def rank_harmonized(requests: DataFrame) -> DataFrame:
    """Rank canonical (commune, service) pairs by their number of distinct request ids.

    ``n_docs`` is the count that the unharmonized ranking reports for the same rows, and ``n_variants`` is
    the number of groups it splits them into. A blank service is treated as missing.
    """
    communes = normalize_spellings(requests, "commune").select(
        "commune", "usual_spelling"
    )
    services = harmonize_labels(requests, ("category",)).selectExpr(
        "label AS category", "harmonized_label"
    )
    harmonized = lookup_join(requests, communes, ["commune"], ["record_id"], "left")
    harmonized = lookup_join(harmonized, services, ["category"], ["record_id"], "left")
    counts = (
        harmonized.withColumn("variant", struct("commune", "category"))
        .groupBy(
            col("usual_spelling").alias("commune"),
            col("harmonized_label").alias("service"),
        )
        .agg(
            count_distinct("request_id").alias("n_requests"),
            count("*").alias("n_docs"),
            count_distinct("variant").alias("n_variants"),
        )
    )
    return number_rows(
        counts.orderBy(desc("n_requests"), "commune", "service"), "priority_rank"
    )


def harmonized_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (commune, service) pairs by request count, regardless of how the source systems spell them."""
    return rank_harmonized(
        labelled_requests(
            read_bronze(spark, data_dir), read_catalog(spark, data_dir), ["commune"]
        )
    )
