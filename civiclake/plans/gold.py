"""Gold layer: request counts per commune and service, partitioned by commune."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, expr, lit

from civiclake.functions.text import to_partition_name
from civiclake.operators.normalize import normalize
from civiclake.operators.numbering import number_rows
from civiclake.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from civiclake.session import shuffle_partitions
from civiclake.sources.partitioned import (
    read_partitioned,
    overwrite_partitions,
    overwrite_table,
)
from civiclake.sources.scratch import checkpoint, make_scratch_dir
from civiclake.sources.tables import read_bronze, read_catalog, read_table, table_path

PARTITION_COLUMN = "commune_folder"


def count_requests(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``total_requests`` and any ``extra_aggs`` per ``commune`` and ``service``, without deduplicating."""
    return requests.groupBy("commune", col("category").alias("service")).agg(
        count("*").alias("total_requests"), *extra_aggs
    )


def rank_by_priority(counts: DataFrame) -> DataFrame:
    """Add ``priority_rank`` by descending request count, breaking ties by commune and service."""
    return number_rows(
        counts.orderBy(desc("total_requests"), "commune", "service"), "priority_rank"
    )


def _repartition_by_commune(counts: DataFrame) -> DataFrame:
    """Add the partition column and repartition by it, so each commune's few rows are written to a single file."""
    with_partition_column = counts.withColumn(
        PARTITION_COLUMN, to_partition_name(col("commune"))
    )
    return with_partition_column.repartition(
        shuffle_partitions(counts.sparkSession), PARTITION_COLUMN
    )


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Read the request counts from the gold table."""
    return read_partitioned(
        spark, gold_path, f"{GOLD_SCHEMA}, {PARTITION_COLUMN} string"
    ).drop(PARTITION_COLUMN)


def read_commune(spark: SparkSession, gold_path: str, commune: str | None) -> DataFrame:
    """Read one commune's counts, scanning only its partition."""
    counts = read_partitioned(
        spark, gold_path, f"{GOLD_SCHEMA}, {PARTITION_COLUMN} string"
    )
    return counts.filter(
        col(PARTITION_COLUMN) == to_partition_name(lit(commune).cast("string"))
    ).drop(PARTITION_COLUMN)


def publish_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Aggregate the silver table into request counts and overwrite the entire gold table with them."""
    publish_counts(
        count_requests(spark.read.schema(SILVER_SCHEMA).parquet(silver_path)), gold_path
    )


def publish_counts(counts: DataFrame, gold_path: str) -> None:
    """Overwrite the entire gold table with ``counts``."""
    overwrite_table(_repartition_by_commune(counts), gold_path, [PARTITION_COLUMN])


def refresh_gold(silver_snapshot: DataFrame, gold_path: str) -> DataFrame:
    """Refresh gold from a new silver snapshot, overwriting only the commune partitions whose counts changed.

    Returns ``previous_total``, ``total_requests`` and ``commune_changed`` for each group. A commune with no
    remaining requests has its partition emptied, but the directory stays until the next ``publish_gold``
    because the library never deletes a directory passed to it.
    """
    previous_counts = read_gold(
        silver_snapshot.sparkSession, gold_path
    ).withColumnRenamed("total_requests", "previous_total")
    total_aggs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("previous_total", "total_requests")
    )
    grouped = previous_counts.unionByName(
        count_requests(silver_snapshot), allowMissingColumns=True
    ).groupBy("commune", "service")
    commune_changed = bool_or(expr("previous_total != total_requests")).over(
        Window.partitionBy("commune")
    )
    comparison = checkpoint(
        grouped.agg(*total_aggs).withColumn("commune_changed", commune_changed)
    )

    empty_communes = (
        comparison.groupBy("commune")
        .agg(F.sum("total_requests").alias("left"))
        .filter("left = 0")
    )
    empty_partitions = [
        f"{PARTITION_COLUMN}={name}"
        for (name,) in empty_communes.select(
            to_partition_name(col("commune"))
        ).collect()
    ]
    changed_counts = comparison.filter("commune_changed AND total_requests > 0").select(
        "commune", "service", "total_requests"
    )
    overwrite_partitions(
        _repartition_by_commune(changed_counts),
        gold_path,
        [PARTITION_COLUMN],
        owned=empty_partitions,
    )
    return comparison


def gold_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from the silver snapshot and read it back."""
    gold_path = f"{make_scratch_dir(spark, 'gold')}/gold"
    publish_gold(spark, table_path(data_dir, "silver_requests"), gold_path)
    return read_gold(spark, gold_path)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from the previous snapshot, then refresh it to the current one."""
    gold_path = f"{make_scratch_dir(spark, 'gold')}/gold"
    publish_gold(spark, table_path(data_dir, "silver_previous"), gold_path)
    return refresh_gold(read_table(spark, data_dir, "silver_requests"), gold_path)


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commune and service pairs by request count, computed directly from the bronze documents."""
    requests = normalize(
        read_bronze(spark, data_dir),
        read_catalog(spark, data_dir),
        columns=["commune", "category"],
    )
    return rank_by_priority(count_requests(requests))
