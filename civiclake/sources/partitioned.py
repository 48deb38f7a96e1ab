"""Plain Parquet tables with Hive-style partition directories, compatible with any Parquet reader."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.session import assumed_settings, listing_settings
from civiclake.sources import filesystem


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table with the types and column order of ``schema``; empty if the table does not exist."""
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    with assumed_settings(spark, listing_settings(spark)):
        return (
            spark.read.schema(schema)
            .parquet(path)
            .select(*StructType.fromDDL(schema).names)
        )


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the whole table, regardless of the session's partition overwrite mode."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], owned: Iterable[str] = ()
) -> None:
    """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

    ``owned`` lists the partition directories, such as ``batch_date=2026-02-01``, that ``df`` must
    fully replace. Spark skips a partition that receives no rows, which would leave stale rows in
    place, so any such directory is overwritten with an empty DataFrame.
    """
    spark = df.sparkSession
    previous_files = {
        partition: filesystem.list_names(spark, f"{path}/{partition}")
        for partition in owned
    }
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
    for partition, filenames in previous_files.items():
        if filenames and filesystem.exists(spark, f"{path}/{partition}/{filenames[0]}"):
            empty_dataframe(spark, df.drop(*partition_by).schema).write.mode(
                "overwrite"
            ).parquet(f"{path}/{partition}")
