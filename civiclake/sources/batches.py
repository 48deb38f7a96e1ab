"""Exactly-once streaming appends to plain Parquet tables, with one partition per micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources import filesystem
from civiclake.sources.partitioned import read_partitioned


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch and return the stored rows. Replaying the batch after a restart overwrites its partition.

    A restart replays at most the last batch. An earlier ``batch_id`` means the stream's checkpoint
    was lost or replaced, so raise an error rather than silently drop or duplicate rows.
    """
    if filesystem.exists(batch_df.sparkSession, f"{path}/batch_id={batch_id + 1}"):
        raise RuntimeError(f"{path} is past batch {batch_id}, at which the stream is")
    partition_path = f"{path}/batch_id={batch_id}"
    batch_df.write.mode("overwrite").parquet(partition_path)
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(partition_path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all micro-batches written so far."""
    return read_partitioned(spark, path, f"{schema}, batch_id bigint").drop("batch_id")
