"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from civiclake.sources.filesystem import make_temp_dir


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for intermediate results. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = make_temp_dir(spark, tempfile.gettempdir(), "civiclake")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def make_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return make_temp_dir(spark, get_scratch_root(spark), prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def pin_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and supports column pruning and predicate pushdown."""
    path = f"{make_scratch_dir(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for several writes and unpersist it on exit. Spark recomputes lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
