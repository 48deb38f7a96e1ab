"""Helpers for running NumPy code in Spark tasks, slicing Arrow batches to bound worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from civiclake.llm.arrays import mark_run_starts, lengths_to_offsets, get_run_offsets
from civiclake.sources import filesystem
from civiclake.sources.scratch import make_scratch_dir

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_SLICE_BYTES = 2 * 2**20

ARCHIVE_NAME = "civiclake-tasks.zip"

Batches = Iterator[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_dir(spark, 'code')}/{ARCHIVE_NAME}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = BATCH_SLICE_BYTES,
) -> Batches:
    """Split batches at row boundaries into non-empty slices of roughly ``size``, measured on ``column``.

    A row's size is its byte length for text columns, its element count for lists, and its value for integers.
    """
    for batch in batches:
        sizes = batch[column]
        if pa.types.is_list(sizes.type):
            sizes = pc.list_value_length(sizes)
        elif not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        row_offsets = lengths_to_offsets(np.asarray(sizes.fill_null(0)))[:-1]
        for start, end in pairwise(
            get_run_offsets(mark_run_starts(row_offsets // size))
        ):
            yield batch.slice(start, end - start)


def release_memory_after(batches: Batches) -> Batches:
    """Yield the batches, then release unused memory so an idle worker does not retain its peak allocation.

    During iteration, Arrow shares NumPy's allocator so each can reuse memory freed by the other.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from batches
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = BATCH_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice. It must return a dict of columns in ``schema`` order."""
    return map_batches(
        df,
        lambda batches: map(
            pa.record_batch, map(func, slice_batches(batches, column, size))
        ),
        schema,
    )
