"""Shuffle small records in compressed, columnar blocks.

N-grams and text fragments are so numerous and small that one Spark row per record would cost several
times the payload. Each task instead emits one row per bucket, holding all its records for that bucket.
To keep blocks large when there are thousands of buckets, records are routed in stages, as in a radix
sort: each shuffle partitions by one digit of the bucket id.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id
from pyspark.sql.types import StructType

from civiclake.llm.arrays import mark_run_starts, get_run_offsets
from civiclake.llm.tasks import Batches, slice_batches, release_memory_after

COMPRESSION_LEVEL = 3
FAN_OUT = 512
FORWARD_BATCH_BYTES = 8 * 2**20


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def count_buckets(df: DataFrame, size: int, bucket_size: int) -> int:
    """Return the bucket count needed to hold ``size`` at up to ``bucket_size`` each, with at least one per core."""
    return max(
        math.ceil(size / bucket_size), df.sparkSession.sparkContext.defaultParallelism
    )


def get_shuffle_strides(n_buckets: int) -> list[int]:
    """Return the number of adjacent buckets grouped together at each shuffle stage."""
    stride = math.ceil(n_buckets / FAN_OUT)
    return [stride, *get_shuffle_strides(stride)] if stride > 1 else [1]


def deal(
    records: pa.RecordBatch, bucket_ids: np.ndarray, stride: int, first_bucket: int = 0
) -> dict[str, pa.Array]:
    """Serialize records into ``bucket`` and ``block`` columns, one block per ``stride`` buckets, preserving order."""
    if stride > 1:
        records = records.append_column(
            "onward", pa.array(bucket_ids % stride, pa.int32())
        )
    bucket_ids = first_bucket + bucket_ids // stride * stride
    sort_indices = np.argsort(bucket_ids, kind="stable")
    records = records.take(sort_indices)
    bucket_ids = bucket_ids[sort_indices]
    offsets = get_run_offsets(mark_run_starts(bucket_ids))
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", COMPRESSION_LEVEL), use_threads=False
    )
    blocks = []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_batch(records.slice(start, end - start))
        blocks.append(sink.getvalue().to_pybytes())
    return {
        "bucket": pa.array(bucket_ids[offsets[:-1]], pa.int64()),
        "block": pa.array(blocks, pa.binary()),
    }


def per_bucket(
    blocks_df: DataFrame,
    strides: list[int],
    func: Callable[[int, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle blocks built by ``deal`` with the first stride to their buckets, and apply ``func`` to each bucket.

    A row with a null block goes to the bucket in its ``bucket`` column. A group of N buckets is spread over N
    tasks. The choice of task depends only on the source partition, so routing is deterministic across retries.
    """
    routed_df = blocks_df.withColumn("lane", spark_partition_id())
    for stride, next_stride in pairwise(strides):
        salted_df = routed_df.withColumn("lane", col("lane") % stride)
        routed_df = _apply_per_group(
            salted_df,
            ["bucket", "lane"],
            partial(_forward_blocks, stride=next_stride),
            routed_df.schema.toNullable(),
        )
    return _apply_per_group(routed_df.drop("lane"), ["bucket"], func, schema)


def deserialize_blocks(blocks: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield the record batch stored in each non-null block."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block in blocks.drop_null():
        yield pa.ipc.open_stream(block.as_py(), options=options).read_next_batch()


def pad_to_schema(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch with missing columns filled with nulls, so that two row types can share a shuffle."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[..., Batches],
    schema: StructType | str,
) -> DataFrame:
    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from release_memory_after(
            func(*(value.as_py() for value in key), batches)
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _forward_blocks(
    first_bucket: int, lane: int, batches: Batches, stride: int
) -> Batches:
    for batch in slice_batches(batches, "block", FORWARD_BATCH_BYTES):
        yield batch.filter(batch["block"].is_null())
        if tables := [
            pa.table(records) for records in deserialize_blocks(batch["block"])
        ]:
            [records] = (
                pa.concat_tables(tables, promote_options="permissive")
                .combine_chunks()
                .to_batches()
            )
            block_columns = deal(
                records.drop_columns("onward"),
                records["onward"].to_numpy(),
                stride,
                first_bucket,
            )
            yield pad_to_schema(
                block_columns | {"lane": [lane] * len(block_columns["block"])},
                batch.schema,
            )
