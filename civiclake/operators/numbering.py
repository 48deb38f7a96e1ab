"""Assign consecutive row numbers without moving all rows to a single partition."""

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from civiclake.sources.scratch import checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Add ``output_col`` with consecutive integers from ``after + 1``, in row order if the input is sorted.

    The input is checkpointed first, so a retried task sees the same rows in the same order and assigns
    the same numbers. Only one count per partition is collected to the driver, and no row is shuffled.
    """
    checkpointed = checkpoint(df)
    row_counts = dict(checkpointed.groupBy(spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=after + 1,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[spark_partition_id()]
    return checkpointed.withColumn(
        output_col,
        offset + monotonically_increasing_id().bitwiseAND(2**ROW_OFFSET_BITS - 1),
    )
