"""Hot key detection and joins that are robust to key skew."""

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from civiclake.session import shuffle_partitions
from civiclake.sources.scratch import pin_and_measure

MAX_BROADCAST_BYTES = 32 * 2**20
MIN_HOT_ROWS = 1000

# Expected number of sampled rows for the smallest key that can qualify as hot.
SAMPLED_HOT_ROWS = 32

# Hot key threshold, as a fraction of all rows, for joins whose cost is quadratic in a key's row count.
PAIRING_SHARE = 0.001


class HotKeys(NamedTuple):
    """The number of salt buckets for each row's key (1 unless it is hot), and the maximum across all keys."""

    n_shares: Column
    most_shares: int

    @property
    def is_hot(self) -> Column:
        return self.n_shares > 1


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float = 1.0
) -> HotKeys | None:
    """Return the keys with too many rows for one task, or ``None`` if there are none.

    A key is hot when it fills half an average shuffle partition or holds ``min_share`` of the rows, so
    by default there are at most two per partition. It gets enough salt buckets to keep each under half that
    threshold. Counts come from a sample, which only affects how work is distributed, never the result.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLED_HOT_ROWS / MIN_HOT_ROWS)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = (
        df.selectExpr(f"{key_hash} AS value")
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    load_ratio = col("count") / (
        min(min_share, 0.5 / n_partitions) * counts.agg(F.sum("count")).scalar()
    )
    hot_counts = counts.withColumn("loads", load_ratio).filter(
        f"loads >= 1 AND count >= {fraction * MIN_HOT_ROWS}"
    )

    # Bucket counts are powers of two, so the keys fall into a few sets, each with a constant-time lookup.
    hashes_by_n_buckets = defaultdict(list)
    for row in hot_counts.collect():
        hashes_by_n_buckets[
            min(2 * n_partitions, 2 ** math.ceil(math.log2(2 * row.loads)))
        ].append(f"{row.value}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_buckets}"
        for n_buckets, hashes in hashes_by_n_buckets.items()
    )
    return (
        HotKeys(expr(f"CASE {' '.join(cases)} ELSE 1 END"), max(hashes_by_n_buckets))
        if hashes_by_n_buckets
        else None
    )


def _join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_aliases = {key: f"other_{key}" for key in join_keys}
    key_conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in join_keys]
    condition = reduce(
        operator.and_, key_conditions if where is None else [*key_conditions, where]
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    min_share: float = 1.0,
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, salting the hot keys of ``left`` to spread them across tasks.

    A hot key's left rows are salted by the hash of ``salt_cols``, which is deterministic across task
    retries, and its right rows are replicated to every salt bucket. ``how`` must be ``inner`` or a left join.
    """
    hot_keys = find_hot_keys(left, join_keys, min_share)
    if hot_keys is None:
        return _join_on(left, right, join_keys, how, where)
    left = left.withColumn("salt", pmod(F.hash(*salt_cols), hot_keys.n_shares))
    right = right.withColumn("salt", explode(sequence(lit(0), hot_keys.n_shares - 1)))
    return _join_on(left, right, [*join_keys, "salt"], how, where).drop("salt")


def _estimate_value_bytes(field: StructField) -> Column:
    """Estimate a value's size in a broadcast row: an eight-byte slot plus any variable-length content."""
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, StructType | ArrayType | MapType):
        content = to_json(field.name)
    else:
        return lit(8)
    return 8 + coalesce(octet_length(content), lit(0))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    The lookup table is materialized once and its size is estimated. A small table is broadcast to avoid
    shuffling ``df``; a larger one uses ``salted_join``. Set ``is_stored`` if the table is already stored
    or checkpointed and will not change, to estimate its size without writing it again.
    """
    size_bytes = F.sum(sum(map(_estimate_value_bytes, lookup.schema)))
    if is_stored:
        metrics = lookup.agg(size_bytes.alias("size")).first()
    else:
        lookup, metrics = pin_and_measure(lookup, size=size_bytes)
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return _join_on(df, broadcast(lookup), join_keys, how, None)
    return salted_join(df, lookup.hint("merge"), join_keys, salt_cols, how)
