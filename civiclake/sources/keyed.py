"""A merge-on-read table with one row per key. The cost of an upsert scales with the changes, not the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from civiclake.sources.versioned import VersionedTable

MAX_PARTS = 32


class KeyedTable:
    """A table that appends each micro-batch's changes and resolves the latest row per key on read.

    The changes are compacted every ``MAX_PARTS`` batches, which bounds the read cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        table = self._open()
        latest_df = (
            self._newest(table.read())
            if len(table.parts) > 1
            else table.read().filter("NOT is_removed")
        )
        return latest_df.drop("batch_id", "is_removed")

    def next_batch_id(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return self._open().note("last_batch_id", -1) + 1

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Apply a micro-batch exactly once: delete the keys in ``removed``, then upsert ``df``.

        A restart replays at most the last batch. An earlier batch ID means that the stream's checkpoint
        was lost or replaced, and continuing would silently drop or duplicate rows.
        """
        table = self._open()
        last_batch_id = table.note("last_batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.path} is at batch {last_batch_id}, but the stream is at batch {batch_id}"
            )
        if batch_id == last_batch_id:
            # Spark commits a batch's state only if the batch is computed in full.
            df.write.format("noop").mode("append").save()
            return

        changes_df = df.withColumn("is_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self._keys, lit(True).alias("is_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        table.append(
            changes_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            last_batch_id=batch_id,
        )
        if len(table.parts) > MAX_PARTS:
            table.replace(self._newest(table.read()))

    def _open(self) -> VersionedTable:
        return VersionedTable(
            self._spark,
            self._path,
            f"{self._schema}, batch_id bigint, is_removed boolean",
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        values = struct(*changes_df.drop(*self._keys).columns)
        sort_key = struct("batch_id", ~col("is_removed"))
        latest_df = changes_df.groupBy(*self._keys).agg(
            max_by(values, sort_key).alias("newest")
        )
        return (
            latest_df.select(*self._keys, "newest.*")
            .filter("NOT is_removed")
            .select(*changes_df.columns)
        )
