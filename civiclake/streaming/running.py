"""Helpers for starting streaming queries and awaiting their termination.

Every streaming job stores its tables and checkpoints under one root directory, and takes a trigger ``interval``
such as ``"1 minute"`` to run indefinitely. Without an interval, it processes the available data and stops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civiclake.sources.keyed import KeyedTable

# For streams that keep state for every request. Spark's default state store would hold it all on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_writer(
    df: DataFrame, root: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location and trigger configured."""
    writer = df.writeStream.option("checkpointLocation", f"{root}/checkpoints/{name}")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_stream(
    df: DataFrame,
    root: str,
    name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``<root>/<name>``. Spark's file sink guarantees exactly-once writes."""
    writer = stream_writer(df, root, name, interval)
    return writer.format("parquet").partitionBy(*partition_by).start(f"{root}/{name}")


def upsert_stream(
    df: DataFrame, table: KeyedTable, root: str, name: str, interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the groups that each micro-batch changes."""
    return (
        stream_writer(df, root, name, interval)
        .outputMode("update")
        .foreachBatch(table.upsert)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
