"""Streaming jobs over raw documents. None uses a watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, when
from pyspark.sql.streaming import StreamingQuery

from civiclake.catalog import Catalog
from civiclake.operators.normalize import AXES, normalize
from civiclake.plans.gold import count_requests
from civiclake.plans.silver import (
    PARTITION_COLUMNS,
    quarantine_rows,
    silver_rows,
    classify_for_load,
)
from civiclake.schemas import (
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
    SILVER_WITH_LINEAGE_SCHEMA,
)
from civiclake.session import assumed_settings
from civiclake.sources.batches import read_batches, write_batch
from civiclake.sources.keyed import KeyedTable
from civiclake.sources.partitioned import read_partitioned
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import read_catalog, stream_bronze
from civiclake.streaming.running import (
    LARGE_STATE_SETTINGS,
    append_stream,
    await_all,
    stream_writer,
    upsert_stream,
)

CLASSIFIED_SCHEMA = (
    f"{SILVER_WITH_LINEAGE_SCHEMA}, reason string, doc string, layer string"
)


def start_silver(
    documents: DataFrame, catalog: Catalog, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append documents to ``layer=silver`` or ``layer=quarantine`` under ``<root>/layers``, partitioned by batch date.

    The layers share one sink, so each document is parsed once and a micro-batch commits to both atomically.
    """
    layer = when(isnull("reason"), "silver").otherwise("quarantine")
    classified_df = classify_for_load(documents, catalog).withColumn("layer", layer)
    return [
        append_stream(
            classified_df, root, "layers", interval, ["layer", *PARTITION_COLUMNS]
        )
    ]


def read_streamed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Read the silver rows written by ``start_silver``."""
    return silver_rows(
        read_partitioned(spark, f"{root}/layers", CLASSIFIED_SCHEMA).filter(
            "layer = 'silver'"
        )
    )


def read_streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the documents quarantined by ``start_silver``, with their rejection reasons."""
    return quarantine_rows(
        read_partitioned(spark, f"{root}/layers", CLASSIFIED_SCHEMA).filter(
            "layer = 'quarantine'"
        )
    )


def open_gold_counts(spark: SparkSession, root: str) -> KeyedTable:
    """Open the counts table maintained by ``start_gold_counts``."""
    return KeyedTable(
        spark, f"{root}/gold", f"{GOLD_SCHEMA}, last_batch date", ["commune", "service"]
    )


def start_gold_counts(
    documents: DataFrame, catalog: Catalog, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts request counts per commune and service."""
    requests_df = normalize(
        documents, catalog, keep=["batch_date"], columns=["commune", "category"]
    )
    counts_df = count_requests(requests_df, F.max("batch_date").alias("last_batch"))
    table = open_gold_counts(documents.sparkSession, root)
    return [upsert_stream(counts_df, table, root, "gold", interval)]


def start_distinct_versions(
    documents: DataFrame, catalog: Catalog, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate silver rows, appending the first occurrence of each to ``<root>/versions``.

    ``dropDuplicates`` has no map-side combine, so a heavily redelivered version would overload one task.
    An aggregation does have one. It tracks the timestamps of the first and last micro-batch containing
    each version, which are stable across restarts; a version is new while the two are equal.
    """
    # State keys are compared bit for bit. Adding zero normalizes -0.0 to 0.0.
    normalized_coords = {axis: col(axis) + 0.0 for axis in AXES}
    new_versions_df = (
        normalize(documents, catalog)
        .withColumns({**normalized_coords, "batch_time": current_timestamp()})
        .groupBy(*SILVER_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{root}/versions", batch_id)

    writer = stream_writer(new_versions_df, root, "versions", interval).outputMode(
        "update"
    )
    with assumed_settings(documents.sparkSession, LARGE_STATE_SETTINGS):
        return [writer.foreachBatch(process_batch).start()]


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated versions written by ``start_distinct_versions``."""
    return read_batches(spark, f"{root}/versions", SILVER_SCHEMA)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents into silver and return the table."""
    root = make_scratch_dir(spark, "stream-silver")
    await_all(
        start_silver(
            stream_bronze(spark, data_dir, by_date=True),
            read_catalog(spark, data_dir),
            root,
        )
    )
    return read_streamed_silver(spark, root).drop("source_file")


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents into gold counts and return the table."""
    root = make_scratch_dir(spark, "stream-gold")
    await_all(
        start_gold_counts(
            stream_bronze(spark, data_dir), read_catalog(spark, data_dir), root
        )
    )
    return open_gold_counts(spark, root).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents and return the deduplicated request versions."""
    root = make_scratch_dir(spark, "stream-versions")
    await_all(
        start_distinct_versions(
            stream_bronze(spark, data_dir), read_catalog(spark, data_dir), root
        )
    )
    return read_versions(spark, root)
