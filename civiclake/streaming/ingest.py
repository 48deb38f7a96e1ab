"""Streaming file ingestion: load each JSON file arriving in the inbox through bronze into silver exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from civiclake.catalog import Catalog
from civiclake.functions.temporal import utc_literal
from civiclake.operators.normalize import (
    filter_accepted,
    classify_documents,
    filter_rejected,
)
from civiclake.plans.inbox import upload_metadata_columns, write_uploads_to_inbox
from civiclake.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from civiclake.session import assumed_settings, small_file_settings
from civiclake.sources import filesystem
from civiclake.sources.batches import read_batches, write_batch
from civiclake.sources.json_files import FILE_SCHEMA, read_records, split_files
from civiclake.sources.partitioned import empty_dataframe
from civiclake.sources.scratch import cached, make_scratch_dir
from civiclake.sources.tables import UNLIMITED_FILE_AGE, read_catalog, read_uploads
from civiclake.streaming.running import await_all, stream_writer

# Caps the files per micro-batch, since their paths pass through the driver.
MICRO_BATCH_FILES = 50_000

# Up to this size, listing a file again costs more than reading it, so the stream loads its content directly.
SMALL_FILE_BYTES = 2**20

FILE = ["upload_id", "filename", "run_date"]
FILE_COLUMNS = "upload_id bigint, filename string, run_date date"
LAYER_SCHEMAS = {
    "bronze": f"{FILE_COLUMNS}, record_no bigint, doc string",
    "silver": f"{FILE_COLUMNS}, record_no bigint, {SILVER_SCHEMA}",
    "quarantine": f"{FILE_COLUMNS}, record_no bigint, reason string, doc string",
    "audit": f"{FILE_COLUMNS}, read_rows bigint, rows_written bigint, bad_records bigint, ingested_at timestamp_ntz",
}


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Read a layer written by ``start_file_ingest``. ``layer`` must be a key of ``LAYER_SCHEMAS``."""
    return read_batches(spark, f"{root}/{layer}", LAYER_SCHEMAS[layer])


def start_file_ingest(
    spark: SparkSession,
    inbox: str,
    catalog: Catalog,
    root: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Split, normalize and audit each file that arrives in ``inbox``.

    A restart replays the interrupted micro-batch, overwriting its partial output in every layer.
    """

    def classify_records(records_df: DataFrame) -> DataFrame:
        # The shuffle compacts records from many small input files into a few output files.
        return classify_documents(
            records_df.repartition(*FILE, "record_no"), catalog, keep=records_df.columns
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_cols = upload_metadata_columns(spark, inbox)
        with cached(
            classify_records(
                _extract_records(spark, batch_df.withColumns(metadata_cols))
            )
        ) as classified_df:
            if (
                unread_paths := classified_df.select("unread_path")
                .dropna()
                .toArrow()["unread_path"]
                .to_pylist()
            ):
                with cached(
                    classify_records(
                        read_records(spark, unread_paths)
                        .withColumns(metadata_cols)
                        .drop("path")
                    )
                ) as fallback_df:
                    write_layers(
                        classified_df.unionByName(
                            fallback_df, allowMissingColumns=True
                        ),
                        batch_id,
                    )
            else:
                write_layers(classified_df, batch_id)

    def write_layers(classified_df: DataFrame, batch_id: int) -> None:
        records_df = classified_df.filter("record_no IS NOT NULL")
        layers = {
            "bronze": records_df.select(*FILE, "record_no", "doc"),
            "silver": filter_accepted(records_df).select(
                *FILE, "record_no", *SILVER_COLUMNS
            ),
            "quarantine": filter_rejected(records_df).select(
                *FILE, "record_no", "reason", "doc"
            ),
            "audit": _build_audit_entries(classified_df),
        }
        for layer, layer_df in layers.items():
            write_batch(layer_df, f"{root}/{layer}", batch_id)

    return [
        stream_writer(_stream_inbox_files(spark, inbox), root, "ingest", interval)
        .foreachBatch(process_batch)
        .start()
    ]


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    catalog: Catalog,
    root: str,
    interval: str | None = None,
) -> None:
    """Run ``start_file_ingest`` until it terminates, with the session temporarily tuned for many small files."""
    with assumed_settings(spark, small_file_settings(spark)):
        await_all(start_file_ingest(spark, inbox, catalog, root, interval))


def _stream_inbox_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` of each inbox file, including ``content`` for small, valid UTF-8 files."""
    filesystem.make_dir(spark, inbox)
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    reader = reader.options(
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=MICRO_BATCH_FILES,
        recursiveFileLookup=True,
    )
    # Unlike ``length``, ``_metadata.file_size`` is known before any task starts, so each file is scanned only once.
    files = reader.load(inbox)
    is_small = col("_metadata.file_size") <= SMALL_FILE_BYTES
    # A regex split would replace invalid UTF-8 bytes, which bronze must preserve.
    small_files_df = files.filter(is_small).select(
        "path", expr("if(is_valid_utf8(content), content, NULL) AS content")
    )
    return small_files_df.unionByName(
        files.filter(~is_small).select("path"), allowMissingColumns=True
    )


def _extract_records(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Split files into records, emitting a row with a null ``record_no`` for each file that yields none.

    If the content was not loaded, that row sets ``unread_path`` for the batch reader, which parallelizes large files.
    """
    files = files.withColumn("unread_path", when(isnull("content"), col("path")))
    records_df = split_files(files, keep=[*FILE, "unread_path"], outer=True).drop(
        "path"
    )
    # A union uses its left side's session, so this binds the result to the caller's session instead of the stream's.
    return empty_dataframe(spark, records_df.schema).union(records_df)


def _build_audit_entries(classified_df: DataFrame) -> DataFrame:
    """Build one audit entry per file, including files with no records."""
    is_record = col("record_no").isNotNull()
    return classified_df.groupBy(*FILE).agg(
        count_if(is_record).alias("read_rows"),
        count_if(is_record & isnull("reason")).alias("rows_written"),
        count_if(is_record & isnotnull("reason")).alias("bad_records"),
        utc_literal().alias("ingested_at"),
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads to an inbox, ingest it as a stream, and return the audit entries."""
    root = make_scratch_dir(spark, "stream-files")
    write_uploads_to_inbox(read_uploads(spark, data_dir), f"{root}/inbox")
    watch_inbox(spark, f"{root}/inbox", read_catalog(spark, data_dir), root)
    return read_layer(spark, root, "audit").drop("run_date", "ingested_at")
