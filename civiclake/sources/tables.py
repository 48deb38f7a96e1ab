"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from civiclake.catalog import Catalog, MappingRule
from civiclake.schemas import INPUT_TABLE_SCHEMAS
from civiclake.sources import filesystem

CURRENT_EDITION = "current"
PROPOSED_EDITION = "proposed"
MINIMAL_EDITION = "minimal"

# Catalog rules are collected to the driver to build expressions. A larger table indicates bad input.
MAX_CATALOG_RULES = 10_000

# Lower and upper bounds of Spark's default split size for scan tasks.
MIN_SCAN_TASK_BYTES = 4 * 2**20
MAX_SCAN_TASK_BYTES = 128 * 2**20

# Caps the micro-batch size when processing a backlog, which limits how much a restart reprocesses.
MICRO_BATCH_BYTES_PER_CORE = 512 * 2**20

# By default a file stream silently skips a file that arrives with a modification time over a week old.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference pass."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size and no file age limit."""
    max_batch_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_batch_bytes
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A file stream requires a directory or a glob. The braces make a glob that also matches a single file.
    return file_stream_reader(spark, INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def _get_cores_if_underutilized(
    spark: SparkSession, data_dir: str, name: str
) -> int | None:
    """Return the number of cores if scanning the table would leave most of them idle, otherwise None."""
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = (
        filesystem.total_bytes(spark, [table_path(data_dir, name)]) / num_cores
    )
    if bytes_per_core >= MAX_SCAN_TASK_BYTES:
        return None
    if 2 * bytes_per_core < MIN_SCAN_TASK_BYTES:
        return num_cores
    # A row group is never split, so the scan may be skewed. Counting rows reads only the Parquet footers.
    partition_counts_df = (
        read_table(spark, data_dir, name).groupBy(spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in partition_counts_df.collect()]
    return (
        num_cores
        if max(row_counts, default=0) * num_cores > 2 * sum(row_counts)
        else None
    )


def _repartition_documents(
    documents: DataFrame, num_partitions: int | None, by_date: bool
) -> DataFrame:
    if num_partitions and by_date:
        return documents.repartitionByRange(num_partitions, "batch_date", "record_id")
    return (
        documents.repartition(num_partitions, "record_id")
        if num_partitions
        else documents
    )


def read_bronze(spark: SparkSession, data_dir: str, by_date: bool = False) -> DataFrame:
    """Read the raw documents, repartitioning if needed to use all cores.

    Parsing costs far more than scanning, so a table too small to keep the cores busy is shuffled first;
    ``by_date`` then range-partitions by batch date, for jobs that write by date. A large table is not shuffled.
    """
    documents = read_table(spark, data_dir, "bronze_documents")
    return _repartition_documents(
        documents,
        _get_cores_if_underutilized(spark, data_dir, "bronze_documents"),
        by_date,
    )


def stream_bronze(
    spark: SparkSession, data_dir: str, by_date: bool = False
) -> DataFrame:
    """Read the raw documents as a stream, repartitioned as in ``read_bronze``."""
    documents = stream_table(spark, data_dir, "bronze_documents")
    return _repartition_documents(
        documents,
        _get_cores_if_underutilized(spark, data_dir, "bronze_documents"),
        by_date,
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads, repartitioning if needed so that jobs writing one file per upload use all cores."""
    uploads_df = read_table(spark, data_dir, "landing_files")
    num_cores = _get_cores_if_underutilized(spark, data_dir, "landing_files")
    return (
        uploads_df.repartition(num_cores, "filename", "run_date")
        if num_cores
        else uploads_df
    )


def read_editions(spark: SparkSession, data_dir: str) -> dict[str, Catalog]:
    """Read all catalogs in the ``mapping_catalog`` table, keyed by edition."""
    rows = read_table(spark, data_dir, "mapping_catalog").take(MAX_CATALOG_RULES + 1)
    if len(rows) > MAX_CATALOG_RULES:
        raise ValueError(f"mapping_catalog has more than {MAX_CATALOG_RULES} rules")
    rules_by_edition = defaultdict(list)
    for edition, *rule_fields in rows:
        rules_by_edition[edition].append(MappingRule(*rule_fields))
    return {
        edition: Catalog(tuple(rules)) for edition, rules in rules_by_edition.items()
    }


def read_catalog(
    spark: SparkSession, data_dir: str, edition: str = CURRENT_EDITION
) -> Catalog:
    """Read one edition of ``mapping_catalog``. Raises on an unknown edition, which would reject every document."""
    editions = read_editions(spark, data_dir)
    if edition not in editions:
        raise ValueError(
            f"mapping_catalog has no edition {edition!r}, only {sorted(editions)}"
        )
    return editions[edition]


def read_catalog_file(spark: SparkSession, path: str) -> Catalog:
    """Read a catalog from a JSON file."""
    return Catalog.from_json(filesystem.read_text(spark, path))
