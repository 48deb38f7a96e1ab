"""Unpack the landed files into the bronze table of raw documents.

Incremental loads, backfills, the quarantine and the quality reports all read this table. Unlike the
raw files, it splits evenly across tasks and assigns every record an id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civiclake.operators.numbering import number_rows
from civiclake.plans.landing import land_uploads, landed_dates, records_of_dates
from civiclake.schemas import BRONZE_SCHEMA
from civiclake.sources.partitioned import read_partitioned
from civiclake.sources.scratch import make_scratch_dir, materialize_as_parquet
from civiclake.sources.tables import read_uploads
from civiclake.sources.versioned import VersionedRecord

DOCUMENTS_SCHEMA = f"{BRONZE_SCHEMA}, record_no bigint, doc_hash bigint"
RECORD_KEY = ["batch_date", "source_file", "record_no", "doc_hash"]

# Each run reserves a range of ids, so ids increase across runs without scanning for the current maximum.
IDS_PER_RUN = 10**12


def read_documents(spark: SparkSession, documents_path: str) -> DataFrame:
    """Read the bronze table, including each record's position in its source file."""
    return read_partitioned(spark, documents_path, DOCUMENTS_SCHEMA)


def unpack_files(
    spark: SparkSession,
    landing_dir: str,
    run_dates: Sequence[date],
    documents_path: str,
) -> None:
    """Append the records from the files landed for ``run_dates`` to the table at ``documents_path``.

    Existing records keep their ids and are skipped, so the job is idempotent even after a partial failure.
    If a file was replaced, its changed records are appended and the earlier versions are kept as history.
    Each run assigns ids in order of date, file and position, so they do not depend on the cluster.
    """
    existing_records = read_documents(spark, documents_path).filter(
        col("batch_date").isin(list(run_dates))
    )
    landed_records = records_of_dates(
        spark, landing_dir, run_dates, numbered=True
    ).selectExpr(
        "filename AS source_file",
        "run_date AS batch_date",
        "doc",
        "record_no",
        "xxhash64(doc) AS doc_hash",
    )
    new_records = landed_records.join(existing_records, RECORD_KEY, "left_anti")

    journal = VersionedRecord(spark, f"{documents_path}/_runs")
    n_runs = journal.record.get("n_runs", 0)
    journal.update(n_runs=n_runs + 1)
    records_with_ids = number_rows(
        materialize_as_parquet(new_records, "unseen").orderBy(RECORD_KEY),
        "record_id",
        after=n_runs * IDS_PER_RUN,
    )
    records_with_ids.write.mode("append").partitionBy("batch_date").parquet(
        documents_path
    )


def bronze_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every upload, unpack the stored files into a bronze table, and return it."""
    scratch_dir = make_scratch_dir(spark, "unpack")
    land_uploads(read_uploads(spark, data_dir), f"{scratch_dir}/bronze")
    unpack_files(
        spark,
        f"{scratch_dir}/bronze",
        landed_dates(spark, f"{scratch_dir}/bronze"),
        f"{scratch_dir}/documents",
    )
    return read_documents(spark, f"{scratch_dir}/documents").drop("doc_hash")
