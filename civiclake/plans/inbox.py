"""Write uploads to an inbox directory, one file per upload, and split those files into raw records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, regexp_extract, substr

from civiclake.catalog import Catalog
from civiclake.operators.normalize import classify_documents
from civiclake.operators.paths import with_parsed_paths
from civiclake.schemas import SILVER_COLUMNS
from civiclake.sources import filesystem
from civiclake.sources.json_files import read_records
from civiclake.sources.partitioned import read_partitioned, overwrite_table
from civiclake.sources.raw_files import original_name, stored_name, write_files
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import read_catalog, read_uploads

INBOX_FILENAME_PATTERN = r"(?s)\A(?:(\d{4}-\d\d-\d\d)_(-?\d+)_)?(.*)\z"
RECORDS_SCHEMA = "upload_id bigint, source_file string, record_no bigint, is_object boolean, doc string, run_date date"


def write_uploads_to_inbox(uploads: DataFrame, inbox_dir: str) -> None:
    """Write each upload with non-null ``file_text`` to the inbox as ``<run date>_<upload id>_<filename>``.

    Spark's file sources skip zero-byte files, so an empty upload is written as a single newline,
    which also yields no records.
    """
    inbox_filename = concat_ws(
        "_", col("run_date").cast("string"), col("upload_id").cast("string"), "filename"
    )
    files = uploads.filter("file_text IS NOT NULL").select(
        stored_name(inbox_filename).alias("relative_path"),
        expr(r"if(file_text = '', '\n', file_text) AS content"),
    )
    write_files(files, inbox_dir)


def upload_metadata_columns(spark: SparkSession, inbox_dir: str) -> dict[str, Column]:
    """Return expressions that parse ``run_date``, ``upload_id`` and ``filename`` from a file's ``path``.

    For a file without the date and id prefix, only ``filename`` is populated.
    """
    inbox_filename = original_name(
        substr("path", lit(len(filesystem.qualify_path(spark, inbox_dir)) + 2))
    )
    return {
        "run_date": regexp_extract(inbox_filename, INBOX_FILENAME_PATTERN, 1).try_cast(
            "date"
        ),
        "upload_id": regexp_extract(inbox_filename, INBOX_FILENAME_PATTERN, 2).try_cast(
            "bigint"
        ),
        "filename": regexp_extract(inbox_filename, INBOX_FILENAME_PATTERN, 3),
    }


def load_inbox_records(
    spark: SparkSession, inbox_dir: str, records_path: str
) -> DataFrame:
    """Rebuild the bronze table of raw records from the inbox files, partitioned by run date, and return it."""
    records = read_records(spark, [inbox_dir]).withColumns(
        upload_metadata_columns(spark, inbox_dir)
    )
    parsed_records = with_parsed_paths(
        records.drop("path").withColumnRenamed("filename", "source_file"), []
    )
    overwrite_table(parsed_records, records_path, ["run_date"])
    return read_partitioned(spark, records_path, RECORDS_SCHEMA)


def scan_files(
    spark: SparkSession, paths: Sequence[str], catalog: Catalog
) -> DataFrame:
    """Return the request columns or rejection ``reason`` of each record in the JSON files, without writing anything."""
    return classify_documents(
        read_records(spark, paths), catalog, keep=["path", "record_no"]
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run loading the uploads as files and return each record's result under the current catalog."""
    inbox_dir = f"{make_scratch_dir(spark, 'scan')}/inbox"
    write_uploads_to_inbox(read_uploads(spark, data_dir), inbox_dir)
    classified = scan_files(
        spark, [inbox_dir], read_catalog(spark, data_dir)
    ).withColumns(upload_metadata_columns(spark, inbox_dir))
    return classified.select("upload_id", "record_no", *SILVER_COLUMNS, "reason")


def json_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every upload into numbered records and flag whether each is a JSON object."""
    scratch_dir = make_scratch_dir(spark, "records")
    write_uploads_to_inbox(read_uploads(spark, data_dir), f"{scratch_dir}/inbox")
    return load_inbox_records(
        spark, f"{scratch_dir}/inbox", f"{scratch_dir}/records"
    ).select("upload_id", "record_no", "is_object", "doc")
