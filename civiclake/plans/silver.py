"""Load silver from the bronze table of raw documents and quarantine the rejected ones.

Both tables keep each row's ``record_id``, ``source_file`` and ``batch_date``, and are partitioned by batch date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from civiclake.catalog import Catalog
from civiclake.operators.normalize import (
    filter_accepted,
    classify_documents,
    normalize,
    filter_rejected,
)
from civiclake.schemas import (
    LINEAGE_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
    SILVER_WITH_LINEAGE_SCHEMA,
)
from civiclake.sources import filesystem
from civiclake.sources.partitioned import read_partitioned, overwrite_partitions
from civiclake.sources.scratch import cached, checkpoint, make_scratch_dir
from civiclake.sources.tables import PROPOSED_EDITION, read_bronze, read_catalog

PARTITION_COLUMNS = ["batch_date"]


def write_silver(documents: DataFrame, catalog: Catalog, path: str) -> DataFrame:
    """Normalize the documents, overwrite an unpartitioned table of the eight request columns, and return it."""
    normalize(documents, catalog).write.mode("overwrite").parquet(path)
    return documents.sparkSession.read.schema(SILVER_SCHEMA).parquet(path)


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Read the silver table partitioned by batch date."""
    return read_partitioned(spark, silver, SILVER_WITH_LINEAGE_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the quarantined documents and their rejection reasons."""
    return read_partitioned(spark, quarantine, QUARANTINE_SCHEMA)


def classify_for_load(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Classify documents for ``silver_rows`` and ``quarantine_rows``, keeping the large ``doc`` only for rejects."""
    classified = classify_documents(documents, catalog, keep=[*LINEAGE_COLUMNS, "doc"])
    return classified.withColumn("doc", when(isnotnull("reason"), col("doc")))


def silver_rows(classified: DataFrame) -> DataFrame:
    """Return the accepted documents with the silver table's columns."""
    return filter_accepted(classified).select(*LINEAGE_COLUMNS, *SILVER_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected documents with the quarantine table's columns."""
    return filter_rejected(classified).select(*LINEAGE_COLUMNS, "reason", "doc")


def find_rejects(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return quarantine rows for the invalid raw documents, parsing only the request id."""
    return quarantine_rows(
        classify_documents(
            documents, catalog, keep=[*LINEAGE_COLUMNS, "doc"], columns=[]
        )
    )


def collect_batch_dates(df: DataFrame) -> list[date]:
    """Collect the distinct batch dates in ascending order."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


def replace_dates(df: DataFrame, path: str, batch_dates: Iterable[date]) -> None:
    """Overwrite the partitions for ``batch_dates`` with ``df``, emptying those it has no rows for."""
    overwrite_partitions(
        df,
        path,
        PARTITION_COLUMNS,
        owned=[f"batch_date={batch_date}" for batch_date in batch_dates],
    )


def append_missing(df: DataFrame, path: str) -> None:
    """Append only the rows with a new ``record_id``, so a load is idempotent even after a partial failure."""
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        existing_ids = read_partitioned(
            spark, path, "record_id bigint, batch_date date"
        )
        df = df.join(
            existing_ids.filter(col("batch_date").isin(collect_batch_dates(df))),
            "record_id",
            "left_anti",
        )
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def quarantine_documents(
    documents: DataFrame, catalog: Catalog, quarantine: str
) -> None:
    """Overwrite the quarantine partitions for the documents' batch dates with the rejected documents."""
    replace_dates(
        find_rejects(documents, catalog), quarantine, collect_batch_dates(documents)
    )


def split_documents(
    documents: DataFrame, catalog: Catalog, silver: str, quarantine: str
) -> None:
    """Overwrite the silver and quarantine partitions for the documents' batch dates, parsing each document once."""
    with cached(classify_for_load(documents, catalog)) as classified:
        batch_dates = collect_batch_dates(classified)
        replace_dates(silver_rows(classified), silver, batch_dates)
        replace_dates(quarantine_rows(classified), quarantine, batch_dates)


def replay_quarantine(
    spark: SparkSession, catalog: Catalog, silver: str, quarantine: str
) -> DataFrame:
    """Reprocess the quarantined documents with ``catalog`` and move the accepted ones to silver.

    Returns each document's ``outcome`` (``released`` or its rejection reason), with the request columns
    populated for released rows. Silver is written first, so an interrupted replay loses no data and the
    next run completes the move.
    """
    reclassified = checkpoint(
        classify_for_load(read_quarantine(spark, quarantine).drop("reason"), catalog)
    )
    released = silver_rows(reclassified)
    if batch_dates := collect_batch_dates(released):
        append_missing(released, silver)
        still_rejected = quarantine_rows(reclassified).filter(
            col("batch_date").isin(batch_dates)
        )
        replace_dates(still_rejected, quarantine, batch_dates)
    value_exprs = (
        f"if(reason IS NULL, {column}, NULL) AS {column}" for column in SILVER_COLUMNS
    )
    return reclassified.selectExpr(
        "record_id", "coalesce(reason, 'released') AS outcome", *value_exprs
    )


def silver_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all raw documents into a silver table and read it back."""
    silver_path = f"{make_scratch_dir(spark, 'silver')}/silver"
    return write_silver(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir), silver_path
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw document rejected from silver and read the quarantine table back."""
    quarantine_path = f"{make_scratch_dir(spark, 'quarantine')}/quarantine"
    quarantine_documents(
        read_bronze(spark, data_dir, by_date=True),
        read_catalog(spark, data_dir),
        quarantine_path,
    )
    return read_quarantine(spark, quarantine_path)


def quarantine_replay(
    spark: SparkSession, data_dir: str, edition: str = PROPOSED_EDITION
) -> DataFrame:
    """Process bronze with the current catalog, then replay the quarantined documents with another edition."""
    scratch_dir = make_scratch_dir(spark, "replay")
    silver_path = f"{scratch_dir}/silver"
    quarantine_path = f"{scratch_dir}/quarantine"
    split_documents(
        read_bronze(spark, data_dir, by_date=True),
        read_catalog(spark, data_dir),
        silver_path,
        quarantine_path,
    )
    return replay_quarantine(
        spark, read_catalog(spark, data_dir, edition), silver_path, quarantine_path
    )
