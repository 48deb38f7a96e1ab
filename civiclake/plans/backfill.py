"""Backfill silver from bronze after a catalog change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civiclake.catalog import Catalog
from civiclake.operators.normalize import normalize
from civiclake.plans.silver import collect_batch_dates, read_silver, replace_dates
from civiclake.schemas import LINEAGE_COLUMNS
from civiclake.sources.scratch import make_scratch_dir
from civiclake.sources.tables import PROPOSED_EDITION, read_bronze, read_catalog
from civiclake.sources.versioned import VersionedRecord

DATES_PER_CHUNK = 31


def backfill(
    documents: DataFrame,
    catalog: Catalog,
    silver: str,
    first_date: date = date.min,
    last_date: date = date.max,
    dates_per_step: int = DATES_PER_CHUNK,
) -> list[date]:
    """Overwrite the silver partitions in the date range not yet built with ``catalog``, and return their dates.

    A journal stored with the table records the catalog fingerprint of each batch date. It is updated after
    every chunk, so an interrupted backfill reprocesses at most ``dates_per_step`` dates. A chunk's entries are
    cleared before it starts, so a partially overwritten date is not treated as complete under the old catalog either.
    """
    journal = VersionedRecord(documents.sparkSession, f"{silver}/_backfill")
    pending_dates = [
        batch_date
        for batch_date in collect_batch_dates(documents)
        if first_date <= batch_date <= last_date
        and journal.record.get(str(batch_date)) != catalog.fingerprint
    ]
    for start in range(0, len(pending_dates), dates_per_step):
        chunk_dates = pending_dates[start : start + dates_per_step]
        journal.update(**dict.fromkeys(map(str, chunk_dates)))
        normalized = normalize(
            documents.filter(col("batch_date").isin(chunk_dates)),
            catalog,
            keep=LINEAGE_COLUMNS,
        )
        replace_dates(normalized, silver, chunk_dates)
        journal.update(**dict.fromkeys(map(str, chunk_dates), catalog.fingerprint))
    return pending_dates


def bronze_backfill(
    spark: SparkSession, data_dir: str, edition: str = PROPOSED_EDITION
) -> DataFrame:
    """Build silver with the current catalog, backfill all dates with another edition, and read silver back."""
    silver_path = f"{make_scratch_dir(spark, 'backfill')}/silver"
    documents = read_bronze(spark, data_dir, by_date=True)
    backfill(documents, read_catalog(spark, data_dir), silver_path)
    backfill(documents, read_catalog(spark, data_dir, edition), silver_path)
    return read_silver(spark, silver_path).drop("source_file")
