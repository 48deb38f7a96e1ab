"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.catalog import DEFAULT_CATALOG, Catalog
from civiclake.plans import (
    backfill,
    daily,
    export,
    gold,
    incremental,
    landing,
    serving,
    silver,
    snapshots,
    star,
    unpack,
)
from civiclake.plans.lake import Lake
from civiclake.reports import lookups
from civiclake.schemas import (
    BRONZE_SCHEMA,
    COORDINATE_UPDATES_SCHEMA,
    SERVED_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
)
from civiclake.session import build_session
from civiclake.sources.database import DatabaseTable
from civiclake.sources.tables import (
    CURRENT_EDITION,
    file_stream_reader,
    read_catalog,
    read_catalog_file,
)
from civiclake.streaming.bursts import start_bursts
from civiclake.streaming.documents import (
    start_distinct_versions,
    start_gold_counts,
    start_silver,
)
from civiclake.streaming.ingest import watch_inbox
from civiclake.streaming.running import await_all
from civiclake.streaming.served import start_current_requests, start_daily_counts

log = logging.getLogger(__name__)

EXIT_MISSING_INPUT = 3

# Stream name -> (start function, input schema). Streams that read raw documents also need a catalog.
STREAMS = {
    "silver": (start_silver, BRONZE_SCHEMA),
    "gold-counts": (start_gold_counts, BRONZE_SCHEMA),
    "versions": (start_distinct_versions, BRONZE_SCHEMA),
    "bursts": (start_bursts, SILVER_SCHEMA),
    "current-requests": (start_current_requests, SERVED_SCHEMA),
    "daily-counts": (start_daily_counts, SERVED_SCHEMA),
}

ARGUMENTS = {
    "files": {"nargs": "+", "help": "the JSON files to upload"},
    "names": {
        "nargs": "+",
        "help": "the names of files that are in bronze for the run date",
    },
    "query": {
        "help": "a function of (spark, data_dir), such as reports.volume.volume_spikes"
    },
    "stream": {"choices": list(STREAMS), "help": "the table to keep current"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as 2026-03-01 or 20260301",
    },
    "--lake": {
        "required": True,
        "type": Lake.under,
        "help": "the folder that holds the layers",
    },
    "--root": {"required": True, "help": "the folder that holds this job's tables"},
    "--documents": {"required": True, "help": "a Parquet table of raw documents"},
    "--silver": {"required": True, "help": "a Parquet table of silver rows"},
    "--gold": {"required": True, "help": "the folder of the gold counts"},
    "--updates": {
        "required": True,
        "help": "a Parquet table of coordinate corrections",
    },
    "--table": {
        "required": True,
        "help": "the database table; CIVICLAKE_JDBC_URL says where it is",
    },
    "--export-to": {
        "metavar": "TABLE",
        "help": "also put the rows in this table of the CIVICLAKE_JDBC_URL database",
    },
    "--rejects": {"required": True, "help": "the folder for over-long rows"},
    "--inbox": {"required": True, "help": "the folder to watch"},
    "--source": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--catalog": {
        "help": "a .json catalog, or a folder with mapping_catalog.parquet; by default the built-in one"
    },
    "--edition": {
        "default": CURRENT_EDITION,
        "help": "the edition to take from mapping_catalog.parquet",
    },
    "--first-date": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first batch date to replay",
    },
    "--last-date": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "the last batch date to replay",
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SECONDS,
        "help": "seconds before the one retry",
    },
    "--retain": {
        "type": int,
        "default": 0,
        "help": "the number of replaced versions that are still needed",
    },
    "--interval": {"help": "keep running and look this often, such as '1 minute'"},
    "--refresh": {
        "action": "store_true",
        "help": "rewrite only the communes that changed",
    },
    "--upsert": {
        "action": "store_true",
        "help": "keep one row per request instead of appending",
    },
    "--period": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
        "help": "in UTC",
    },
    "--box": {
        "nargs": 4,
        "type": float,
        "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
        "help": "in degrees",
    },
    "--near": {
        "nargs": 3,
        "type": float,
        "metavar": ("LATITUDE", "LONGITUDE", "METRES"),
        "help": "a circle",
    },
    "--status": {"nargs": "+", "help": "any of these statuses"},
    "--category": {"nargs": "+", "help": "any of these categories"},
}
CATALOG_ARGUMENTS = "--catalog --edition"


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    if options.catalog is None:
        return DEFAULT_CATALOG
    if options.catalog.endswith(".json"):
        return read_catalog_file(spark, options.catalog)
    return read_catalog(spark, options.catalog, options.edition)


def _get_export_table(options: argparse.Namespace) -> DatabaseTable | None:
    return (
        DatabaseTable.from_environment(options.export_to) if options.export_to else None
    )


def _get_upload_exit_code(uploads_df: DataFrame) -> int:
    """Log missing input files and return a nonzero exit code if there are any. They do not block other files."""
    missing_files = [
        row.filename
        for row in uploads_df.filter("file_text IS NULL").select("filename").collect()
    ]
    if missing_files:
        log.error("Missing input files: %s", ", ".join(missing_files))
    return EXIT_MISSING_INPUT if missing_files else 0


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _land(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land raw files unchanged in bronze under a run date."""
    uploads_df = landing.uploads_from_files(spark, options.files, options.run_date)
    landing.land_uploads(uploads_df, options.lake.bronze, [options.run_date]).show(
        truncate=False
    )
    return _get_upload_exit_code(uploads_df)


def _load_raw_documents(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the records from a run date's bronze files into the raw documents table."""
    unpack.unpack_files(
        spark, options.lake.bronze, [options.run_date], options.lake.documents
    )


def _load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Normalize the named bronze files into silver snapshots and load them into the serving table."""
    table = _get_export_table(options)
    df = snapshots.load_files(
        spark,
        options.lake,
        options.names,
        options.run_date,
        _load_catalog(spark, options),
    )
    if table:
        # The serving load has already quarantined rows that exceed the length limits.
        table.append(df.filter(~serving.is_too_long()).select(*SILVER_COLUMNS))


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land a run date's files and write its snapshots, quarantine and load log, retrying a failed step once."""
    uploads_df = landing.uploads_from_files(spark, options.files, options.run_date)
    catalog = _load_catalog(spark, options)
    table = _get_export_table(options)
    daily.run_daily(
        uploads_df,
        options.lake,
        [options.run_date],
        catalog,
        options.retry_delay,
        table,
    ).show()
    return _get_upload_exit_code(uploads_df)


def _run_all_layers(spark: SparkSession, options: argparse.Namespace) -> int:
    """Process a run date's files through the bronze, silver, serving and gold layers."""
    uploads_df = landing.uploads_from_files(spark, options.files, options.run_date)
    catalog = _load_catalog(spark, options)
    table = _get_export_table(options)
    counts_df = daily.run_all_layers(
        uploads_df, options.lake, [options.run_date], catalog, export_to=table
    )
    gold.rank_by_priority(counts_df).show(truncate=False)
    return _get_upload_exit_code(uploads_df)


def _load_serving_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a silver snapshot into the serving table, unless an identical snapshot was already loaded."""
    write_fn = (
        serving.upsert_into_serving if options.upsert else serving.append_to_serving
    )
    snapshot_df = spark.read.schema(SILVER_SCHEMA).parquet(options.silver)
    write_fn(snapshot_df, options.lake.serving, load=serving.content_name(snapshot_df))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the serving table by removing unchanged duplicate rows."""
    serving.compact_serving(spark, options.lake.serving)


def _apply_corrections(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply coordinate corrections to the serving table."""
    serving.correct_coordinates(
        spark.read.schema(COORDINATE_UPDATES_SCHEMA).parquet(options.updates),
        options.lake.serving,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the serving table's live rows to the published directory and list directories eligible for cleanup."""
    for directory in serving.publish_serving(
        spark, options.lake.serving, options.lake.published, options.retain
    ):
        print(directory)


def _build_star_schema(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or refresh the dashboard fact and dimension tables from the serving table."""
    star.refresh_star_schema(
        serving.open_serving(spark, options.lake.serving).read(), options.lake.star
    )


def _build_lookup_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the month- and tile-partitioned copies of the serving table for time-range and spatial lookups."""
    serving_df = serving.open_serving(spark, options.lake.serving).read().drop("geom")
    lookups.write_partitioned_by_month(serving_df, options.lake.by_time)
    lookups.write_partitioned_by_tile(serving_df, options.lake.by_place)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the requests that match all the given filters, as of the last run of the lay-out command."""
    lookup_filter = lookups.LookupFilter(
        period=options.period,
        box=options.box and lookups.BoundingBox(*options.box),
        circle=options.near and lookups.Circle(*options.near),
        statuses=options.status,
        categories=options.category,
    )
    _write_or_show(
        lookups.fetch_requests(
            spark, options.lake.by_time, options.lake.by_place, lookup_filter
        ),
        options,
    )


def _build_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count silver rows per commune and service."""
    if options.refresh:
        gold.refresh_gold(
            spark.read.schema(SILVER_SCHEMA).parquet(options.silver), options.gold
        )
    else:
        gold.publish_gold(spark, options.silver, options.gold)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append silver rows to a table in a SQL database."""
    table = DatabaseTable.from_environment(options.table)
    snapshot_df = spark.read.schema(SILVER_SCHEMA).parquet(options.silver)
    export.export_snapshot(
        snapshot_df, table, options.rejects, load=serving.content_name(snapshot_df)
    )


def _load_pending(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load raw documents from files not yet marked as loaded in the load log."""
    documents_df = spark.read.schema(BRONZE_SCHEMA).parquet(options.documents)
    table_paths = (
        f"{options.root}/{name}" for name in ("silver", "quarantine", "load_log")
    )
    incremental.load_pending(documents_df, _load_catalog(spark, options), *table_paths)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver from the raw documents after a catalog change."""
    documents_df = spark.read.schema(BRONZE_SCHEMA).parquet(options.documents)
    date_range = options.first_date, options.last_date
    rebuilt_dates = backfill.backfill(
        documents_df,
        _load_catalog(spark, options),
        f"{options.root}/silver",
        *date_range,
    )
    log.info("Rebuilt %d batch dates", len(rebuilt_dates))


def _replay_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess quarantined documents with a corrected catalog and release those that pass validation."""
    table_paths = f"{options.root}/silver", f"{options.root}/quarantine"
    silver.replay_quarantine(
        spark, _load_catalog(spark, options), *table_paths
    ).groupBy("outcome").count().show()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a directory and ingest each new file exactly once."""
    watch_inbox(
        spark,
        options.inbox,
        _load_catalog(spark, options),
        options.root,
        options.interval,
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a table from a Parquet file stream of raw documents, silver rows or serving rows."""
    start_stream, schema = STREAMS[options.stream]
    catalog_kwargs = (
        {"catalog": _load_catalog(spark, options)} if schema == BRONZE_SCHEMA else {}
    )
    stream_df = file_stream_reader(spark, schema).parquet(options.source)
    await_all(
        start_stream(
            stream_df, root=options.root, interval=options.interval, **catalog_kwargs
        )
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, check or model on a directory of input tables."""
    module_name, _, func_name = options.query.rpartition(".")
    _write_or_show(
        getattr(importlib.import_module(f"civiclake.{module_name}"), func_name)(
            spark, options.data
        ),
        options,
    )


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], int | None], str]
] = {
    "land": (_land, "--lake --run-date files"),
    "unpack": (_load_raw_documents, "--lake --run-date"),
    "load-files": (
        _load_files,
        f"--lake --run-date --export-to {CATALOG_ARGUMENTS} names",
    ),
    "daily": (
        _run_daily,
        f"--lake --run-date --retry-delay --export-to {CATALOG_ARGUMENTS} files",
    ),
    "all-layers": (
        _run_all_layers,
        f"--lake --run-date --export-to {CATALOG_ARGUMENTS} files",
    ),
    "serve": (_load_serving_table, "--lake --silver --upsert"),
    "compact": (_compact, "--lake"),
    "correct": (_apply_corrections, "--lake --updates"),
    "publish": (_publish, "--lake --retain"),
    "star": (_build_star_schema, "--lake"),
    "lay-out": (_build_lookup_tables, "--lake"),
    "lookup": (_lookup, "--lake --period --box --near --status --category --output"),
    "gold": (_build_gold, "--silver --gold --refresh"),
    "export": (_export, "--silver --table --rejects"),
    "load-pending": (_load_pending, f"--documents --root {CATALOG_ARGUMENTS}"),
    "backfill": (
        _backfill,
        f"--documents --root --first-date --last-date {CATALOG_ARGUMENTS}",
    ),
    "replay": (_replay_quarantine, f"--root {CATALOG_ARGUMENTS}"),
    "watch": (_watch, f"--inbox --root --interval {CATALOG_ARGUMENTS}"),
    "stream": (_run_stream, f"stream --source --root --interval {CATALOG_ARGUMENTS}"),
    "query": (_run_query, "query --data --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="civiclake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    start_time = time.monotonic()
    exit_code = options.run(spark, options) or 0
    log.info("%s took %.1f seconds", options.command, time.monotonic() - start_time)
    return exit_code
