"""Detect bursts of reports about one service in one neighborhood, which may indicate an outage.

Spark's session windows need a watermark, which would drop late rows, and cannot count distinct IDs.
The stream therefore stores counts per request and time slot, and after each micro-batch recomputes
only the bursts that the new reports could affect.
"""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.temporal import MICROS_PER_HOUR, micros_between, to_micros
from civiclake.operators.skew import lookup_join
from civiclake.sources.batches import read_batches, write_batch
from civiclake.sources.keyed import KeyedTable
from civiclake.sources.scratch import checkpoint, make_scratch_dir
from civiclake.sources.tables import stream_table
from civiclake.streaming.running import await_all, stream_writer

MAX_GAP_MICROS = 6 * MICROS_PER_HOUR
MIN_REQUESTS = 2

# A slot spans the maximum gap, so all its reports belong to one burst. It is identified by its start time.
SLOT_MICROS = MAX_GAP_MICROS

# Only the weeks affected by a micro-batch are scanned, using at most MAX_SCAN_RANGES pushed-down range filters.
WEEK_MICROS = 7 * 24 * MICROS_PER_HOUR
MAX_SCAN_RANGES = 20

GROUP_KEY = ["commune", "neighborhood", "category"]
GROUP_KEY_SCHEMA = "commune string, neighborhood string, category string"
SLOT_COUNTS_SCHEMA = f"{GROUP_KEY_SCHEMA}, slot bigint, request_id string, first timestamp_ntz, last timestamp_ntz, n_rows bigint"
BURST_KEY = [*GROUP_KEY, "first_slot", "last_slot"]
BURSTS_SCHEMA = (
    f"{GROUP_KEY_SCHEMA}, first_slot bigint, last_slot bigint, "
    "burst_start timestamp_ntz, burst_end timestamp_ntz, n_requests bigint, n_rows bigint"
)


def _floor_to_step(micros: Column, step: int) -> Column:
    return micros - pmod(micros, lit(step))


def count_reports_by_slot(silver: DataFrame) -> DataFrame:
    """Count reports per group key, slot and request, with their first and last timestamps."""
    slot = _floor_to_step(to_micros("request_timestamp"), SLOT_MICROS).alias("slot")
    return (
        silver.dropna(subset=[*GROUP_KEY, "request_timestamp"])
        .groupBy(*GROUP_KEY, slot, "request_id")
        .agg(
            F.min("request_timestamp").alias("first"),
            F.max("request_timestamp").alias("last"),
            count("*").alias("n_rows"),
        )
    )


def find_bursts(slot_counts_df: DataFrame) -> DataFrame:
    """Sessionize slot counts into bursts of any size. The window processes one row per slot, even for a hot key."""
    slot_window = Window.partitionBy(*GROUP_KEY).orderBy("slot")
    exceeds_max_gap = (
        micros_between(lag("last").over(slot_window), "first") > MAX_GAP_MICROS
    )
    slots_df = (
        slot_counts_df.groupBy(*GROUP_KEY, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("follows_a_gap", exceeds_max_gap)
        .select(
            *GROUP_KEY,
            "slot",
            count_if("follows_a_gap").over(slot_window).alias("burst_no"),
        )
    )
    return (
        lookup_join(slot_counts_df, slots_df, [*GROUP_KEY, "slot"], ["request_id"])
        .groupBy(*GROUP_KEY, "burst_no")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            count_distinct("request_id").alias("n_requests"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("burst_no")
    )


def _open_bursts(spark: SparkSession, root: str) -> KeyedTable:
    """Open the bursts table. It includes single-request bursts, since a later report may extend them."""
    return KeyedTable(spark, f"{root}/bursts", BURSTS_SCHEMA, BURST_KEY)


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Read the bursts from ``start_bursts`` that have at least ``MIN_REQUESTS`` requests, including ongoing ones."""
    return (
        _open_bursts(spark, root)
        .read()
        .filter(col("n_requests") >= MIN_REQUESTS)
        .drop("first_slot", "last_slot")
    )


def start_bursts(
    silver: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that maintains the bursts table. An arbitrarily late row can extend a burst or merge two."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _open_bursts(batch_df.sparkSession, root)
        new_counts_df = write_batch(
            count_reports_by_slot(batch_df), f"{root}/tallies", batch_id
        )
        if batch_id == 0:
            table.upsert(find_bursts(new_counts_df), batch_id)
            return
        stale_bursts_df = checkpoint(_find_adjacent_bursts(new_counts_df, table.read()))
        slots_df = checkpoint(
            _explode_slots(stale_bursts_df)
            .select(*GROUP_KEY, "slot")
            .union(new_counts_df.select(*GROUP_KEY, "slot"))
            .distinct()
        )
        history_df = read_batches(
            batch_df.sparkSession, f"{root}/tallies", SLOT_COUNTS_SCHEMA
        ).filter(_week_overlap_predicate(slots_df, "slot", "slot"))
        affected_counts_df = lookup_join(
            history_df, slots_df, [*GROUP_KEY, "slot"], ["request_id"], "left_semi"
        )
        table.upsert(find_bursts(affected_counts_df), batch_id, removed=stale_bursts_df)

    return [
        stream_writer(silver, root, "bursts", interval)
        .foreachBatch(process_batch)
        .start()
    ]


def _explode_slots(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.withColumn(
        "slot", explode(sequence("first_slot", "last_slot", lit(SLOT_MICROS)))
    )


def _find_adjacent_bursts(slot_counts_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
    """Return the keys of bursts that overlap or are adjacent to a slot in ``slot_counts_df``."""
    nearby_slots = array(*(col("slot") + offset * SLOT_MICROS for offset in (-1, 0, 1)))
    nearby_slots_df = checkpoint(
        slot_counts_df.select(
            *GROUP_KEY, explode(nearby_slots).alias("slot")
        ).distinct()
    )
    candidates_df = _explode_slots(
        bursts_df.filter(
            _week_overlap_predicate(nearby_slots_df, "first_slot", "last_slot")
        )
    )
    return (
        candidates_df.join(nearby_slots_df, [*GROUP_KEY, "slot"], "left_semi")
        .select(*BURST_KEY)
        .distinct()
    )


def _week_overlap_predicate(
    slots_df: DataFrame, start_col: str, end_col: str
) -> Column:
    """Build a pushdown predicate for rows whose range overlaps a week in ``slots_df``. It may match extra rows."""
    weeks = sorted(
        week
        for (week,) in slots_df.select(_floor_to_step(col("slot"), WEEK_MICROS))
        .distinct()
        .collect()
    )
    widest_gaps = sorted(
        sorted(pairwise(weeks), key=lambda gap: gap[0] - gap[1])[: MAX_SCAN_RANGES - 1]
    )
    start_weeks = weeks[:1] + [next_week for _, next_week in widest_gaps]
    end_weeks = [prev_week for prev_week, _ in widest_gaps] + weeks[-1:]
    predicates = (
        (col(end_col) >= low) & (col(start_col) < high + WEEK_MICROS)
        for low, high in zip(start_weeks, end_weeks)
    )
    return reduce(operator.or_, predicates, lit(False))


def stream_report_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the silver snapshot and return the detected bursts."""
    root = make_scratch_dir(spark, "stream-bursts")
    await_all(start_bursts(stream_table(spark, data_dir, "silver_requests"), root))
    return read_bursts(spark, root)
