"""Dashboard star schema: one fact row per request, plus place and service dimensions with stable surrogate keys."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from civiclake.functions.temporal import utc_literal
from civiclake.functions.text import is_closed
from civiclake.operators.numbering import number_rows
from civiclake.operators.runs import number_runs
from civiclake.operators.skew import lookup_join
from civiclake.sources.keyed import KeyedTable
from civiclake.sources.scratch import make_scratch_dir, materialize_as_parquet
from civiclake.sources.tables import read_table
from civiclake.sources.versioned import VersionedTable

FIRST_BUILD_UNTIL = datetime(2025, 12, 1)

LATEST_COLUMNS = ("commune", "neighborhood", "category", "status", "request_timestamp")
HISTORY_COLUMNS = ("first_loaded_at", "first_closed_at", "n_reopenings")

# ``n_rows`` and ``last_id`` identify the serving table rows a fact was built from, so stale facts can be detected.
FACT_SCHEMA = (
    "request_id string, place_key bigint, service_key bigint, status string, request_timestamp timestamp_ntz, "
    "first_loaded_at timestamp_ntz, first_closed_at timestamp_ntz, n_reopenings bigint, n_rows bigint, last_id bigint"
)


class Dimension(NamedTuple):
    """A dimension table with one row and surrogate key per combination of ``columns``. Null is a regular value."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def open(self, spark: SparkSession, base_path: str) -> VersionedTable:
        schema = ", ".join(
            [f"{self.key} bigint", *(f"{column} string" for column in self.columns)]
        )
        return VersionedTable(spark, f"{base_path}/{self.name}s", schema)


DIMENSIONS = (
    Dimension("place", ("commune", "neighborhood")),
    Dimension("service", ("category",)),
)


def open_fact_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Open the fact table, which references the dimensions by surrogate key."""
    return KeyedTable(spark, f"{base_path}/facts", FACT_SCHEMA, ["request_id"])


def refresh_star_schema(served_requests: DataFrame, base_path: str) -> None:
    """Incrementally refresh the star schema at ``base_path`` from the serving table, creating it if needed.

    Only the facts of requests with new rows are upserted, and only after their dimension keys are written and
    validated. An interrupted run therefore preserves referential integrity, and reruns are idempotent.
    """
    spark = served_requests.sparkSession
    fact_table = open_fact_table(spark, base_path)
    request_stats = served_requests.groupBy("request_id").agg(
        count("*").alias("n_rows"), F.max("id").alias("last_id")
    )
    changed_requests = materialize_as_parquet(
        request_stats.join(fact_table.read(), request_stats.columns, "left_anti"),
        "outdated-facts",
    )
    if changed_requests.isEmpty():
        return
    histories = materialize_as_parquet(
        lookup_join(
            served_requests, changed_requests, ["request_id"], ["id"], "left_semi"
        ),
        "histories",
    )
    facts = materialize_as_parquet(_summarize_life_cycles(histories), "life-cycles")
    for dimension in DIMENSIONS:
        facts = lookup_join(
            facts,
            _append_dimension_members(dimension, facts, base_path),
            dimension.columns,
            ["request_id"],
            "left",
        )
    validate_foreign_keys(facts, base_path)
    fact_table.upsert(
        facts.select(*fact_table.read().columns), fact_table.next_batch_id()
    )


def validate_foreign_keys(facts: DataFrame, base_path: str) -> None:
    """Raise ``ValueError`` unless every foreign key in ``facts`` matches exactly one row of its dimension table."""
    for dimension in DIMENSIONS:
        members = dimension.open(facts.sparkSession, base_path).read()
        unique_keys = members.groupBy(dimension.key).count().filter("count = 1")
        if (
            invalid_row := facts.select(dimension.key)
            .distinct()
            .join(unique_keys, dimension.key, "left_anti")
            .first()
        ):
            raise ValueError(
                f"The {dimension.key} {invalid_row[0]} does not name exactly one {dimension.name}"
            )


def read_star_schema(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the fact table joined to the place and service dimensions."""
    facts = open_fact_table(spark, base_path).read()
    for dimension in DIMENSIONS:
        facts = lookup_join(
            facts,
            dimension.open(spark, base_path).read(),
            [dimension.key],
            ["request_id"],
        )
    return facts.select(
        "request_id",
        *(dimension.key for dimension in DIMENSIONS),
        *LATEST_COLUMNS,
        *HISTORY_COLUMNS,
    )


def _summarize_life_cycles(histories: DataFrame) -> DataFrame:
    """Aggregate to one row per request with its latest state, first load and close times, and reopening count."""

    def count_reopenings(runs: DataFrame) -> DataFrame:
        return (
            runs.filter("previous.is_closed AND NOT is_closed")
            .groupBy("request_id")
            .count()
        )

    has_closed_status = is_closed(col("status"))
    states = histories.filter("status IS NOT NULL").select(
        "request_id", "id", has_closed_status.alias("is_closed")
    )
    reopening_counts = number_runs(
        states, "request_id", "id", ["is_closed"], count_reopenings
    )
    life_cycles = histories.groupBy("request_id").agg(
        max_by(struct(*LATEST_COLUMNS), "id").alias("latest"),
        F.min("ingested_at").alias("first_loaded_at"),
        F.min(when(has_closed_status, col("ingested_at"))).alias("first_closed_at"),
        count("*").alias("n_rows"),
        F.max("id").alias("last_id"),
    )
    life_cycles = life_cycles.join(reopening_counts, "request_id", "left").withColumn(
        "n_reopenings", zeroifnull("count")
    )
    return life_cycles.select("*", "latest.*").drop("latest", "count")


def _append_dimension_members(
    dimension: Dimension, facts: DataFrame, base_path: str
) -> DataFrame:
    """Assign surrogate keys to the new members found in ``facts``, append them, and return the full dimension."""
    table = dimension.open(facts.sparkSession, base_path)
    columns = dimension.columns
    new_members = (
        facts.select(*columns).subtract(table.read().select(*columns)).orderBy(*columns)
    )
    last_key = table.note("last_key", 0)
    keyed_members = number_rows(new_members, dimension.key, after=last_key)
    table.append(keyed_members, last_key=coalesce(F.max(dimension.key), lit(last_key)))
    return table.read()


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = FIRST_BUILD_UNTIL
) -> DataFrame:
    """Build the star schema from rows ingested before the cutoff, refresh it with the rest, and read it back."""
    served_requests = read_table(spark, data_dir, "served_requests")
    base_path = make_scratch_dir(spark, "star")
    refresh_star_schema(
        served_requests.filter(col("ingested_at") < utc_literal(initial_cutoff)),
        base_path,
    )
    refresh_star_schema(served_requests, base_path)
    return read_star_schema(spark, base_path)
