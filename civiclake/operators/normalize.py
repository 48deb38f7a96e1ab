"""Normalize raw documents of any schema into the eight request columns, using the catalog's mappings.

Normalization is a narrow transformation of built-in expressions: no shuffle, no Python UDFs, and no
dependencies between rows. Unparseable values become null, so document contents can never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    split_part,
    transform,
    trim,
    when,
)

from civiclake.catalog import (
    DATE_FORMAT,
    GEO,
    LOCATION_PARTS,
    LOCATION_PATH,
    LOCATION_SEPARATOR,
    LON_LAT,
    TIMESTAMP_FIELD,
    Catalog,
)
from civiclake.functions.geo import parse_position
from civiclake.functions.temporal import (
    first_time,
    parse_timestamp,
    filter_valid_patterns,
)
from civiclake.operators.paths import (
    first_present,
    select_once,
    value_at,
    values_at,
    with_parsed_paths,
)
from civiclake.schemas import SILVER_COLUMNS, TEXT_COLUMNS

MALFORMED_JSON = "malformed_json"
MISSING_ID = "missing_id"

LABEL_COLUMNS = ("category", "status")
AXES = ("latitude", "longitude")


def source_paths(
    catalog: Catalog, columns: Sequence[str] = SILVER_COLUMNS
) -> list[str]:
    """Return the paths that must be parsed to compute the given request columns."""
    paths = catalog.entries(*(GEO if column in AXES else column for column in columns))
    return [*paths, LOCATION_PATH] if set(columns) & set(LOCATION_PARTS) else paths


def location_part(column: str) -> Column:
    """Extract the neighborhood or commune from a delimited location string."""
    location = value_at(LOCATION_PATH)
    part = split_part(
        location, lit(LOCATION_SEPARATOR), lit(LOCATION_PARTS.index(column) + 1)
    )
    return when(location.contains(LOCATION_SEPARATOR), trim(part))


def mapped_text(catalog: Catalog, column: str) -> Column:
    """Return a text column's raw value from its first present alias.

    Neighborhood and commune fall back to their part of the location string.
    """
    value = first_present(catalog.entries(column))
    return coalesce(value, location_part(column)) if column in LOCATION_PARTS else value


def source_system(catalog: Catalog) -> Column:
    """Identify a document's source system by the path of its category field."""
    paths = catalog.entries("category")
    return coalesce(
        *(when(value_at(path).isNotNull(), path) for path in paths), lit("")
    )


def time_candidates(spark: SparkSession, catalog: Catalog) -> Column:
    """Return the parsed value of each timestamp path, in order, with null for missing or unparseable values."""
    patterns = filter_valid_patterns(spark, catalog.entries(DATE_FORMAT))
    return transform(
        values_at(catalog.entries(TIMESTAMP_FIELD)),
        lambda text: parse_timestamp(text, patterns),
    )


def position(catalog: Catalog) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude`` from the first geo path present, even if its value is invalid."""
    coords = dict.fromkeys(AXES, lit(None).cast("double"))
    for rule in reversed(catalog.rules_for(GEO)):
        text = value_at(rule.entry)
        parsed = parse_position(text, longitude_first=rule.axis_order == LON_LAT)
        coords = {
            axis: when(text.isNotNull(), value).otherwise(coords[axis])
            for axis, value in zip(AXES, parsed)
        }
    return coords


def request_columns(
    spark: SparkSession, catalog: Catalog, columns: Sequence[str] = SILVER_COLUMNS
) -> dict[str, Column]:
    """Build expressions for the given request columns. Their ``source_paths`` must already be parsed."""
    exprs = {
        column: mapped_text(catalog, column)
        for column in columns
        if column in TEXT_COLUMNS
    }
    exprs |= {
        column: lower(exprs[column]) for column in LABEL_COLUMNS if column in columns
    }
    if TIMESTAMP_FIELD in columns:
        patterns = filter_valid_patterns(spark, catalog.entries(DATE_FORMAT))
        exprs[TIMESTAMP_FIELD] = first_time(
            values_at(catalog.entries(TIMESTAMP_FIELD)), patterns
        )
    if set(AXES) & set(columns):
        exprs |= position(catalog)
    return {column: exprs[column] for column in columns}


def classify_documents(
    documents: DataFrame,
    catalog: Catalog,
    keep: Sequence[str] = (),
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Return one row per document with its ``keep`` columns, the request ``columns`` and a rejection ``reason``.

    The reason is null for documents accepted into silver. Requesting fewer columns avoids the cost
    of parsing the others.
    """
    parsed = with_parsed_paths(
        documents, source_paths(catalog, ["request_id", *columns])
    )
    is_missing_id = mapped_text(catalog, "request_id").isNull()
    reason = when(~col("is_object"), MALFORMED_JSON).when(is_missing_id, MISSING_ID)
    return select_once(
        parsed,
        keep,
        {**request_columns(documents.sparkSession, catalog, columns), "reason": reason},
    )


def filter_accepted(classified_df: DataFrame) -> DataFrame:
    """Return the classified documents accepted into silver."""
    return classified_df.filter("reason IS NULL").drop("reason")


def filter_rejected(classified_df: DataFrame) -> DataFrame:
    """Return the classified documents to quarantine."""
    return classified_df.filter("reason IS NOT NULL")


def normalize(
    documents: DataFrame,
    catalog: Catalog,
    keep: Sequence[str] = (),
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Return one silver row for each ``doc`` that is a JSON object with a request id. Does not deduplicate."""
    return filter_accepted(classify_documents(documents, catalog, keep, columns))
