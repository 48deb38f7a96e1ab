"""Diagnostics for each normalization step, showing how a document's values were derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    transform,
)

from civiclake.catalog import (
    DATE_FORMAT,
    GEO,
    LOCATION_PARTS,
    LOCATION_PATH,
    TIMESTAMP_FIELD,
    Catalog,
)
from civiclake.functions.temporal import (
    EPOCH_FORMAT,
    detect_timestamp_format,
    filter_valid_patterns,
)
from civiclake.operators.normalize import (
    location_part,
    mapped_text,
    normalize,
    position,
    source_paths,
    time_candidates,
)
from civiclake.operators.paths import (
    first_present,
    select_from_objects,
    value_at,
    values_at,
)
from civiclake.schemas import TEXT_COLUMNS
from civiclake.sources.tables import MINIMAL_EDITION, read_bronze, read_catalog


def extract_mapped_values(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per document and mapped ``path`` with a non-null ``value``."""
    paths = catalog.mapped_paths
    path_values = {"found": map_from_arrays(lit(paths), values_at(paths))}
    objects = select_from_objects(documents, paths, ["record_id"], path_values)
    return objects.select("record_id", explode("found").alias("path", "value")).filter(
        "value IS NOT NULL"
    )


def split_location_texts(documents: DataFrame) -> DataFrame:
    """Split each free-text location into its parts, which are null if the separator is missing."""
    parts = {
        "location_text": value_at(LOCATION_PATH),
        **{part: location_part(part) for part in LOCATION_PARTS},
    }
    return select_from_objects(documents, [LOCATION_PATH], ["record_id"], parts).filter(
        "location_text IS NOT NULL"
    )


def map_aliases(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Extract the raw values of the five text fields from every JSON object, including those without an id."""
    text_cols = {column: mapped_text(catalog, column) for column in TEXT_COLUMNS}
    return select_from_objects(
        documents, source_paths(catalog, TEXT_COLUMNS), ["record_id"], text_cols
    )


def explain_times(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each JSON object's request timestamp, its ``source_path`` and the matched format (``reading``)."""
    spark = documents.sparkSession
    paths = catalog.entries(TIMESTAMP_FIELD)
    candidates = {"texts": values_at(paths), "times": time_candidates(spark, catalog)}
    first_parsed_index = (
        array_position(transform("times", isnotnull), True).cast("int") - 1
    )
    patterns = filter_valid_patterns(spark, catalog.entries(DATE_FORMAT))
    return (
        select_from_objects(documents, paths, ["record_id"], candidates)
        .withColumn("winner", first_parsed_index)
        .select(
            "record_id",
            get("times", "winner").alias(TIMESTAMP_FIELD),
            get(lit(paths).cast("array<string>"), "winner").alias("source_path"),
            detect_timestamp_format(get("texts", "winner"), patterns).alias("reading"),
        )
    )


def count_date_formats(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the request timestamps parsed by each format, with their range to reveal incorrect parses."""
    formats = lit([EPOCH_FORMAT, *catalog.entries(DATE_FORMAT)])
    all_formats = documents.sparkSession.range(1, numPartitions=1).select(
        explode(formats).alias("reading")
    )
    parsed = (
        explain_times(documents, catalog)
        .filter(isnotnull(TIMESTAMP_FIELD))
        .select("reading", TIMESTAMP_FIELD)
    )
    return (
        parsed.unionByName(all_formats, allowMissingColumns=True)
        .groupBy("reading")
        .agg(
            count(TIMESTAMP_FIELD).alias("n_docs"),
            F.min(TIMESTAMP_FIELD).alias("first_time"),
            F.max(TIMESTAMP_FIELD).alias("last_time"),
        )
    )


def explain_coordinates(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each JSON object's coordinates and a ``verdict``: ``absent``, ``unusable``, ``one_axis`` or ``both``."""
    paths = catalog.entries(GEO)
    parsed = {**position(catalog), "is_absent": first_present(paths).isNull()}
    return select_from_objects(documents, paths, ["record_id"], parsed).selectExpr(
        "record_id",
        "latitude",
        "longitude",
        """CASE WHEN is_absent THEN 'absent'
                WHEN latitude IS NULL AND longitude IS NULL THEN 'unusable'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'one_axis'
                ELSE 'both' END AS verdict""",
    )


def resolve_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that the current catalog maps in each raw document, regardless of alias priority."""
    return extract_mapped_values(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the free-text locations in the raw documents with their parsed parts."""
    return split_location_texts(read_bronze(spark, data_dir))


def null_fill_missing(
    spark: SparkSession, data_dir: str, edition: str = MINIMAL_EDITION
) -> DataFrame:
    """Preview silver under an edition that omits some fields. The schema is unchanged and those fields are null."""
    return normalize(
        read_bronze(spark, data_dir),
        read_catalog(spark, data_dir, edition),
        keep=["record_id"],
    )


def date_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date patterns in the current catalog are used and which are unused."""
    return count_date_formats(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )


def alias_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text fields of each raw document using the current catalog."""
    return map_aliases(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def request_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw document's request timestamp is parsed under the current catalog."""
    return explain_times(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def coordinate_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each raw document's coordinates are valid under the current catalog."""
    return explain_coordinates(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )
