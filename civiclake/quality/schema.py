"""Schema profiling for the raw documents: fields, types, record layouts and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_estimate,
    isnull,
    json_object_keys,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from civiclake.catalog import Catalog
from civiclake.functions.documents import allow_duplicate_keys
from civiclake.functions.text import distinct_sketch
from civiclake.operators.fields import (
    expand_nested_fields,
    explode_document_fields,
    field_summary,
    value_kind,
)
from civiclake.operators.normalize import MALFORMED_JSON, classify_documents
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import checkpoint, pin_and_measure
from civiclake.sources.tables import read_bronze, read_catalog

LEVELS_PER_PASS = 5


def count_fields(
    documents: DataFrame, catalog: Catalog, by: Sequence[str] = ()
) -> DataFrame:
    """Count the documents and null values for each path, and flag the paths that the catalog maps."""
    counts = (
        explode_document_fields(documents, keep=by)
        .groupBy(*by, "path")
        .agg(
            count("*").alias("n_docs"),
            count_if(col("value_type") == "VOID").alias("n_null"),
        )
    )
    return counts.withColumn("is_mapped", col("path").isin(catalog.mapped_paths))


@field_summary
def profile_fields(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Evaluate ``count_fields`` eagerly, allowing duplicate JSON keys."""
    return count_fields(documents, catalog)


def _path_types(documents: DataFrame) -> DataFrame:
    """Return the distinct types of every path at any depth. Only very deeply nested documents need extra passes."""
    fields = explode_document_fields(documents, max_depth=LEVELS_PER_PASS)
    depth = LEVELS_PER_PASS
    all_types = None
    while True:
        is_unexpanded = expr(f"depth = {depth} AND value_type = 'OBJECT'")
        distinct = fields.select("path", "depth", "value_type").distinct()
        types, metrics = pin_and_measure(distinct, goes_deeper=bool_or(is_unexpanded))
        all_types = types if all_types is None else all_types.union(types)
        if not metrics["goes_deeper"]:
            return all_types
        fields = checkpoint(fields.filter(is_unexpanded))
        for _ in range(LEVELS_PER_PASS):
            fields = expand_nested_fields(fields, depth)
            depth += 1


def infer_schema(documents: DataFrame) -> DataFrame:
    """Infer a merged type for each path across all documents and flag type conflicts.

    Conflicting types merge to ``string``, and descendants of non-``struct`` paths are omitted.
    """
    kinds = collect_set(nullif(value_kind(), lit("null"))).alias("kinds")
    is_integer = bool_and(col("value_type").isin("BIGINT", "VOID")).alias("is_integer")
    with allow_duplicate_keys(documents.sparkSession):
        types = _path_types(documents)
    merged = (
        types.groupBy("path", "depth")
        .agg(kinds, is_integer)
        .selectExpr(
            "path",
            "depth",
            """CASE WHEN size(kinds) = 0 THEN 'null'
                    WHEN size(kinds) > 1 THEN 'string'
                    WHEN kinds[0] = 'object' THEN 'struct'
                    WHEN kinds[0] = 'number' THEN if(is_integer, 'bigint', 'double')
                    ELSE kinds[0] END AS merged_type""",
            "size(kinds) > 1 AS is_mixed",
        )
    )
    ancestors = merged.filter("depth > 1").selectExpr(
        "path",
        "explode(transform(sequence(1, depth - 1), n -> substring_index(path, '.', n))) AS ancestor",
    )
    mixed_type_paths = merged.filter("is_mixed").selectExpr("path AS ancestor")
    excluded_paths = lookup_join(
        ancestors, mixed_type_paths, ["ancestor"], ["path"], "left_semi"
    )
    return merged.drop("depth").join(excluded_paths, "path", "left_anti")


@field_summary
def track_drift(documents: DataFrame) -> DataFrame:
    """Return when each path and value kind was seen, and whether it ``appeared`` late or ``vanished`` early."""
    daily_counts = (
        explode_document_fields(documents, keep=["batch_date"])
        .groupBy("path", "value_type", "batch_date")
        .count()
        .withColumn("value_kind", value_kind())
    )
    path_stats = daily_counts.groupBy("path", "value_kind").agg(
        F.sum(when(col("value_kind") != "null", col("count"))).alias("n_docs"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        count_distinct("batch_date").alias("n_batches"),
    )
    date_range = documents.agg(
        struct(F.min("batch_date").alias("first"), F.max("batch_date").alias("last"))
    ).scalar()
    return path_stats.filter("n_docs > 0").withColumns(
        {
            "appeared": col("first_batch") > date_range["first"],
            "vanished": col("last_batch") < date_range["last"],
        }
    )


def find_layouts(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Group documents by their set of top-level keys and measure catalog coverage for each layout."""
    required_cols = ["category", "commune", "request_timestamp"]
    classified = classify_documents(
        documents,
        catalog,
        keep=["record_id", "source_file", "doc"],
        columns=required_cols,
    )
    layout = array_join(sort_array(array_distinct(json_object_keys("doc"))), ",")
    is_complete = expr(
        " AND ".join(
            ["reason IS NULL", *(f"{column} IS NOT NULL" for column in required_cols)]
        )
    )
    return (
        classified.filter(~col("reason").eqNullSafe(MALFORMED_JSON))
        .groupBy(layout.alias("layout"))
        .agg(
            count("*").alias("n_docs"),
            count_distinct("source_file").alias("n_files"),
            count_if(isnull("reason")).alias("n_kept"),
            count_if(is_complete).alias("n_complete"),
            F.min("record_id").alias("example_record_id"),
        )
    )


@field_summary
def estimate_cardinalities(documents: DataFrame) -> DataFrame:
    """Compute the count, approximate distinct count and maximum length of the string values at each path."""
    text = when(col("value_type") == "STRING", col("value").cast("string"))
    return (
        explode_document_fields(documents)
        .select("path", text.alias("text"))
        .groupBy("path")
        .agg(
            count("text").alias("n_values"),
            hll_sketch_estimate(distinct_sketch(col("text"))).alias("approx_distinct"),
            F.max(length("text")).alias("max_length"),
        )
        .filter("n_values > 0")
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the raw documents and flag those that the current catalog maps."""
    return profile_fields(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single nested schema that covers all raw documents."""
    return infer_schema(read_bronze(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types added to or removed from the raw documents over time."""
    return track_drift(read_bronze(spark, data_dir))


def record_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the record layouts that the source systems send."""
    return find_layouts(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw field, to distinguish ids from labels and free text."""
    return estimate_cardinalities(read_bronze(spark, data_dir))
