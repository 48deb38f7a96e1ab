"""Catalog coverage of the raw documents and impact analysis for catalog changes."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    translate,
    when,
)

from civiclake.catalog import TIMESTAMP_FIELD, Catalog
from civiclake.functions.text import normalize_text, null_if_empty
from civiclake.operators.fields import explode_document_fields, field_summary
from civiclake.operators.normalize import (
    mapped_text,
    request_columns,
    source_paths,
    time_candidates,
)
from civiclake.operators.paths import (
    select_from_objects,
    select_once,
    values_at,
    with_parsed_paths,
)
from civiclake.schemas import SILVER_COLUMNS, TEXT_COLUMNS
from civiclake.sources.tables import (
    PROPOSED_EDITION,
    read_bronze,
    read_catalog,
    read_editions,
)

VOCABULARY_FIELDS = ("category", "status", "commune", "neighborhood")
COVERAGE_NAMES = {"request_id": "n_kept", "request_timestamp": "n_timestamp"}


def count_alias_use(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the documents in which each text alias is present, selected, or overridden by a different value."""
    aliases = {target: values_at(catalog.entries(target)) for target in TEXT_COLUMNS}
    agg_structs = []
    for target in TEXT_COLUMNS:
        for index, rule in enumerate(catalog.rules_for(target)):
            value = f"{target}[{index}]"
            prior_value = (
                f"coalesce({''.join(f'{target}[{i}], ' for i in range(index))}NULL)"
            )
            counts = [
                f"count({value})",
                f"count_if({value} IS NOT NULL AND {prior_value} IS NULL)",
            ]
            counts.append(f"count_if({value} != {prior_value})")
            agg_structs.append(
                struct(
                    lit(target), lit(rule.priority), lit(rule.entry), *map(expr, counts)
                )
            )
    schema = "target_field string, priority int, path string, n_present bigint, n_won bigint, n_conflicting bigint"
    return _aggregate_to_rows(
        select_from_objects(documents, catalog.entries(*TEXT_COLUMNS), [], aliases),
        agg_structs,
        schema,
    )


def _aggregate_to_rows(
    df: DataFrame, agg_structs: list[Column], schema: str
) -> DataFrame:
    """Compute all aggregates in a single pass over ``df`` and return one row per struct."""
    struct_array = array(*(agg.cast(f"struct<{schema}>") for agg in agg_structs)).cast(
        f"array<struct<{schema}>>"
    )
    return df.agg(struct_array.alias("tallies")).select(inline("tallies"))


def suggest_aliases(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Find unmapped paths where at least half the values also occur in a single mapped field.

    ``n_would_fill`` counts the documents in which mapping the path would fill a null in that field.
    """
    value_counts = _count_field_values(documents, catalog)
    vocabulary = (
        value_counts.filter("word IS NULL")
        .unpivot([], list(VOCABULARY_FIELDS), "target_field", "text")
        .groupBy(normalize_text("text").alias("word"))
        .agg(collect_set("target_field").alias("known_in"))
    )
    n_matching = when(
        array_contains("known_in", col("target_field")), col("count")
    ).otherwise(0)
    return (
        value_counts.filter("word IS NOT NULL")
        .join(vocabulary, "word", "left")
        .unpivot(
            ["path", "count", "known_in"],
            list(VOCABULARY_FIELDS),
            "target_field",
            "text",
        )
        .groupBy("path", "target_field")
        .agg(
            F.sum("count").alias("n_values"),
            F.sum(n_matching).alias("n_matching"),
            F.sum(when(isnull("text"), n_matching).otherwise(0)).alias("n_would_fill"),
        )
        .filter("2 * n_matching >= n_values")
    )


@field_summary
def _count_field_values(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count mapped values and unmapped strings in a single pass over the documents.

    Rows with a non-null ``word`` represent a string at an unmapped ``path`` and record only whether each
    of the ``VOCABULARY_FIELDS`` was null. All other rows retain those fields' values.
    """
    mapped = {field: mapped_text(catalog, field) for field in VOCABULARY_FIELDS}
    objects = select_from_objects(
        documents, source_paths(catalog, VOCABULARY_FIELDS), ["doc"], mapped
    )
    is_candidate = ~col("path").isin(catalog.mapped_paths) & (
        col("value_type") == "STRING"
    )
    has_word = isnotnull("word")
    text_cols = (
        when(~has_word, col(field)).when(isnotnull(field), "").alias(field)
        for field in VOCABULARY_FIELDS
    )
    return (
        explode_document_fields(objects, keep=VOCABULARY_FIELDS)
        .withColumn(
            "word",
            when(
                is_candidate, null_if_empty(normalize_text(col("value").cast("string")))
            ),
        )
        .groupBy(when(has_word, col("path")).alias("path"), "word", *text_cols)
        .count()
    )


def _normalize_per_catalog(documents: DataFrame, catalogs: list[Catalog]) -> DataFrame:
    """Parse each document once and return its silver row under each catalog as ``row_0``, ``row_1``, etc.

    A row is null if its catalog drops the document.
    """
    row_structs = {}
    for index, catalog in enumerate(catalogs):
        values = request_columns(documents.sparkSession, catalog)
        row = struct(*(value.alias(column) for column, value in values.items()))
        row_structs[f"row_{index}"] = when(values["request_id"].isNotNull(), row)
    parsed = with_parsed_paths(
        documents, (path for catalog in catalogs for path in catalog.mapped_paths)
    )
    return select_once(parsed, [], row_structs)


def compare_catalogs(documents: DataFrame, old: Catalog, new: Catalog) -> DataFrame:
    """Count, per silver column, the values gained, lost, changed or unchanged by replacing ``old`` with ``new``."""
    agg_structs = []
    for column in SILVER_COLUMNS:
        before = f"row_0.{column}"
        after = f"row_1.{column}"
        gained = f"{before} IS NULL AND {after} IS NOT NULL"
        lost = f"{before} IS NOT NULL AND {after} IS NULL"
        conditions = (gained, lost, f"{before} != {after}", f"{before} <=> {after}")
        agg_structs.append(
            struct(
                lit(column),
                *(expr(f"count_if({condition})") for condition in conditions),
            )
        )
    schema = "column_name string, n_gained bigint, n_lost bigint, n_changed bigint, n_same bigint"
    return _aggregate_to_rows(
        _normalize_per_catalog(documents, [old, new]), agg_structs, schema
    )


def measure_coverage(documents: DataFrame, editions: dict[str, Catalog]) -> DataFrame:
    """Count the accepted documents and the non-null values of each field, per catalog edition."""
    agg_structs = [
        struct(
            lit(edition), *(count(f"row_{index}.{column}") for column in SILVER_COLUMNS)
        )
        for index, edition in enumerate(editions)
    ]
    counts_ddl = ", ".join(
        f"{COVERAGE_NAMES.get(column, f'n_{column}')} bigint"
        for column in SILVER_COLUMNS
    )
    return _aggregate_to_rows(
        _normalize_per_catalog(documents, list(editions.values())),
        agg_structs,
        f"edition string, {counts_ddl}",
    )


def find_unparseable_dates(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count timestamps that match no format, by path and ``shape`` (digits masked as 9 and letters as a)."""
    paths = catalog.entries(TIMESTAMP_FIELD)
    candidates = {
        "texts": values_at(paths),
        "times": time_candidates(documents.sparkSession, catalog),
    }
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return (
        select_from_objects(documents, paths, [], candidates)
        .select("times", posexplode("texts").alias("path_no", "text"))
        .filter("text IS NOT NULL AND times[path_no] IS NULL")
        # A path may be listed at several priorities, so count only its first occurrence.
        .filter(col("path_no").isin([paths.index(path) for path in paths]))
        .groupBy(
            get(lit(paths).cast("array<string>"), "path_no").alias("path"),
            translate("text", string.digits + string.ascii_letters, mask_chars).alias(
                "shape"
            ),
        )
        .agg(
            count("*").alias("n_docs"),
            count_if(array_max("times").isNull()).alias("n_without_time"),
            F.min("text").alias("example"),
        )
    )


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which aliases in the current catalog supply values, are unused or are overridden."""
    return count_alias_use(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest paths to add to the current catalog."""
    return suggest_aliases(read_bronze(spark, data_dir), read_catalog(spark, data_dir))


def catalog_change_impact(
    spark: SparkSession, data_dir: str, edition: str = PROPOSED_EDITION
) -> DataFrame:
    """Report how the silver table would change if ``edition`` replaced the current catalog."""
    old = read_catalog(spark, data_dir)
    new = read_catalog(spark, data_dir, edition)
    return compare_catalogs(read_bronze(spark, data_dir), old, new)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalog edition's coverage of the raw data."""
    return measure_coverage(
        read_bronze(spark, data_dir), read_editions(spark, data_dir)
    )


def unreadable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats that the current catalog cannot parse."""
    return find_unparseable_dates(
        read_bronze(spark, data_dir), read_catalog(spark, data_dir)
    )
