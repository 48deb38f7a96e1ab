"""Flatten raw documents into one row per field, for the schema profiling jobs."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from civiclake.functions.documents import (
    parse_variant,
    allow_duplicate_keys,
    get_variant_members,
)
from civiclake.sources.scratch import checkpoint

PROFILE_DEPTH = 3


def field_summary(summarize: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a document summary function to run with duplicate JSON keys allowed.

    The result is checkpointed eagerly, so the parser setting is only needed for the duration of the call.
    """

    @wraps(summarize)
    def wrapper(documents: DataFrame, *args, **kwargs) -> DataFrame:
        with allow_duplicate_keys(documents.sparkSession):
            return checkpoint(summarize(documents, *args, **kwargs))

    return wrapper


def value_kind() -> Column:
    """Return a field's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    return expr(
        "CASE WHEN value_type IN ('STRING', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(value_type) "
        "WHEN value_type = 'VOID' THEN 'null' ELSE 'number' END"
    )


def _value_type(variant_col: str) -> str:
    return f"substring_index(schema_of_variant({variant_col}), '<', 1)"


def expand_nested_fields(
    fields: DataFrame, depth: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the input fields plus one row for each member of the objects at ``depth``.

    Each such object's row is duplicated: one copy is retained and the other is exploded. A union would
    be more readable, but would parse every document again.
    """
    expand_flags_sql = f"if(depth = {depth} AND value_type = 'OBJECT', array(false, true), array(false))"
    members_sql = (
        "if(entered, try_variant_get(value, '$', 'map<string,variant>'), NULL)"
    )
    return (
        fields.selectExpr("*", f"explode({expand_flags_sql}) AS entered")
        .selectExpr("*", f"explode_outer({members_sql}) AS (key, member)")
        .filter("NOT entered OR NOT contains(key, '.')")
        .selectExpr(
            *keep,
            "if(entered, concat(path, '.', key), path) AS path",
            "depth + int(entered) AS depth",
            "if(entered, member, value) AS value",
            f"if(entered, {_value_type('member')}, value_type) AS value_type",
        )
    )


def explode_document_fields(
    documents: DataFrame, keep: Sequence[str] = (), max_depth: int = PROFILE_DEPTH
) -> DataFrame:
    """Return one row per field of each ``doc`` that is exactly one JSON object, in a single pass.

    A field has a dotted ``path``, a ``depth``, a variant ``value`` and its Spark type name in
    ``value_type``. Objects are both listed and expanded; arrays are not expanded. Keys containing a dot
    are skipped, since no catalog path could reference them. Materialize the result within ``field_summary``
    or ``allow_duplicate_keys``; otherwise a document with duplicate keys yields no fields.
    """
    fields = (
        documents.select(*keep, parse_variant(col("doc")).alias("parsed"))
        .select(
            *keep, explode(get_variant_members(col("parsed"))).alias("path", "value")
        )
        .filter("NOT contains(path, '.')")
        .selectExpr(
            *keep,
            "path",
            "1 AS depth",
            "value",
            f"{_value_type('value')} AS value_type",
        )
    )
    for depth in range(1, max_depth):
        fields = expand_nested_fields(fields, depth, keep)
    return fields
