"""Extract the values at given paths from raw JSON documents, without schema inference.

Each document is parsed once, for the required keys only, and independently of the others: a key may be
an object in one row and a string in the next.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    inline,
    struct,
    when,
)

from civiclake.functions.documents import (
    is_bracketed_sql,
    get_document_members,
    get_object_members,
    parse_document,
    scalar_sql,
)

# The sequence of keys from the document root to a value.
KeyPath = tuple[str, ...]
ROOT_PATH: KeyPath = ()


def _column_name(path: str) -> str:
    """Return a safe column name for a path. The hash disambiguates paths differing only in case or punctuation."""
    return f"at_{re.sub('[^a-z0-9]', '_', path.lower())}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"


def value_at(path: str) -> Column:
    """Return the string, number or boolean at a path passed to ``with_parsed_paths`` as text; otherwise null."""
    return expr(scalar_sql(_column_name(path)))


def values_at(paths: Sequence[str]) -> Column:
    """Return an array with the result of ``value_at`` for each path."""
    raw_values = ", ".join(map(_column_name, paths))
    return expr(
        f"transform(CAST(array({raw_values}) AS array<string>), raw -> {scalar_sql('raw')})"
    )


def first_present(paths: Sequence[str]) -> Column:
    """Return the first scalar value among ``paths``. Empty strings count; an empty list gives a null string.

    The first non-null value is nearly always a scalar, so the other paths are checked only if it might not be.
    """
    coalesce_sql = (
        f"coalesce({', '.join([*map(_column_name, paths), 'CAST(NULL AS string)'])})"
    )
    return when(
        expr(is_bracketed_sql(coalesce_sql)), get(array_compact(values_at(paths)), 0)
    ).otherwise(expr(coalesce_sql))


def _required_keys(key_paths: Iterable[KeyPath]) -> dict[KeyPath, list[str]]:
    """Map each parent object along ``key_paths`` to the keys that must be read from it."""
    keys_by_parent: dict[KeyPath, list[str]] = {ROOT_PATH: []}
    for key_path in key_paths:
        for depth, key in enumerate(key_path):
            keys = keys_by_parent.setdefault(key_path[:depth], [])
            if key not in keys:
                keys.append(key)
    return keys_by_parent


def with_parsed_paths(documents: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Parse the ``doc`` column so that ``value_at`` works for ``paths``.

    Also adds ``is_object``, which indicates whether the document is exactly one JSON object. Call
    ``select_once`` before filtering on any parsed column.
    """
    key_paths = {path: tuple(path.split(".")) for path in paths}
    keys_by_parent = _required_keys(key_paths.values())
    member_cols = {
        parent: f"members_{index}" for index, parent in enumerate(keys_by_parent)
    }

    def raw_value_sql(key_path: KeyPath) -> str:
        parent, key = key_path[:-1], key_path[-1]
        return f"{member_cols[parent]}.k{keys_by_parent[parent].index(key)}"

    parsed = documents.withColumn(
        "parsed", parse_document(col("doc"), keys_by_parent[ROOT_PATH])
    )
    parsed = parsed.withColumn(
        member_cols[ROOT_PATH],
        get_document_members(col("parsed"), len(keys_by_parent[ROOT_PATH])),
    )
    for depth in range(1, max(map(len, keys_by_parent)) + 1):
        parents = (parent for parent in keys_by_parent if len(parent) == depth)
        parsed = parsed.withColumns(
            {
                member_cols[parent]: get_object_members(
                    col(raw_value_sql(parent)), keys_by_parent[parent]
                )
                for parent in parents
            }
        )
    raw_values = (
        f"{raw_value_sql(key_path)} AS {_column_name(path)}"
        for path, key_path in key_paths.items()
    )
    return parsed.selectExpr(
        *documents.columns,
        f"{member_cols[ROOT_PATH]} IS NOT NULL AS is_object",
        *raw_values,
    )


def select_once(
    df: DataFrame, keep: Sequence[str], exprs: dict[str, Column]
) -> DataFrame:
    """Select ``keep`` and ``exprs``, evaluating each expression once per row regardless of downstream operations.

    Predicate pushdown copies the projected expressions into the filter, which would parse every
    document many times. Spark does not push the filter below a generator, so ``inline`` prevents this.
    """
    computed_struct = struct(*(column.alias(name) for name, column in exprs.items()))
    return df.select(*keep, computed_struct.alias("computed")).select(
        *keep, inline(array("computed"))
    )


def select_from_objects(
    documents: DataFrame,
    paths: Iterable[str],
    keep: Sequence[str],
    exprs: dict[str, Column],
) -> DataFrame:
    """Parse ``paths`` and select ``keep`` and ``exprs`` from the documents that are JSON objects."""
    selected = select_once(
        with_parsed_paths(documents, paths),
        keep,
        {**exprs, "is_object": col("is_object")},
    )
    return selected.filter("is_object").drop("is_object")
