"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civiclake.schemas import INPUT_TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [
        row if isinstance(row, dict) else dict(zip(dict(fields), row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"got {actual.column_names}, expected {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"got {actual.schema.types}, expected {expected.schema.types}"
    assert_same_rows(actual, expected)


def parametrize_sql_cases(cases):
    """Parametrize a test by ``query`` and ``statement``."""
    return pytest.mark.parametrize(
        ("query", "statement"), cases.items(), ids=[query.__name__ for query in cases]
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Execute the query and return ``(records written, schema DDL)`` for each shuffle in its final plan."""
    df.collect()

    def flatten_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [
                node.children().apply(index) for index in range(node.children().size())
            ]
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    exchanges = (
        node
        for node in flatten_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    return [
        (node.metrics().apply("shuffleRecordsWritten").value(), node.schema().toDDL())
        for node in exchanges
    ]


def read_data_files(folder):
    """Return the contents of all non-hidden files under ``folder``, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    visible_paths = (
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in visible_paths}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def failing(owner, name, on_calls=(1,)):
    """Patch a function to raise ``Stop`` instead of running on the given call numbers (1-based)."""
    original, calls = getattr(owner, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) in on_calls:
            raise Stop(name)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield
