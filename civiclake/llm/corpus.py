"""Helpers for the document schema that operators expect: an integer ``doc_id`` and a ``text`` column.

Both are nullable, and ids need not be unique. Results are therefore joined back to their documents on
a composite key of the id and a content hash. The hash is 64 bits wide because a null or
placeholder id can be shared by a large fraction of a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from civiclake.operators.skew import lookup_join
from civiclake.sources import filesystem
from civiclake.sources.tables import MIN_SCAN_TASK_BYTES, table_path

ROW_KEY = ("doc_id", "version")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table, repartitioning it if too small to use every core. Processing far outweighs the shuffle."""
    path = table_path(data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = filesystem.total_bytes(spark, [path]) < n_cores * MIN_SCAN_TASK_BYTES
    return df.repartition(n_cores, df.columns[0]) if is_small else df


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def row_key(*content_cols: str) -> list[Column]:
    """Return ``doc_id`` and a ``version`` hash of the text and ``content_cols`` to distinguish rows sharing an id."""
    hash_inputs = (expr for name in content_cols for expr in (isnull(name), col(name)))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty("text"), *hash_inputs).alias("version"),
    ]


def to_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and ``text`` as non-null UTF-8 bytes."""
    return documents.select(
        *row_key(), text_or_empty("text").cast("binary").alias("text")
    )


def join_document_results(
    documents: DataFrame, results_df: DataFrame, how: str, *content_cols: str
) -> DataFrame:
    """Join documents to results that have one row per key.

    The original document columns are nested in a ``document`` struct to avoid name collisions.
    """
    keyed_df = documents.select(*row_key(*content_cols), struct("*").alias("document"))
    return lookup_join(keyed_df, results_df, ROW_KEY, ROW_KEY, how)


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per row key into ``starts`` and ``ends`` arrays.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    Spans are deduplicated, so their count is bounded by the text length regardless of duplicate rows.
    """
    distinct_spans = collect_set(struct("start", "end"))
    sorted_bounds = [
        sort_array(distinct_spans[bound]).alias(f"{bound}s")
        for bound in ("start", "end")
    ]
    merged_bounds = {
        "starts": F.expr("filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"),
        "ends": F.expr(
            "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1])"
        ),
    }
    return spans_df.groupBy(*ROW_KEY).agg(*sorted_bounds).withColumns(merged_bounds)


def covered_length() -> Column:
    """Return the total length of the spans in ``starts`` and ``ends``, or 0 if they are null."""
    return F.expr(
        "coalesce(aggregate(zip_with(ends, starts, (a, b) -> a - b), 0L, (total, n) -> total + n), 0L)"
    )
