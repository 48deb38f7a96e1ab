"""Detect benchmark contamination in documents using a set-containment join with prefix filtering.

Each window of a benchmark item is a set of positional shingles. If a document span must contain
all but ``k`` of them, it contains at least one of any ``k + 1`` (Chaudhuri, Ganti and Kaushik, "A
primitive operator for similarity joins in data cleaning", 2006). So only each window's ``k + 1``
rarest shingles, its prefix, are joined to the documents. Length and position filters then prune
the candidates, and the rest are verified word by word.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from civiclake.llm.buckets import pad_to_schema
from civiclake.llm.corpus import (
    ROW_KEY,
    covered_length,
    join_document_results,
    merge_spans,
    text_or_empty,
    to_utf8_texts,
)
from civiclake.llm.tasks import Batches, map_batches, ship_package, slice_batches
from civiclake.llm.words import hash_sequences, hash_words
from civiclake.operators.skew import lookup_join, salted_join
from civiclake.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Tasks emit only the shingles that pass a Bloom filter of this size, 8 MB regardless of the benchmark.
# A false positive costs one extra row in the join.
BLOOM_FILTER_BITS = 2**26

SHINGLE_HIT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "n_words": pa.int64(),
        "shingle": pa.int64(),
        "position": pa.int32(),
        "nearby": pa.binary(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return each document's row key, ``n_words``, matched ``item_ids`` and contaminated word count ``n_hit``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item
    if shorter. It matches an equal-length document span with at least ``min_containment`` of its shingles at the
    same positions. The default requires an exact match. ``starts`` and ``ends`` hold the merged word spans.

    Null or empty text on either side has no words and matches nothing. Items with a null id count toward
    ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Every document row produces a result, even
    if its id is null or duplicated. Other columns are ignored. An empty benchmark yields no matches.
    """
    windows_df = materialize_as_parquet(
        _build_windows(benchmark_df, window_words), "benchmark-windows"
    )
    shingles_df = materialize_as_parquet(
        _build_shingles(windows_df.select("window").distinct(), shingle_words),
        "benchmark-shingles",
    )
    shingle_lengths = [
        row.length for row in shingles_df.select("length").distinct().collect()
    ]
    texts_df = to_utf8_texts(documents)
    prefixes_df = _select_prefix_shingles(
        shingles_df,
        _count_shingles(texts_df, _build_bloom_filter(shingles_df), shingle_lengths),
        min_containment,
    )
    prefixes_df = materialize_as_parquet(prefixes_df, "benchmark-prefixes")
    hits_df = materialize_as_parquet(
        _find_shingle_hits(
            texts_df, _build_bloom_filter(prefixes_df), shingle_lengths, window_words
        ),
        "benchmark-sightings",
    )

    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= col("size")
    is_within_text = (start >= 0) & (start + col("size") <= col("n_words"))
    candidates_df = salted_join(
        hits_df.filter("shingle IS NOT NULL"),
        prefixes_df,
        ["shingle"],
        ROW_KEY,
        where=is_long_enough & is_within_text,
    )
    start_in_context = least(col("position"), lit(window_words - 1)) - col("offset")
    candidate_words = when(
        is_within_text, F.slice(split("nearby", " "), start_in_context + 1, col("size"))
    )
    matches_df = candidates_df.filter(
        _count_missing_shingles(candidate_words) <= col("slack")
    )
    matches_df = matches_df.select(
        *ROW_KEY, "window", start.alias("start"), (start + col("size")).alias("end")
    )
    matches_df = materialize_as_parquet(matches_df.distinct(), "benchmark-occurrences")

    spans_df = merge_spans(matches_df)
    matched_items = salted_join(matches_df, windows_df, ["window"], ROW_KEY).groupBy(
        *ROW_KEY
    )
    matched_items = matched_items.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    result_df = hits_df.filter("shingle IS NULL").select(*ROW_KEY, "n_words")
    for lookup_df in (spans_df, matched_items):
        result_df = lookup_join(result_df, lookup_df, ROW_KEY, ROW_KEY, "left")
    array_columns = {
        name: coalesce(name, array()) for name in ("starts", "ends", "item_ids")
    }
    return result_df.withColumns({**array_columns, "n_hit": covered_length()})


def drop_contaminated(
    documents: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``. The rest are unchanged, including duplicates and null texts."""
    contamination_df = find_contamination(
        documents, benchmark_df, window_words, min_containment=min_containment
    )
    contaminated_keys_df = (
        contamination_df.filter("n_hit > 0").select(*ROW_KEY).distinct()
    )
    return join_document_results(documents, contaminated_keys_df, "left_anti").select(
        "document.*"
    )


def _build_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each sliding window's words joined by spaces."""
    lowercase_text = translate(
        text_or_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark_df.select(
        "item_id", regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words")
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        window_starts,
        lambda start: concat_ws(" ", F.slice("words", start, window_words)),
    )
    return (
        items_df.select("item_id", explode(windows).alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _build_shingles(windows_df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window of ``size`` words into ``shingle`` hashes with their ``offset`` and ``length``."""
    ship_package(windows_df.sparkSession)

    @arrow_udf("long")
    def hash_shingles(shingles: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(map(bytes.split, shingles.to_pylist()))
        result = np.zeros(len(shingles), np.uint64)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            result[lengths == length] = hash_sequences(
                [hashes[starts + i] for i in range(length)]
            )
        return pa.array(result.view(np.int64))

    words = split("window", " ")
    sized_df = windows_df.withColumns(
        {"size": size(words), "length": least(size(words), lit(shingle_words))}
    )
    exploded_df = sized_df.withColumn(
        "offset", explode(sequence(lit(0), col("size") - col("length")))
    )
    shingle_text = concat_ws(" ", F.slice(words, col("offset") + 1, col("length")))
    return exploded_df.withColumn("shingle", hash_shingles(shingle_text.cast("binary")))


def _build_bloom_filter(shingles_df: DataFrame) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of ``BLOOM_FILTER_BITS`` bits over the ``shingle`` column."""
    slots_df = shingles_df.select(
        col("shingle").bitwiseAND(BLOOM_FILTER_BITS - 1).alias("slot")
    )
    bitmasks_df = slots_df.groupBy(shiftright("slot", 6).alias("place")).agg(
        expr("bit_or(1L << int(slot & 63)) AS bits")
    )
    indices, bitmasks = (column.to_numpy() for column in bitmasks_df.toArrow().columns)
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[indices] = bitmasks
    return shingles_df.sparkSession.sparkContext.broadcast(bloom_filter)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _filter_shingles(
    hashes: np.ndarray,
    offsets: np.ndarray,
    bloom_filter: np.ndarray,
    shingle_lengths: Sequence[int],
) -> Iterator[tuple]:
    """For each length, yield the hashes, text indices and positions of the shingles that pass the Bloom filter."""
    for length in (length for length in shingle_lengths if length <= len(hashes)):
        shingles = hash_sequences(
            [hashes[i : len(hashes) - length + 1 + i] for i in range(length)]
        )
        slots = shingles.view(np.int64) & (BLOOM_FILTER_BITS - 1)
        hits = np.flatnonzero(bloom_filter[slots >> 6] >> (slots & 63) & 1)
        text_indices = offsets.searchsorted(hits, "right") - 1
        is_within_text = hits + length <= offsets[text_indices + 1]
        yield shingles[hits[is_within_text]].view(np.int64), text_indices[
            is_within_text
        ], (hits - offsets[text_indices])[is_within_text]


def _count_shingles(
    texts_df: DataFrame, bloom_filter: Broadcast, shingle_lengths: Sequence[int]
) -> DataFrame:
    """Compute the corpus-wide ``frequency`` of each ``shingle`` that passes the Bloom filter."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for shingles, _, _ in _filter_shingles(
                *hash_words(map(_split_words, batch["text"].to_pylist())),
                bloom_filter.value,
                shingle_lengths
            ):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "frequency"],
                )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_per_batch, "shingle long, frequency long"
    )
    return partial_counts_df.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's ``slack + 1`` rarest shingles, where ``slack`` is the number a match may be missing."""
    shingle_counts_df = lookup_join(
        shingles_df, frequencies_df, ["shingle"], ["window"], "left"
    )
    shingles_by_frequency = sort_array(
        collect_list(struct("frequency", "shingle", "offset"))
    )
    windows_df = shingle_counts_df.groupBy("window", "size", "length").agg(
        shingles_by_frequency.alias("shingles")
    )
    min_overlap = greatest(
        ceil(size("shingles") * lit(min_containment).cast("decimal(10, 9)")), lit(1)
    )
    windows_df = windows_df.withColumn(
        "slack", (size("shingles") - min_overlap).cast("int")
    )
    prefixes_df = windows_df.select(
        "window",
        "size",
        "length",
        "slack",
        inline(F.slice("shingles", 1, col("slack") + 1)),
    )
    return prefixes_df.filter("frequency IS NOT NULL").drop("frequency")


def _find_shingle_hits(
    texts_df: DataFrame,
    bloom_filter: Broadcast,
    shingle_lengths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return one row per text, plus one per ``shingle`` that passes the Bloom filter, with context in ``nearby``."""

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = list(map(_split_words, batch["text"].to_pylist()))
            hashes, offsets = hash_words(words)
            doc_columns = {
                **{name: batch[name] for name in ROW_KEY},
                "n_words": pa.array(np.diff(offsets)),
            }
            yield pad_to_schema(doc_columns, SHINGLE_HIT_SCHEMA)
            for shingles, text_indices, positions in _filter_shingles(
                hashes, offsets, bloom_filter.value, shingle_lengths
            ):
                contexts = [
                    b" ".join(
                        words[text_index][
                            max(position - window_words + 1, 0) : position
                            + window_words
                        ]
                    )
                    for text_index, position in zip(
                        text_indices.tolist(), positions.tolist()
                    )
                ]
                hit_columns = {
                    "shingle": shingles,
                    "position": positions,
                    "nearby": pa.array(contexts, pa.binary()),
                }
                yield pad_to_schema(
                    {
                        name: values.take(text_indices)
                        for name, values in doc_columns.items()
                    }
                    | hit_columns,
                    SHINGLE_HIT_SCHEMA,
                )

    schema = "doc_id long, version long, n_words long, shingle long, position int, nearby binary"
    return map_batches(texts_df, scan_batches, schema).withColumn(
        "nearby", col("nearby").cast("string")
    )


def _count_missing_shingles(candidate_words: Column) -> Column:
    """Count the window's shingles that contain a word differing from the document's at the same position."""
    positions = sequence(lit(0), col("size") - 1)
    mismatches = zip_with(
        candidate_words,
        split("window", " "),
        lambda actual, expected: actual != expected,
    )

    def get_affected_shingles(is_mismatch: Column, position: Column) -> Column:
        first = greatest(position - col("length") + 1, lit(0))
        last = least(position, col("size") - col("length"))
        return when(is_mismatch, sequence(first, last))

    return size(
        array_distinct(
            flatten(
                array_compact(zip_with(mismatches, positions, get_affected_shingles))
            )
        )
    )
