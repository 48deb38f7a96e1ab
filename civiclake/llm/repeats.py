"""Remove substrings that already occur in an earlier document, using a depth-limited suffix sort.

A most-significant-digit radix sort orders suffixes by only their first ``min_bytes`` bytes, called
their *window*. The groups still tied at that depth are exactly the duplicate windows, so equality
is never decided by a hash.

The first digit partitions the windows across tasks. It is derived from a window's *anchor* (minimizer),
the minimum hash of its short substrings. Equal windows share an anchor, as do most adjacent windows
in a text, which are therefore shuffled as one *fragment* that stores their overlapping bytes once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from civiclake.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    mix_hashes,
    sliding_uint64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    scale_hashes,
)
from civiclake.llm.buckets import (
    count_buckets,
    deal,
    pad_to_schema,
    per_bucket,
    deserialize_blocks,
    get_shuffle_strides,
    count_text_bytes,
)
from civiclake.llm.corpus import (
    ROW_KEY,
    covered_length,
    join_document_results,
    merge_spans,
    text_or_empty,
    to_utf8_texts,
)
from civiclake.llm.tasks import Batches, map_batches, map_slices, slice_batches
from civiclake.operators.paths import select_once

MIN_BYTES = 50

# Shorter anchors give longer fragments. Anchor length grows with the bucket count to avoid skew from common words.
MIN_ANCHOR_BYTES = 12

# Number of windows a task sorts at a time. Each takes about ten bytes of memory.
BUCKET_WINDOWS = 8 * 2**20

# Each bucket is split on the next anchor digit into this many sort partitions, so that each fits in the CPU cache.
NUM_SORT_PARTITIONS = 64

# Texts are split into fragments this many bytes at a time. Longer texts are processed in overlapping chunks.
CHUNK_BYTES = 2**17

# Hot anchors that would overflow a bucket are found by sampling. This only affects load balancing, never the result.
ANCHOR_SAMPLE_WINDOWS = 20_000
MAX_HOT_ANCHORS = 1_000_000

SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
SPAN_DDL = "doc_id long, version long, start int, end int"
SHUFFLE_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("block", pa.binary()), *SPAN_SCHEMA]
)


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Return each row key's byte spans (``starts``, ``ends``) covered by windows also found in a smaller ``doc_id``."""
    chunks = _split_into_chunks(
        to_utf8_texts(documents).filter("doc_id IS NOT NULL"), min_bytes
    )
    n_buckets = count_buckets(chunks, count_text_bytes(documents), bucket_windows)
    anchor_bytes = min(max(MIN_ANCHOR_BYTES, 5 + n_buckets.bit_length()), min_bytes)
    hot_anchors = _find_hot_anchors(chunks, min_bytes, anchor_bytes, bucket_windows)
    strides = get_shuffle_strides(n_buckets)
    partitioner = _WindowPartitioner(
        min_bytes, anchor_bytes, n_buckets, strides[0], hot_anchors
    )
    broadcast_partitioner = documents.sparkSession.sparkContext.broadcast(partitioner)

    def partition_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield from broadcast_partitioner.value.deal(batch)

    def sort_bucket(_: int, batches: Batches) -> Batches:
        return _sort_bucket(batches, min_bytes, max_held_bytes=8 * bucket_windows)

    # Which duplicates a slice resolves map-side depends on row order, so sort to keep task retries deterministic.
    sorted_chunks = chunks.sortWithinPartitions(*ROW_KEY, "start")
    bucketed = map_batches(
        sorted_chunks, partition_windows, f"bucket long, block binary, {SPAN_DDL}"
    )
    return merge_spans(per_bucket(bucketed, strides, sort_bucket, SPAN_DDL))


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove from each row the ``min_bytes``-byte substrings that also occur in a row with a smaller ``doc_id``.

    Returns ``doc_id``, the input row as ``document``, ``n_bytes``, ``n_removed``, the removed spans as
    ``starts`` and ``ends``, and the remaining bytes as ``kept_parts``. Substrings are matched against the
    original UTF-8 input and never cross document boundaries. Repeats within a document are ignored.

    Null text is treated as empty. Rows that share an id are processed separately and are not deduplicated
    against each other. Rows with a null id are excluded from matching. Empty input returns no rows.
    """
    joined = join_document_results(
        documents, find_repeated_spans(documents, min_bytes, bucket_windows), "left"
    )
    span_columns = {
        name: coalesce(name, array().cast("array<int>")) for name in ("starts", "ends")
    }
    joined = joined.withColumns(
        {**span_columns, "bytes": text_or_empty("document.text").cast("binary")}
    )

    def extract_kept_parts(text: Column) -> Column:
        starts = array_prepend("ends", 0)
        ends = array_append("starts", length(text))
        return zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )

    return joined.select(
        "doc_id",
        "document",
        length("bytes").cast("long").alias("n_bytes"),
        covered_length().alias("n_removed"),
        "starts",
        "ends",
        # Passing the bytes as a lambda argument copies them out of the row once instead of once per part.
        transform(array("bytes"), extract_kept_parts)[0].alias("kept_parts"),
    )


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Apply ``remove_repeated_bytes`` to the documents' text, preserving all columns.

    A character is removed entirely if any of its bytes is, and ``n_chars`` is updated if present.
    Documents reduced to empty or whitespace-only text are dropped. Documents with nothing removed are
    returned unchanged, even if their text is null or empty.
    """
    is_modified = col("n_removed") > 0
    remaining_text = concat_ws("", transform("kept_parts", _decode_complete_characters))
    df = select_once(
        remove_repeated_bytes(documents, min_bytes),
        ["document"],
        {"rest": when(is_modified, remaining_text)},
    )
    updated = col("document").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars", length("rest").cast(documents.schema["n_chars"].dataType)
        )
    df = df.filter(isnull("rest") | col("rest").rlike(r"\S"))
    return df.select(
        when(isnull("rest"), col("document")).otherwise(updated).alias("row")
    ).select("row.*")


def group_equal_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that share their first ``width`` bytes, returning their indices in sort order and group offsets.

    Each pass sorts the remaining tied suffixes by a 64-bit key that packs their group id with as many
    further bytes as fit. Suffixes in singleton groups are already in their final position and are dropped.
    """
    digits = sliding_uint64(data, ">")
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth = 0
    while depth < width and len(tied):
        n_bytes = min(width - depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = digits[starts[tied] + depth] >> np.uint64(
            64 - 8 * n_bytes
        ) | group_ids << np.uint64(8 * n_bytes)
        order = np.argsort(keys)
        is_run_start = mark_run_starts(keys[order])
        tie_positions = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        tied = tied[order[tie_positions]]
        group_ids = np.cumsum(is_run_start[tie_positions], dtype=np.uint64) - np.uint64(
            1
        )
        depth += n_bytes
    return tied, get_run_offsets(mark_run_starts(group_ids))


def _decode_complete_characters(part: Column) -> Column:
    """Decode bytes as UTF-8, trimming up to three bytes of a partial character from each end."""
    trim_lengths = sorted(product(range(4), repeat=2), key=sum)
    trimmed = (
        substring(part, head + 1, length(part) - head - tail)
        for head, tail in trim_lengths
    )
    valid = (try_validate_utf8(candidate.cast("string")) for candidate in trimmed)
    return coalesce(*valid, make_valid_utf8(part.cast("string")))


def _split_into_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one chunk."""
    eligible_texts = texts.filter(length("text") >= width)
    starts = explode(sequence(lit(0), length("text") - width, lit(CHUNK_BYTES)))
    chunk = substring("text", col("start") + 1, CHUNK_BYTES + width - 1)
    return eligible_texts.withColumn("start", starts).withColumn("text", chunk)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count and anchor of each run of consecutive windows that share an anchor."""
    words = sliding_uint64(data, "<")[:-1] << np.uint64(8 * max(8 - anchor_bytes, 0))
    tail_offset = max(anchor_bytes - 8, 0)
    min_hashes = mix_hashes(
        mix_hashes(words[: len(words) - tail_offset]) + words[tail_offset:]
    )
    n_covered = 1
    n_substrings = width - anchor_bytes + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    window_ends = offsets[1:] - width + 1
    is_run_start = mark_run_starts(min_hashes[: window_ends[-1]])
    is_run_start[offsets[:-1]] = is_run_start[window_ends[:-1]] = True
    run_offsets = get_run_offsets(is_run_start)
    run_starts = run_offsets[:-1]
    in_bounds = (
        run_starts < window_ends[np.searchsorted(offsets, run_starts, "right") - 1]
    )
    return (
        run_starts[in_bounds],
        np.diff(run_offsets)[in_bounds],
        mix_hashes(min_hashes[run_starts[in_bounds]]),
    )


def _find_hot_anchors(
    chunks: DataFrame, width: int, anchor_bytes: int, bucket_windows: int
) -> np.ndarray:
    """Return the anchors estimated to have enough windows to fill a bucket on their own."""

    def count_anchor_windows(batch: pa.RecordBatch) -> dict:
        _, n_windows, anchors = _find_anchor_runs(
            *flatten_bytes(batch["text"]), width, anchor_bytes
        )
        return {"anchor": anchors.view(np.int64), "n_windows": n_windows}

    fraction = min(1.0, ANCHOR_SAMPLE_WINDOWS / bucket_windows)
    runs = map_slices(
        chunks.select("text").sample(fraction, seed=0),
        count_anchor_windows,
        "anchor long, n_windows long",
    )
    loads = (
        runs.groupBy("anchor")
        .agg(F.sum("n_windows").alias("load"))
        .filter(col("load") >= fraction * bucket_windows)
    )
    hot_anchors = loads.orderBy(desc("load")).limit(MAX_HOT_ANCHORS)
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Runs the first radix sort pass, which assigns equal windows to the same bucket."""

    width: int
    anchor_bytes: int
    n_buckets: int
    stride: int
    hot_anchors: np.ndarray

    def deal(self, chunks: pa.RecordBatch) -> Batches:
        """Yield fragment blocks for each bucket, and the duplicate spans found within this batch.

        Equal fragments are deduplicated map-side and only those with the minimum id are shuffled, so
        even a passage that occurs in a third of all documents is sent once per slice.
        """
        fragment_batches, anchors = zip(
            *map(self._fragments, slice_batches([chunks], size=CHUNK_BYTES))
        )
        fragments = pa.concat_batches(fragment_batches)
        anchors = np.concatenate(anchors)
        text_ids = fragments["text"].dictionary_encode().indices.to_numpy()
        doc_ids = fragments["doc_id"].to_numpy()
        min_doc_ids = np.full(len(text_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[text_ids]

        duplicates = fragments.filter(is_duplicate)
        spans = _merge_adjacent_spans(
            duplicates,
            duplicates["start"].to_numpy(),
            np.diff(flatten_bytes(duplicates["text"])[1]),
        )
        span_buckets = scale_hashes(
            mix_hashes(spans["doc_id"].to_numpy().view(np.uint64)), self.n_buckets
        )
        yield pad_to_schema({"bucket": span_buckets, **spans}, SHUFFLE_SCHEMA)

        is_hot = np.isin(anchors, self.hot_anchors)
        yield self._blocks(
            fragments.filter(~is_duplicate & ~is_hot), anchors[~is_duplicate & ~is_hot]
        )
        for hot_fragments in slice_batches(
            [fragments.filter(~is_duplicate & is_hot)], size=CHUNK_BYTES
        ):
            yield self._blocks(*self._single_windows(hot_fragments))

    def _fragments(self, chunks: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        data, offsets = flatten_bytes(chunks["text"])
        flat_starts, n_windows, anchors = _find_anchor_runs(
            data, offsets, self.width, self.anchor_bytes
        )
        lengths = n_windows + self.width - 1
        texts = to_binary_array(
            data[concat_ranges(flat_starts, lengths)], lengths_to_offsets(lengths)
        )
        return _build_fragments(chunks, offsets, flat_starts, texts), anchors

    def _single_windows(
        self, fragments: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Split fragments into single windows and hash each in full, to spread a hot anchor across all buckets."""
        data, offsets = flatten_bytes(fragments["text"])
        flat_starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.width + 1)
        windows = np.lib.stride_tricks.sliding_window_view(data, self.width)[
            flat_starts
        ]
        hashes = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            hashes = mix_hashes(hashes + column)
        texts = to_binary_array(
            windows.ravel(), self.width * np.arange(len(windows) + 1)
        )
        return _build_fragments(fragments, offsets, flat_starts, texts), hashes

    def _blocks(self, fragments: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        partition_ids = pa.array(
            scale_hashes(mix_hashes(hashes), NUM_SORT_PARTITIONS).astype(np.uint8)
        )
        buckets = scale_hashes(hashes, self.n_buckets)
        return pad_to_schema(
            deal(fragments.append_column("part", partition_ids), buckets, self.stride),
            SHUFFLE_SCHEMA,
        )


def _build_fragments(
    sources: pa.RecordBatch,
    offsets: np.ndarray,
    flat_starts: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    """Build fragments from ``texts``, which start at ``flat_starts`` in the flattened bytes of ``sources``."""
    row_indices = np.searchsorted(offsets, flat_starts, "right") - 1
    starts = (
        sources["start"].to_numpy()[row_indices] + flat_starts - offsets[row_indices]
    ).astype(np.int32)
    return (
        sources.select(ROW_KEY)
        .take(row_indices)
        .append_column("start", pa.array(starts))
        .append_column("text", texts)
    )


def _merge_adjacent_spans(
    keys: pa.RecordBatch, starts: np.ndarray, lengths: np.ndarray | int
) -> dict:
    """Merge each span into the previous one if it overlaps and extends it, and return the span columns."""
    ends = starts + lengths
    is_run_start = mark_run_starts(keys["doc_id"].to_numpy()) | mark_run_starts(
        keys["version"].to_numpy()
    )
    is_run_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    run_offsets = get_run_offsets(is_run_start)
    first_indices = run_offsets[:-1]
    last_indices = run_offsets[1:] - 1
    return {
        **{name: keys[name].take(first_indices) for name in ROW_KEY},
        "start": starts[first_indices],
        "end": ends[last_indices],
    }


def _sort_bucket(batches: Batches, width: int, max_held_bytes: int) -> Batches:
    """Yield the duplicate spans of one bucket. If the buffer grows too large, sort early to discard duplicates."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        yield batch.filter(batch["block"].is_null()).select(SPAN_SCHEMA.names)
        for fragments in deserialize_blocks(batch["block"]):
            buffer.append(fragments)
            buffered_bytes += fragments.nbytes
            if buffered_bytes > max_held_bytes:
                spans, buffer = map(list, zip(*_sort_partitions(buffer, width)))
                yield from spans
                buffered_bytes = sum(remaining.nbytes for remaining in buffer)
                max_held_bytes = max(max_held_bytes, 2 * buffered_bytes)
    if buffer:
        yield from (spans for spans, _ in _sort_partitions(buffer, width))


def _sort_partitions(
    buffer: list[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each sort partition's duplicate spans and its fragments with a non-duplicate window. Clears ``buffer``."""
    bucket = pa.concat_batches(buffer)
    buffer.clear()
    partition_ids = bucket["part"].to_numpy()
    order = np.argsort(partition_ids, kind="stable")
    for start, end in pairwise(get_run_offsets(mark_run_starts(partition_ids[order]))):
        fragments = bucket.take(order[start:end])
        data, offsets = flatten_bytes(fragments["text"])
        n_windows = np.diff(offsets) - width + 1
        window_starts = concat_ranges(offsets[:-1], n_windows)
        fragment_indices = get_parent_indices(lengths_to_offsets(n_windows))

        tied, group_offsets = group_equal_windows(data, window_starts, width)
        doc_ids = fragments["doc_id"].to_numpy()[fragment_indices[tied]]
        duplicates = np.sort(
            tied[
                doc_ids
                > np.minimum.reduceat(doc_ids, group_offsets[:-1])[
                    get_parent_indices(group_offsets)
                ]
            ]
        )

        fragment_indices = fragment_indices[duplicates]
        starts = (
            fragments["start"].to_numpy()[fragment_indices]
            + window_starts[duplicates]
            - offsets[fragment_indices]
        )
        spans = _merge_adjacent_spans(
            fragments.select(ROW_KEY).take(fragment_indices), starts, width
        )
        yield pad_to_schema(spans, SPAN_SCHEMA), fragments.filter(
            np.bincount(fragment_indices, minlength=len(fragments)) < n_windows
        )
