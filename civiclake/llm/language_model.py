"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for scoring documents.

The formulas follow Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Spark counts the highest-order n-grams and derives each lower order from the one above.
N-grams are partitioned by their second-to-last word, the *pivot*. The pivot keeps its position in every
suffix and is the last word of every context, so a task can compute the lower orders locally. A heavily
skewed pivot is split across several tasks, and only its aggregates are reshuffled, once per order. Each
shard is stored as packed tables of hashes and counts, which the scoring tasks memory-map and search.

Shuffled n-grams are larger than the source text, so a large corpus is counted in multiple passes, and
Spark cleans up the shuffle files between them. The vocabulary has one partition per pass. Each pass
processes the n-grams whose pivot is in its partition, so its aggregates do not depend on other passes.

Texts are tokenized by splitting on ASCII whitespace, lower-casing A to Z, and appending an end token.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from xxhash import xxh3_64_intdigest

from civiclake.llm import shared_files
from civiclake.llm.arrays import (
    mark_run_starts,
    argsort_hashes,
    to_list_array,
    downcast_counts,
    lengths_to_offsets,
    get_parent_indices,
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
from civiclake.llm.corpus import to_utf8_texts
from civiclake.llm.count_tables import CountTable, pack_counts
from civiclake.llm.placement import (
    SAMPLES_PER_SHARD,
    FREQUENT_SAMPLE_THRESHOLD,
    MAX_FREQUENT_WORDS,
    ShardLayout,
)
from civiclake.llm.tasks import (
    BATCH_SLICE_BYTES,
    Batches,
    map_batches,
    map_slices,
    slice_batches,
)
from civiclake.llm.words import hash_lowercase_words, hash_sequences
from civiclake.session import assumed_settings
from civiclake.sources import filesystem

ORDER = 3

# Bytes of input text per shard of each order. Aggregating a shard takes roughly twenty times this much memory.
SHARD_TEXT_BYTES = 8 * 2**20

# Each pass rescans the whole corpus, but keeps only its own share of the shuffled n-grams on disk.
MAX_PASSES = 8
PASS_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Approximate number of n-grams that a task pre-aggregates before shuffling them.
SHUFFLE_BATCH_NGRAMS = 2**20

MANIFEST_FILE = "model.json"
LAYOUT_FILE = "layout.json"

# Words never contain spaces, so the leading space keeps these sentinel tokens distinct from real words.
BEGIN, END = (np.uint64(xxh3_64_intdigest(name)) for name in (b" begin", b" end"))

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# ``count`` equals ``occurrences`` at the highest order, and the number of distinct preceding words at lower orders.
# A context stores the ``total`` count of its continuations, and how many are counted ``once``, ``twice`` or ``more``.
CONTEXT_SUM_FIELDS = ("total", "once", "twice", "more")
SUM_FIELDS = ("occurrences", "count", *CONTEXT_SUM_FIELDS)

SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "block": pa.binary(), "shard": pa.string()}
)
SHUFFLE_DDL = "bucket long, block binary, shard string"

NgramEntries = dict[str, np.ndarray]


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Count all n-grams of up to ``order`` tokens in the documents and write the model to an empty, shared folder.

    Counts are not pruned or rounded. A null or empty text counts as one end token, and duplicate rows are
    counted each time. Only ``text`` is read; it is scanned several times, so it must be deterministic.
    Empty input produces a model that assigns probability one to every text.
    """
    spark = documents.sparkSession
    folder = shared_files.create_output_folder(spark, folder)
    texts = to_utf8_texts(documents).select("text")
    total_bytes = count_text_bytes(texts)
    # Below order 3, no n-gram contains both neighbours of a word, so counting cannot be split into passes.
    n_passes = (
        min(MAX_PASSES, 1 + total_bytes // (2 * shard_text_bytes)) if order > 2 else 1
    )
    n_shards = count_buckets(texts, math.ceil(total_bytes / n_passes), shard_text_bytes)
    frequent_words = (
        _sample_frequent_words(texts, total_bytes, n_passes * n_shards)
        if order > 2
        else None
    )
    layout = {"n_parts": n_passes, "n_shards": n_shards, "frequent": frequent_words}
    placement = ShardLayout(**layout)
    with assumed_settings(spark, PASS_SPARK_CONF):
        parts = [
            _count_partition(texts, folder, order, partition_id, placement)
            for partition_id in range(n_passes)
        ]
    order_summaries = [_summarize_order(parts, n + 1) for n in range(order)]
    filesystem.write_text_atomically(
        spark, f"{folder}/{LAYOUT_FILE}", json.dumps(layout)
    )
    filesystem.write_text_atomically(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(order_summaries)
    )


def score_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Score each row with the model stored in ``folder``.

    ``score`` is the text's log10 probability, and ``perplexity`` is derived from it and ``n_tokens``.
    ``base_score`` is the log10 probability under an add-one unigram model. ``n_known`` counts in-vocabulary
    tokens, and ``train_tokens`` is the training token count. All unknown words map to one extra word.

    A null or empty text is scored as one end token. Every row gets a result, even with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    order_summaries = json.loads(
        filesystem.read_text(spark, f"{folder}/{MANIFEST_FILE}")
    )
    placement = ShardLayout(
        **json.loads(filesystem.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
    )
    mounted_folder = shared_files.mounted_path(folder)
    if not mounted_folder:
        for filename in (
            name
            for summary in order_summaries
            for files in summary["files"]
            for name in files
        ):
            spark.sparkContext.addFile(f"{folder}/{filename}")

    def score_batches(batches: Batches) -> Batches:
        model = _MemoryMappedModel(
            mounted_folder or SparkFiles.getRootDirectory(), order_summaries, placement
        )
        for batch in slice_batches(batches, size=2 * BATCH_SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.score(batch["text"])}
            )

    score_ddl = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return map_batches(
        to_utf8_texts(documents).drop("version"),
        score_batches,
        f"doc_id long, {score_ddl}",
    )


def discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        k - (k + 1) * scale * n_next / n_k
        for k, (n_k, n_next) in enumerate(pairwise(counts_of_counts), 1)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _sample_frequent_words(
    texts: DataFrame, size: int, n_shards: int
) -> list[tuple[int, int]]:
    """Sample the texts and return the hash and sample count of each word frequent enough to skew a shard."""

    def sample_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        # The begin token is a pivot once per text; the end token is never a pivot.
        tokens, _ = _tokenize_with_padding(batch["text"], order=2)
        n_samples = math.ceil(
            SAMPLES_PER_SHARD
            * n_shards
            * batch["text"].total_values_length
            / max(size, 1)
        )
        return {
            "word": np.random.default_rng(tokens.sum())
            .choice(tokens[tokens != END], n_samples)
            .view(np.int64)
        }

    sample_counts = (
        map_slices(texts, sample_batch, "word long", size=BATCH_SLICE_BYTES // 4)
        .groupBy("word")
        .count()
    )
    frequent_words = (
        sample_counts.filter(col("count") >= FREQUENT_SAMPLE_THRESHOLD)
        .orderBy(desc("count"), "word")
        .take(MAX_FREQUENT_WORDS)
    )
    return [(word % 2**64, n_samples) for word, n_samples in frequent_words]


def _count_partition(
    texts: DataFrame, folder: str, order: int, partition_id: int, placement: ShardLayout
) -> list[dict]:
    """Run one counting pass: write the shards of all orders for one vocabulary partition and return their metadata."""
    strides = get_shuffle_strides(placement.n_shards)
    to_shuffle_batch = partial(
        _to_shuffle_batch, placement=placement, stride=strides[0]
    )
    write_shard = partial(
        _write_shard,
        folder=folder,
        is_split=partial(placement.is_split, partition_id),
        send=to_shuffle_batch,
    )

    def count_ngrams(batches: Batches) -> Batches:
        for words in _iter_partition_ngrams(
            batches, order, partition_id, placement.n_parts
        ):
            yield to_shuffle_batch(
                _to_word_columns(words)
                | {"occurrences": np.ones(len(words[0]), np.uint8)}
            )

    shuffle_df = map_batches(texts, count_ngrams, SHUFFLE_DDL)
    for _ in range(order):
        shuffle_df = per_bucket(shuffle_df, strides, write_shard, SHUFFLE_DDL)
    return sorted(
        (json.loads(row.shard) for row in shuffle_df.select("shard").collect()),
        key=lambda shard: shard["file"],
    )


def _tokenize_with_padding(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, padding each text with ``order - 1`` begin tokens and an end token."""
    hashes, offsets = hash_lowercase_words(texts)
    pad_positions = np.column_stack(
        [offsets[:-1]] * (order - 1) + [offsets[1:]]
    ).ravel()
    pad_tokens = np.tile(np.array([BEGIN] * (order - 1) + [END]), len(texts))
    return np.insert(hashes, pad_positions, pad_tokens), lengths_to_offsets(
        np.diff(offsets) + order
    )


def _iter_partition_ngrams(
    batches: Batches, order: int, partition_id: int, n_parts: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams whose pivot is in the given partition, as arrays of shape ``(order, n_ngrams)``."""
    buffer, n_buffered = [], 0
    for batch in slice_batches(batches, size=BATCH_SLICE_BYTES // 4):
        tokens, _ = _tokenize_with_padding(batch["text"], order)
        end_positions = np.flatnonzero(
            (tokens != BEGIN)
            & np.roll(scale_hashes(tokens, n_parts) == partition_id, 1)
        )
        buffer.append(tokens[end_positions + np.arange(1 - order, 1)[:, None]])
        n_buffered += len(end_positions)
        if n_buffered >= SHUFFLE_BATCH_NGRAMS:
            words = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield words
    if n_buffered:
        yield np.hstack(buffer)


def _to_word_columns(words: Sequence[np.ndarray]) -> NgramEntries:
    return {f"word_{position}": word for position, word in enumerate(words)}


def _words(entries: NgramEntries) -> list[np.ndarray]:
    return [values for name, values in entries.items() if name not in SUM_FIELDS]


def _get_counts(entries: NgramEntries) -> np.ndarray:
    return entries["count"] if "count" in entries else entries["occurrences"]


def _get_pivot_words(entries: NgramEntries) -> np.ndarray:
    """Return the second-to-last word of each n-gram and the last word of each context. A unigram is its own pivot."""
    words = _words(entries)[-2:]
    is_ngram = _get_counts(entries) > 0
    return words[0] if is_ngram.all() else np.where(is_ngram, words[0], words[-1])


def _get_count_fields(order: int) -> tuple[str, ...]:
    """Return the count fields stored for n-grams of this order. Only unigrams need ``occurrences``."""
    return ("count", "occurrences") if order == 1 else ("count",)


def _concat_entries(parts: Sequence[NgramEntries]) -> NgramEntries:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _aggregate_counts(entries: NgramEntries) -> tuple[np.ndarray, NgramEntries]:
    """Group entries by n-gram and sum their counts. Return the sorted distinct hashes and the aggregated entries."""
    keys = hash_sequences(_words(entries))
    sort_indices = argsort_hashes(keys)
    group_starts = np.flatnonzero(mark_run_starts(keys[sort_indices]))
    unique_indices = sort_indices[group_starts]
    group_offsets = np.append(group_starts, len(keys))
    return keys[unique_indices], {
        name: (
            downcast_counts(
                np.diff(lengths_to_offsets(values[sort_indices])[group_offsets])
            )
            if name in SUM_FIELDS
            else values[unique_indices]
        )
        for name, values in entries.items()
    }


def _to_shuffle_batch(
    entries: NgramEntries, placement: ShardLayout, stride: int
) -> pa.RecordBatch:
    keys, entries = _aggregate_counts(entries)
    pivots = _get_pivot_words(entries)
    shard_ids = placement.shards(pivots, keys)
    # Cluster entries by pivot within each shard to improve compression.
    sort_indices = argsort_hashes(
        shard_ids.view(np.uint64) << np.uint64(44) | pivots & np.uint64(2**44 - 2**24)
    )
    return pad_to_schema(
        deal(
            pa.record_batch(entries).take(sort_indices), shard_ids[sort_indices], stride
        ),
        SHUFFLE_SCHEMA,
    )


def _derive_lower_order_entries(entries: NgramEntries) -> list[NgramEntries]:
    """Derive the next lower order from distinct n-grams, each of which contributes to its suffix and its context.

    Suffixes and contexts are returned separately because the same words have a different pivot in each role.
    """
    words = _words(entries)
    count = _get_counts(entries)
    occurrences = entries["occurrences"]
    is_seen = count > 0

    def build_entries(
        mask: np.ndarray, lower_order_words: Sequence[np.ndarray], **sums: np.ndarray
    ) -> NgramEntries:
        indices = np.flatnonzero(mask)
        zero_sums = dict.fromkeys(SUM_FIELDS, np.zeros(len(indices), np.uint8))
        return zero_sums | {
            name: values[indices]
            for name, values in (_to_word_columns(lower_order_words) | sums).items()
        }

    context_sums = {
        "total": count,
        "once": count == 1,
        "twice": count == 2,
        "more": count > 2,
    }
    if len(words) == 2 and "total" in entries:
        # Bigrams ending in a given word are spread across passes, but that word's own pass has them all as contexts
        # and sees one continuation per occurrence. The end token is the exception, as it has no continuations.
        is_context = (entries["total"] > 0) & (words[1] != BEGIN)
        parts = [
            build_entries(
                is_seen,
                words[:1],
                occurrences=occurrences * (words[0] != BEGIN),
                **context_sums,
            ),
            build_entries(is_context, words[1:], count=is_context),
            build_entries(
                is_seen & (words[1] == END),
                words[1:],
                occurrences=occurrences,
                count=is_seen,
            ),
        ]
    else:
        suffixes = build_entries(
            is_seen, words[1:], occurrences=occurrences, count=is_seen
        )
        parts = [suffixes, build_entries(is_seen, words[:-1], **context_sums)]
    return [part for part in parts if len(part["word_0"])]


def _write_shard(
    bucket: int,
    batches: Batches,
    folder: str,
    is_split: Callable[[int], bool],
    send: Callable[[NgramEntries], pa.RecordBatch],
) -> Batches:
    """Aggregate and write a shard and its lower orders. If its pivots are split, reshuffle the next lower order instead.

    Metadata rows for shards that are already written pass through unchanged.
    """
    buffer, n_buffered, n_aggregated = [], 0, 0
    for batch in batches:
        yield batch.filter(batch["block"].is_null())
        for records in deserialize_blocks(batch["block"]):
            buffer.append(
                {name: records[name].to_numpy() for name in records.column_names}
            )
            n_buffered += len(records)
            if n_buffered > max(2 * n_aggregated, BATCH_SLICE_BYTES):
                keys, entries = _aggregate_counts(_concat_entries(buffer))
                buffer = [entries]
                n_buffered = len(keys)
                n_aggregated = len(keys)
    if not buffer:
        return
    keys, entries = _aggregate_counts(_concat_entries(buffer))
    buffer.clear()
    order = len(_words(entries))

    yield _write_counts(keys, entries, folder, bucket)
    if not is_split(bucket):
        for _ in range(order - 1):
            entries = _concat_entries(_derive_lower_order_entries(entries))
            keys, entries = _aggregate_counts(entries)
            yield _write_counts(keys, entries, folder, bucket)
    elif order > 1:
        yield from map(send, _derive_lower_order_entries(entries))


def _write_counts(
    keys: np.ndarray, entries: NgramEntries, folder: str, bucket: int
) -> pa.RecordBatch:
    """Write the final counts of one order to an Arrow file and return its metadata row."""
    order = len(_words(entries))
    filename = shared_files.make_unique_filename(f"order{order}-{bucket:08}", ".arrow")
    arrays = {
        name: to_list_array(values, [0, len(values)])
        for name, values in _pack_shard_tables(keys, entries)
        if len(values)
    }
    batch = pa.record_batch(arrays)
    with shared_files.create(f"{folder}/{filename}") as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)

    # Each pass has only partial counts for the end token, so they are summed in the manifest.
    count = _get_counts(entries)
    occurrences = entries["occurrences"]
    is_end = (keys == END) & (order == 1)
    end_counts = [int(count[is_end].sum()), int(occurrences[is_end].sum())]
    metadata = {
        "order": order,
        "file": filename,
        "end": end_counts,
        "tally": _compute_count_stats(count[~is_end], occurrences[~is_end]),
    }
    return pad_to_schema(
        {"bucket": [bucket], "shard": [json.dumps(metadata | {"number": bucket})]},
        SHUFFLE_SCHEMA,
    )


def _pack_shard_tables(
    keys: np.ndarray, entries: NgramEntries
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(name, array)`` pairs for a shard's two packed tables: ``ngram`` counts and ``context`` sums."""
    words = _words(entries)
    count = _get_counts(entries)
    sums = entries | {"count": count}
    table_specs = {"ngram": (count > 0, _get_count_fields(len(words)))}
    if "total" in entries:
        # Every observed context has at least one continuation, so a total of one is implied rather than stored.
        table_specs["context"] = (
            entries["total"] > (words[-1] != BEGIN),
            CONTEXT_SUM_FIELDS,
        )
    for kind, (mask, names) in table_specs.items():
        if mask.any():
            arrays = pack_counts(keys[mask], {name: sums[name][mask] for name in names})
            yield from ((f"{kind}.{name}", values) for name, values in arrays.items())


def _compute_count_stats(count: np.ndarray, occurrences: np.ndarray) -> list[int]:
    stats = [
        *(np.sum(count == k) for k in range(1, 5)),
        np.sum(count > 0),
        count.sum(),
        occurrences.sum(),
    ]
    return list(map(int, stats))


def _summarize_order(parts: Sequence[Sequence[dict]], order: int) -> dict:
    """Build the manifest entry for one order: a file-to-shard mapping per partition, plus discounts and totals."""
    parts = [[shard for shard in part if shard["order"] == order] for part in parts]
    shards = [shard for part in parts for shard in part]
    end_counts = list(map(sum, zip([0, 0], *(shard["end"] for shard in shards))))
    count_stats = [
        _compute_count_stats(*map(np.array, end_counts)),
        *(shard["tally"] for shard in shards),
    ]
    *counts_of_counts, distinct, total, occurrences = map(sum, zip(*count_stats))
    once, twice = counts_of_counts[:2]
    sums = {
        "total": total,
        "once": once,
        "twice": twice,
        "more": distinct - once - twice,
    }
    sums |= {"distinct": distinct, "tokens": occurrences, "end": end_counts}
    files = [{shard["file"]: shard["number"] for shard in part} for part in parts]
    return {"files": files, "discounts": discounts(counts_of_counts), **sums}


class _MemoryMappedModel:
    """A memory-mapped model. Its pages are loaded on demand and shared by the workers on a machine."""

    def __init__(
        self, folder: str, order_summaries: Sequence[dict], placement: ShardLayout
    ):
        self._levels = order_summaries
        self._placement = placement
        self._tables = defaultdict(list)
        for order, summary in enumerate(order_summaries, 1):
            fields_by_kind = {
                "ngram": _get_count_fields(order),
                "context": CONTEXT_SUM_FIELDS,
            }
            for partition_id, files in enumerate(summary["files"]):
                for filename, shard_id in files.items():
                    for kind, arrays in self._map(f"{folder}/{filename}").items():
                        self._tables[kind, order, partition_id, shard_id].append(
                            CountTable(arrays, fields_by_kind[kind])
                        )

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens, offsets = _tokenize_with_padding(texts, len(self._levels))
        is_token = tokens != BEGIN
        text_indices = get_parent_indices(offsets)
        vocab_size = self._levels[0]["distinct"] + 1
        train_tokens = self._levels[0]["tokens"]
        probability = np.full(len(text_indices), 1 / vocab_size)
        total, once, twice, more = (
            np.full(len(text_indices), self._levels[0][name])
            for name in CONTEXT_SUM_FIELDS
        )
        for order, summary in enumerate(self._levels, 1):
            keys = hash_sequences(
                [np.roll(tokens, lag) for lag in reversed(range(order))]
            )
            unique_indices, inverse = self._distinct(keys)
            ngram_counts = self._look_up(
                "ngram",
                order,
                keys[unique_indices],
                tokens[unique_indices - (order > 1)],
                _get_count_fields(order),
            )
            if order == 1:
                is_end = tokens[unique_indices] == END
                ngram_counts["count"][is_end], ngram_counts["occurrences"][is_end] = (
                    summary["end"]
                )
                occurrences = ngram_counts["occurrences"][inverse]
            count = ngram_counts["count"][inverse]
            discount = np.array(summary["discounts"])
            backoff_mass = discount[1] * once + discount[2] * twice + discount[3] * more
            smoothed_count = (
                count - discount[np.minimum(count, 3)] + backoff_mass * probability
            )
            np.divide(smoothed_count, total, out=probability, where=total > 0)
            if order < len(self._levels):
                context_sums = self._look_up(
                    "context",
                    order,
                    keys[unique_indices],
                    tokens[unique_indices],
                    CONTEXT_SUM_FIELDS,
                )
                is_implied = (ngram_counts["count"] > 0) & (context_sums["total"] == 0)
                context_sums["total"] += is_implied
                context_sums["once"] += is_implied
                # The n-gram ending at each position is the context for the next token.
                context_indices = np.roll(inverse, 1)
                total, once, twice, more = (
                    context_sums[name][context_indices] for name in CONTEXT_SUM_FIELDS
                )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices[is_token], values[is_token])

        n_tokens = np.bincount(text_indices[is_token])
        score = sum_per_text(np.log10(probability))
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(occurrences > 0).astype(np.int64),
            "train_tokens": np.full(len(texts), train_tokens),
            "base_score": sum_per_text(
                np.log10((occurrences + 1) / (train_tokens + vocab_size))
            ),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    @staticmethod
    def _map(path: str) -> dict[str, dict[str, np.ndarray]]:
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_stream(source).read_next_batch()
        # Empty arrays are not stored.
        tables = defaultdict(lambda: defaultdict(lambda: np.zeros(0, np.uint8)))
        for column, values in zip(batch.column_names, batch.columns):
            kind, name = column.split(".")
            tables[kind][name] = values.values.to_numpy()
        return tables

    @staticmethod
    def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate hashes, returning one index per distinct hash (sorted by hash) and the inverse indices."""
        sort_indices = argsort_hashes(keys)
        inverse = np.empty(len(keys), np.int64)
        is_run_start = mark_run_starts(keys[sort_indices])
        inverse[sort_indices] = np.cumsum(is_run_start) - 1
        return sort_indices[is_run_start], inverse

    def _by_shard(
        self, keys: np.ndarray, pivots: np.ndarray
    ) -> dict[tuple[int, int], np.ndarray]:
        """Group the indices of ``keys`` by partition and shard, preserving their order."""
        n_parts = self._placement.n_parts
        n_shards = self._placement.n_shards
        global_shard_ids = downcast_counts(
            self._placement.shards(pivots, keys)
            + scale_hashes(pivots, n_parts) * n_shards
        )
        indices = np.argsort(global_shard_ids, kind="stable")
        runs = pairwise(get_run_offsets(mark_run_starts(global_shard_ids[indices])))
        return {
            divmod(int(global_shard_ids[indices[start]]), n_shards): indices[start:end]
            for start, end in runs
        }

    def _look_up(
        self,
        kind: str,
        order: int,
        keys: np.ndarray,
        pivots: np.ndarray,
        names: Sequence[str],
    ) -> NgramEntries:
        """Look up the counts for the sorted ``keys``, returning zero for missing ones. Each shard is scanned once."""
        indices_by_shard = self._by_shard(keys, pivots)
        result = {name: np.zeros(len(keys), np.int64) for name in names}
        for (partition_id, shard_id), indices in indices_by_shard.items():
            lookup_keys = keys[indices]
            for table in self._tables[kind, order, partition_id, shard_id]:
                start = lookup_keys.searchsorted(table.first_key)
                end = lookup_keys.searchsorted(table.last_key, "right")
                hits, counts = table.find(lookup_keys[start:end])
                hits = indices[start + hits]
                for name in names:
                    result[name][hits] = counts[name]
        return result
