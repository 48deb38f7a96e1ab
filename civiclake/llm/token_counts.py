"""Per-document token counts, computed without materializing each document's token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    log2,
    sequence,
)

from civiclake.llm.arrays import get_parent_indices
from civiclake.llm.buckets import pad_to_schema
from civiclake.llm.corpus import ROW_KEY, to_utf8_texts
from civiclake.llm.pre_tokens import PreTokenizer, HuggingFaceEncoder, read_tokenizer
from civiclake.llm.sentence_pieces import (
    SentencePieceEncoder,
    SpacePreTokenizer,
    read_model,
)
from civiclake.llm.tasks import (
    BATCH_SLICE_BYTES,
    Batches,
    map_batches,
    map_slices,
    slice_batches,
)
from civiclake.sources.scratch import materialize_as_parquet

# Together, these limits cap the broadcast portion of the piece counts at about 20 MB.
MAX_COMMON_PRE_TOKENS = 500_000
MAX_COMMON_BYTES = 32

# Below this frequency, a pre-token costs no more to shuffle than to broadcast.
MIN_COMMON_OCCURRENCES = 8

# Output for a row with more duplicates than this is split across multiple tasks.
COPIES_PER_TASK = 100_000

TERM_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "pre_token": pa.binary(),
        "frequency": pa.int64(),
        "n_bytes": pa.int64(),
        "common_tokens": pa.int64(),
    }
)
TERM_DDL = "doc_id long, version long, pre_token binary, frequency long, n_bytes long, common_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, n_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS, EOS and added special tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a SentencePiece ``.model`` file.
    Each distinct pre-token in the corpus is encoded once. The piece counts are joined to each
    document's pre-token frequencies and summed. The ``n_common`` most frequent pre-tokens would be
    hot join keys, so they use a map-side broadcast lookup; the rest use a shuffle join.

    Null text is treated as empty and has no tokens. Every input row produces one output row, including
    duplicates and rows with null or non-unique ids. Other columns are ignored, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    encoder = _load_encoder(documents.sparkSession, tokenizer_path)
    pre_tokenizer = encoder.cutter
    texts = to_utf8_texts(documents)
    pre_token_stats = materialize_as_parquet(
        piece_counts(texts, pre_tokenizer, sc.broadcast(encoder)), "piece-counts"
    )
    common_lookup = sc.broadcast(_collect_common_pre_tokens(pre_token_stats, n_common))

    def extract_partition_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=2 * BATCH_SLICE_BYTES):
            yield from _extract_terms(batch, pre_tokenizer, common_lookup.value)

    terms = map_batches(texts, extract_partition_terms, TERM_DDL)
    # Replace the summary rows' null join keys with a hash to avoid skew. Their frequency is null, so a match adds nothing.
    terms = terms.withColumn(
        "pre_token", coalesce("pre_token", F.hex(F.hash(*ROW_KEY)).cast("binary"))
    )
    totals = (
        terms.join(pre_token_stats.select("pre_token", "n_pieces"), "pre_token", "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.count("n_bytes").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
            expr(
                "sum(coalesce(common_tokens, frequency * n_pieces)) DIV count(n_bytes) AS n_tokens"
            ),
        )
    )
    return _explode_copies(totals).select("doc_id", "n_bytes", "n_tokens")


def piece_counts(
    texts: DataFrame,
    pre_tokenizer: PreTokenizer | SpacePreTokenizer,
    encoder: Broadcast,
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``occurrences``) and encoded length (``n_pieces``)."""

    def count_occurrences(batch: pa.RecordBatch) -> dict:
        counts = pre_tokenizer.cut(batch["text"])[0].value_counts()
        return {
            "pre_token": counts.field("values"),
            "occurrences": counts.field("counts"),
        }

    def count_pieces(batch: pa.RecordBatch) -> dict:
        n_pieces = pc.list_value_length(encoder.value.encode(batch["pre_token"]))
        return {
            "pre_token": batch["pre_token"],
            "occurrences": batch["occurrences"],
            "n_pieces": n_pieces,
        }

    partial_counts = map_slices(
        texts.select("text"),
        count_occurrences,
        "pre_token binary, occurrences long",
        size=4 * BATCH_SLICE_BYTES,
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_slices(
        total_counts,
        count_pieces,
        "pre_token binary, occurrences long, n_pieces int",
        "pre_token",
    )


def _load_encoder(
    spark: SparkSession, path: str
) -> HuggingFaceEncoder | SentencePieceEncoder:
    if path.endswith(".model"):
        return SentencePieceEncoder(read_model(spark, path))
    return HuggingFaceEncoder(read_tokenizer(spark, path))


def _explode_copies(totals: DataFrame) -> DataFrame:
    """Replicate each row ``n_copies`` times."""
    chunks = totals.withColumn(
        "n_left", explode(sequence("n_copies", lit(1), lit(-COPIES_PER_TASK)))
    )
    copy_indices = sequence(lit(1), least("n_left", lit(COPIES_PER_TASK)))
    return chunks.repartition(*ROW_KEY, "n_left").withColumn(
        "copy", explode(copy_indices)
    )


def _collect_common_pre_tokens(pre_token_stats: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, using a histogram cutoff to avoid a global sort."""
    candidates = pre_token_stats.filter(
        (length("pre_token") <= MAX_COMMON_BYTES)
        & (col("occurrences") >= MIN_COMMON_OCCURRENCES)
    )
    candidates = candidates.withColumn("level", floor(4 * log2("occurrences")))
    selected_levels, cumulative_count = [], 0
    for level, count in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            selected_levels.append(level)
    return (
        candidates.filter(col("level").isin(selected_levels))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _extract_terms(
    batch: pa.RecordBatch,
    pre_tokenizer: PreTokenizer | SpacePreTokenizer,
    common_lookup: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """For each document, emit a summary row with the token count of its common pre-tokens, plus a row per rare pre-token."""
    pre_tokens, offsets = pre_tokenizer.cut(batch["text"])
    dict_encoded = pre_tokens.dictionary_encode()
    packed_pairs, frequency = np.unique(
        get_parent_indices(offsets) << 32 | dict_encoded.indices.to_numpy(),
        return_counts=True,
    )
    doc_indices = packed_pairs >> 32
    term_indices = packed_pairs & 0xFFFFFFFF

    n_pieces = common_lookup["n_pieces"].take(
        pc.index_in(dict_encoded.dictionary, common_lookup["pre_token"])
    )
    n_pieces = n_pieces.fill_null(-1).to_numpy()[term_indices]
    is_rare = n_pieces < 0
    common_tokens = np.bincount(
        doc_indices, frequency * n_pieces * ~is_rare, len(batch)
    ).astype(np.int64)

    keys = {name: batch[name] for name in ROW_KEY}
    yield pad_to_schema(
        {
            **keys,
            "n_bytes": pc.binary_length(batch["text"]),
            "common_tokens": common_tokens,
        },
        TERM_SCHEMA,
    )
    rare_terms = {
        "pre_token": dict_encoded.dictionary.take(term_indices[is_rare]),
        "frequency": frequency[is_rare],
    }
    yield pad_to_schema(
        {name: values.take(doc_indices[is_rare]) for name, values in keys.items()}
        | rare_terms,
        TERM_SCHEMA,
    )
