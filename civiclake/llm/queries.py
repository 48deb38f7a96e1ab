"""Queries that run each operator on a full table in a data directory and reduce its output to counts and digests.

The digests allow comparing two runs or implementations without storing the token ids and texts.
"""

import hashlib
from collections.abc import Iterable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from civiclake.llm.bpe import encode_documents
from civiclake.llm.chat import (
    SEQUENCE_KEY,
    format_conversations,
    decode_conversations,
    get_section_index,
)
from civiclake.llm.corpus import read_corpus_table
from civiclake.llm.decontamination import find_contamination
from civiclake.llm.extraction import extract_main_text
from civiclake.llm.language_model import score_documents, train_language_model
from civiclake.llm.pre_tokens import resolve_tokenizer_path
from civiclake.llm.quality import evaluate_quality
from civiclake.llm.repeats import remove_repeated_bytes
from civiclake.llm.simhash import group_near_duplicates
from civiclake.llm.tasks import Batches, map_batches, slice_batches
from civiclake.llm.token_counts import count_tokens
from civiclake.llm.token_files import read_tokens, read_token_index, write_token_files
from civiclake.operators.skew import lookup_join
from civiclake.sources.scratch import make_scratch_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 0

# One document in seven is held out from language model training.
NUM_FOLDS = 7
HELD_OUT_FOLD = 2


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format the conversations, decode the sequences, and hash each conversation's turns and loss text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text"
    )
    is_multi_section = F.min(get_section_index()) < F.max(get_section_index())
    multi_section_ids = (
        turns.groupBy("conv_id")
        .agg(is_multi_section.alias("is_spread"))
        .filter("is_spread")
    )

    def format_and_decode(how: str) -> DataFrame:
        selected_turns = lookup_join(
            turns, multi_section_ids, ["conv_id"], ["turn"], how
        )
        return decode_conversations(
            format_conversations(selected_turns, tokenizer_path), tokenizer_path
        )

    # Only the few conversations formatted across multiple tasks need to be repartitioned.
    return _digest_partition(format_and_decode("left_anti")).union(
        _digest_partition(format_and_decode("left_semi").repartition("conv_id"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_BPE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model_dir = make_scratch_dir(spark, "language-model")
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    train_language_model(documents.filter(~is_held_out), model_dir)
    scores = score_documents(documents, model_dir)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = make_scratch_dir(spark, "token-files")
    write_token_files(
        documents,
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
        output_dir,
        EOS_TOKEN_ID,
    )
    tokens = read_tokens(read_token_index(spark, output_dir), output_dir, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents,
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
        with_decoded=True,
        as_bytes=True,
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is kept, and the adaptive rules it violates."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "broken_rules"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier documents, and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("starts").cast("long").alias("n_spans"),
        sha2(concat_ws("", col("kept_parts").cast("array<string>")), 256).alias(
            "kept_sha256"
        ),
    )


def _digest_partition(sequences: DataFrame) -> DataFrame:
    """Hash conversations whose sequences share a partition, streaming them so none is held fully in memory."""
    output_types = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string"}
    output_types |= {
        "loss_chars": "long",
        "loss_sha256": "string",
        "formatted_chars": "long",
    }

    def compute_digests(batches: Batches) -> Batches:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            conv_ids, *columns = zip(*chunk)
            yield pa.record_batch(
                [pa.array(conv_ids, pa.int64()), *map(pa.array, columns)],
                list(output_types),
            )

    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    texts = sequences.select(
        *SEQUENCE_KEY,
        "loss_text",
        concat_ws("", transcript).alias("text"),
        size("turns").alias("n_turns"),
        length("formatted").alias("formatted_chars"),
    )
    return map_batches(
        texts.sortWithinPartitions(*SEQUENCE_KEY),
        compute_digests,
        ", ".join(map(" ".join, output_types.items())),
    )


def _digest_conversation(conv_id: int | None, sequences: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for sequence in sequences:
        turns_hash.update(sequence["text"].encode())
        loss_hash.update(sequence["loss_text"].encode())
        n_turns += sequence["n_turns"]
        loss_chars += len(sequence["loss_text"])
        formatted_chars += sequence["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
