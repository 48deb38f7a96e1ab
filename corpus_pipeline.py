"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables.
Every stage except the last preserves its input columns, including any extra ones. All stages accept an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm.bpe import encode_documents
from civiclake.llm.corpus import read_corpus_table
from civiclake.llm.decontamination import drop_contaminated
from civiclake.llm.pre_tokens import resolve_tokenizer_path
from civiclake.llm.quality import drop_low_quality
from civiclake.llm.queries import BYTE_BPE
from civiclake.llm.repeats import deduplicate_substrings
from civiclake.llm.simhash import drop_near_duplicates
from civiclake.sources.scratch import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or an outlier for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents left empty as a result."""
    return deduplicate_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text. Null text yields no token ids."""
    return encode_documents(docs, resolve_tokenizer_path(BYTE_BPE), with_decoded=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
