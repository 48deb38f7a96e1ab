"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

The search uses multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012): if two fingerprints within Hamming distance ``d`` are split into ``m``
segments, at least one segment differs in at most ``d // m`` bits.
"""

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from civiclake.llm.corpus import ROW_KEY, join_document_results, to_utf8_texts
from civiclake.llm.tasks import map_slices
from civiclake.operators.components import spanning_edges, summarize_clusters
from civiclake.operators.skew import PAIRING_SHARE, salted_join
from civiclake.sources.scratch import materialize_as_parquet

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# 32-bit segments keep random collisions rare for up to billions of distinct fingerprints.
NUM_SEGMENTS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` words is
    treated as a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the row key and SimHash ``fingerprint`` of each row."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        simhashes = pa.array(
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()],
            pa.int64(),
        )
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "fingerprint": simhashes,
        }

    return map_slices(
        to_utf8_texts(documents),
        fingerprint_batch,
        "doc_id long, version long, fingerprint long",
    )


def find_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    n_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each fingerprint is indexed once per segment, and probes the index with the Hamming ball around
    its own segment value. Each pair is emitted once: for its first matching segment, from the side
    with the greater value in that segment. Hot keys are salted across all tasks.
    """
    radius = max_distance // n_segments
    bit_ranges = [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * segment // n_segments
            for segment in range(n_segments + 1)
        )
    ]
    masks = [_build_bitmask(bits) for bits in bit_ranges]
    probe_masks = [
        struct(lit(segment).alias("segment"), _build_bitmask(flipped).alias("flip"))
        for segment, bits in enumerate(bit_ranges)
        for n_flipped in range(radius + 1)
        for flipped in combinations(bits, n_flipped)
    ]
    segment_value = col("fingerprint").bitwiseAND(array(*masks)[col("segment")])

    segment_index = distinct_fingerprints.select(
        "fingerprint", explode(sequence(lit(0), lit(n_segments - 1))).alias("segment")
    )
    segment_index = segment_index.select(
        "segment", segment_value.alias("value"), col("fingerprint").alias("b")
    )
    probes = distinct_fingerprints.select("fingerprint", inline(array(*probe_masks)))
    probes = probes.withColumn("value", segment_value.bitwiseXOR(col("flip"))).filter(
        col("value") <= segment_value
    )
    probes = probes.select("segment", "value", col("fingerprint").alias("a"))

    diff_bits = col("a").bitwiseXOR(col("b"))
    segment_distances = [bit_count(diff_bits.bitwiseAND(mask)) for mask in masks]
    first_matching_segment = coalesce(
        *(
            when(distance <= radius, segment)
            for segment, distance in enumerate(segment_distances)
        )
    )
    is_canonical_order = (array(*segment_distances)[col("segment")] > 0) | (
        col("a") > col("b")
    )
    is_match = (
        (bit_count(diff_bits) <= max_distance)
        & (first_matching_segment == col("segment"))
        & is_canonical_order
    )
    # Force a sort-merge join: Spark estimates both sides at their pre-explode size and would broadcast all probes.
    segment_index = segment_index.hint("merge")
    pairs = salted_join(
        probes,
        segment_index,
        ["segment", "value"],
        ["a"],
        where=is_match,
        min_share=PAIRING_SHARE,
    )
    return pairs.select("a", "b")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    n_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    A cluster is a connected component of documents with similar fingerprints, identified by its
    minimum ``doc_id``. ``is_first`` marks its first document. Fingerprints are deduplicated before
    the search, so exact duplicates never generate pairs.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are all
    returned. Null ids sort last in their cluster, so ``component_id`` is null only if all its ids are.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = materialize_as_parquet(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    edges = find_similar_fingerprints(
        fingerprinted.select("fingerprint").distinct(), max_distance, n_segments
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    members = fingerprinted.withColumnRenamed("fingerprint", "node")
    # Most clusters are singletons; including them would make the cluster table nearly as large as the corpus.
    clustered = summarize_clusters(
        members, spanning_edges(edges), ROW_KEY, min_members=2, first=F.min(sort_key)
    )
    first_key = coalesce("first", sort_key)
    return clustered.select(
        *ROW_KEY,
        col("node").alias("fingerprint"),
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the first document of each ``group_near_duplicates`` cluster, with all its columns.

    If that document has duplicate rows, one is kept. At most one null or empty text is kept overall.
    """
    clusters = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_keys = (
        clusters.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
        .drop("count")
    )
    flagged = join_document_results(documents, duplicate_keys, "left")
    unique_docs = flagged.filter("is_first IS NULL").select("document")
    duplicate_groups = flagged.filter("is_first").groupBy(*ROW_KEY)
    deduplicated = duplicate_groups.agg(
        min_by("document", to_json("document")).alias("document")
    ).select("document")
    return unique_docs.union(deduplicated).select("document.*")


def _build_bitmask(positions: range | tuple[int, ...]) -> Column:
    unsigned = sum(1 << position for position in positions)
    return lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")
